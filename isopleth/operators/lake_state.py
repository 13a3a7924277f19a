"""Derive the lake's current state from its write log and reconcile it with the loaded data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, length, lit, struct

from isopleth.functions.objects import (
    dataset_name,
    db_path,
    is_intact,
    lead_month,
    source_uri,
    has_start_marker,
)
from isopleth.regions import STORED_REGIONS

OBJECT_KEY = ["bucket", "object_key"]
WRITE_ORDER = ["written_at", "write_id"]


def get_latest_writes(writes: DataFrame, **derived_cols: Column) -> DataFrame:
    """Return the latest write per bucket and key, with a ``deleted`` flag and ``derived_cols`` from its content.

    The derived columns are computed before the aggregation, so the content is never shuffled.
    """
    metadata_cols = [
        F.col("content").isNull().alias("deleted"),
        *(col.alias(name) for name, col in derived_cols.items()),
    ]
    latest_write = F.max(struct(*WRITE_ORDER, *metadata_cols))
    return (
        writes.groupBy(*OBJECT_KEY)
        .agg(latest_write.alias("last"))
        .select(*OBJECT_KEY, "last.*")
    )


def get_current_objects(writes: DataFrame, **derived_cols: Column) -> DataFrame:
    """Return the result of ``get_latest_writes``, excluding keys whose latest write is a delete."""
    return (
        get_latest_writes(writes, **derived_cols).filter("NOT deleted").drop("deleted")
    )


def payload_report(writes: DataFrame, staged: DataFrame) -> DataFrame:
    """Report the size and marker checks for every stored object and staged download."""
    checks = {
        "size_bytes": length("content").cast("long"),
        "starts_ok": has_start_marker("content"),
        "intact": is_intact("content"),
    }
    objects = get_current_objects(writes, **checks)
    lake_report = objects.selectExpr(
        "'lake' AS store", "bucket || '/' || object_key AS path", *checks
    )
    return lake_report.union(
        staged.withColumns(checks).selectExpr("'staging'", "staged_path", *checks)
    )


def explode_regions(
    objects: DataFrame, regions: Sequence[str] = STORED_REGIONS
) -> DataFrame:
    """Explode each object into one row per region, adding ``region``, ``source_uri`` and ``db_path``."""
    exploded = objects.withColumn("source_uri", source_uri()).withColumn(
        "region", explode(lit(list(regions)))
    )
    return exploded.withColumn("db_path", db_path("source_uri", F.col("region")))


def key_lineage(objects: DataFrame) -> DataFrame:
    """Return each distinct key's dataset, lead month and lineage paths. ``region_safe`` keys get a path per region."""
    keys = objects.select(*OBJECT_KEY).distinct()
    parsed_keys = keys.withColumns(
        {"dataset": dataset_name("object_key"), "fcmonth": lead_month("object_key")}
    )
    return explode_regions(parsed_keys).selectExpr(
        *OBJECT_KEY,
        "region",
        "dataset",
        "fcmonth",
        "source_uri",
        "db_path",
        "db_path != source_uri AS region_safe"
    )


def filter_new_or_changed(loads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return rows whose ``checksum`` differs from the ledger's for their ``db_path``, adding ``ledger_checksum``."""
    ledger_checksums = ledger.selectExpr("db_path", "checksum AS ledger_checksum")
    return loads.join(ledger_checksums, "db_path", "left").filter(
        "checksum IS DISTINCT FROM ledger_checksum"
    )


def reconcile(files: DataFrame, ledger: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    """For each ``db_path``, report presence in the lake and ledger, whether the checksums match, and the row count."""
    combined = (
        explode_regions(files)
        .selectExpr("db_path", "checksum AS in_lake")
        .unionByName(
            ledger.selectExpr("db_path", "checksum AS in_ledger"),
            allowMissingColumns=True,
        )
        .unionByName(
            loaded_rows.filter("db_path IS NOT NULL").groupBy("db_path").count(),
            allowMissingColumns=True,
        )
    )
    return combined.groupBy("db_path").agg(
        expr("count(in_lake) > 0 AS in_lake"),
        expr("count(in_ledger) > 0 AS in_ledger"),
        expr("max(in_lake) = max(in_ledger) AS checksum_matches"),
        expr("coalesce(sum(count), 0) AS row_count"),
    )
