"""Retention jobs that permanently delete the rows of withdrawn objects and superseded cycles from a forecast table.

Loads never delete these rows, because rows are meant to be retained after their source objects are removed. Both
jobs rewrite only the affected data files and are safe to interrupt and rerun.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct

from isopleth.datasets import Dataset
from isopleth.jobs.load import resolve_dataset
from isopleth.jobs.migrations import migrate_lineage, prepare_tables
from isopleth.joins import join_lookup
from isopleth.operators.lake_state import OBJECT_KEY, explode_regions
from isopleth.operators.selection import CYCLE_KEY, VALID_TIME_KEY
from isopleth.regions import STORED_REGIONS, RegionNames, validate_load_regions
from isopleth.scratch import materialized
from isopleth.sources.statements import MATCH_COUNT_COLUMN
from isopleth.sources.warehouse import Warehouse

_TIME_COLUMNS = ("datatime", "validitytime")
# Composite join key (region, cycle, valid time), shared by all ensemble members of a forecast.
_ISSUE_TIME_COLUMN = "_issue"


def unload_objects(
    warehouse: Warehouse,
    dataset: str | Dataset,
    objects: DataFrame,
    regions: RegionNames = STORED_REGIONS,
) -> None:
    """Delete the ledger entries and rows of the objects identified by ``bucket`` and ``object_key``.

    Ledger entries are deleted first, so a failure never leaves entries for missing rows. An object that is still in
    the lake, or is restored to it, is picked up by the next load. Unknown, null and duplicate entries are ignored.
    """
    dataset = resolve_dataset(warehouse, dataset)
    regions = validate_load_regions(regions)
    prepare_tables(warehouse, dataset)
    migrate_lineage(warehouse, dataset)
    with materialized(
        explode_regions(objects.select(*OBJECT_KEY).distinct(), regions).select(
            "db_path"
        ),
        "paths",
    ) as paths:
        warehouse.merge(dataset.ledger, removed=paths)
        warehouse.merge(dataset.table, removed=paths)


def expire_cycles(warehouse: Warehouse, table: str, before: int, keep: int = 1) -> int:
    """Delete rows of cycles older than ``before`` (YYYYMMDD) whose valid time is covered by ``keep`` newer cycles.

    Returns the number of rows deleted. Regions are evaluated independently, and retained cycles keep all their
    members, so the best forecast for each valid time is unchanged. The ledger prevents later loads from restoring
    the deleted rows.

    A null or missing time column is treated as midnight. Rows missing either date are retained. So are rows whose
    region is not in ``STORED_REGIONS``, since the rows that supersede them depend on which regions a reader queries.
    """
    if keep < 1:
        raise ValueError("At least one cycle must be kept for each valid time.")
    table_columns = {name.lower() for name in warehouse.columns(table)}
    time_exprs = {
        name: coalesce(name, lit(0)) if name in table_columns else lit(0)
        for name in _TIME_COLUMNS
    }
    if missing_columns := sorted(
        {"region", *CYCLE_KEY, *VALID_TIME_KEY} - table_columns - time_exprs.keys()
    ):
        raise ValueError(f"Table {table!r} has no such columns as {missing_columns}.")
    forecast_key = struct(
        *(
            time_exprs.get(name, col(name)).alias(name)
            for name in ("region", *CYCLE_KEY, *VALID_TIME_KEY)
        )
    )
    is_stored_region = col("region").isin(*STORED_REGIONS)
    is_before_cutoff = col("datadate") < before

    forecasts = (
        warehouse.read(table)
        .filter(is_stored_region)
        .select(forecast_key.alias(_ISSUE_TIME_COLUMN))
        .select(f"{_ISSUE_TIME_COLUMN}.*")
    )
    recency_window = Window.partitionBy("region", *VALID_TIME_KEY).orderBy(
        *map(desc, CYCLE_KEY)
    )
    ranked = (
        forecasts.dropna()
        .distinct()
        .withColumn("place", row_number().over(recency_window))
    )
    superseded = ranked.filter(is_before_cutoff & (col("place") > keep)).select(
        forecast_key.alias(_ISSUE_TIME_COLUMN), lit(True).alias(MATCH_COUNT_COLUMN)
    )
    with materialized(superseded, "superseded") as expired:

        def mark_expired(df: DataFrame) -> DataFrame:
            # Repeat the date and region predicates to enable partition pruning and file skipping.
            joined = join_lookup(
                df.withColumn(_ISSUE_TIME_COLUMN, forecast_key),
                expired,
                _ISSUE_TIME_COLUMN,
                "left",
            )
            return joined.withColumn(
                MATCH_COUNT_COLUMN,
                is_before_cutoff & is_stored_region & col(MATCH_COUNT_COLUMN),
            )

        return warehouse.edit_marked(table, mark_expired)
