"""Queries for download runs, the staging area and lake objects."""

from pyspark.sql import DataFrame, SparkSession

from isopleth.jobs.landing import land_hourly, land_seasonal
from isopleth.operators.lake_state import OBJECT_KEY, key_lineage, payload_report
from isopleth.operators.schedule import (
    backfill_plan,
    hourly_requests,
    seasonal_requests,
    with_run_dates,
)
from isopleth.plans.inputs import build_published_lake, build_staging_lake
from isopleth.scratch import new_scratch_path
from isopleth.session import run_concurrently
from isopleth.sources.lake import Lake, file_checksum
from isopleth.sources.tables import read_table


def run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download run's forecast date and whether a seasonal forecast was released by its start time."""
    return with_run_dates(_read_ingest_runs(spark, data_dir)).selectExpr(
        "run_id",
        "job",
        "run_day AS run_date",
        "release_at",
        "release_at <= started_at AS released",
    )


def hourly_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the object keys and provider requests required by the hourly runs."""
    return hourly_requests(_read_ingest_runs(spark, data_dir))


def seasonal_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the object keys and provider requests required by the seasonal runs."""
    return seasonal_requests(_read_ingest_runs(spark, data_dir))


def hourly_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the staged downloads of every complete hourly run in a new lake, and report on each run."""
    return land_hourly(
        _read_ingest_runs(spark, data_dir),
        build_staging_lake(spark, data_dir),
        Lake(spark, new_scratch_path(spark, "lake")),
    )


def seasonal_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair seasonal lake objects from staging and report the action taken or required for each run's six files."""
    lakes = run_concurrently(
        spark,
        lambda: build_staging_lake(spark, data_dir),
        lambda: build_published_lake(spark, data_dir),
    )
    return land_seasonal(
        _read_ingest_runs(spark, data_dir),
        *lakes,
        new_scratch_path(spark, "fetch-list")
    )


def reclaimable_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged files soft-deleted by the hourly landing job, which a retention job can now purge."""
    staging = build_staging_lake(spark, data_dir)
    land_hourly(
        _read_ingest_runs(spark, data_dir),
        staging,
        Lake(spark, new_scratch_path(spark, "lake")),
    )
    return staging.objects(deleted=True).select(*OBJECT_KEY, "size_bytes")


def lake_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log to an empty lake and return each object's size and checksum."""
    objects = build_published_lake(spark, data_dir).objects()
    return objects.select(*OBJECT_KEY, "size_bytes", file_checksum().alias("checksum"))


def lake_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all objects under a dataset prefix, with the run date and cycle parsed from each key."""
    return build_published_lake(spark, data_dir).inventory()


def payload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored object and staged download for a valid forecast file header and trailer."""
    return payload_report(
        read_table(spark, data_dir, "lake_writes"),
        read_table(spark, data_dir, "staged_files"),
    )


def object_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset, lead month and per-region lineage paths for every key in the write log."""
    return key_lineage(read_table(spark, data_dir, "lake_writes"))


def lake_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected hourly objects that are missing or corrupt, and whether they can be backfilled from staging."""
    writes = read_table(spark, data_dir, "lake_writes")
    staged_files = read_table(spark, data_dir, "staged_files")
    return backfill_plan(_read_ingest_runs(spark, data_dir), writes, staged_files)


def _read_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_runs")
