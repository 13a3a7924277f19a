"""Streaming ingestion of forecast objects, from an upload log or by polling the data lake."""

import json
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from isopleth.datasets import Dataset
from isopleth.functions.objects import (
    checksum,
    is_dataset_file,
    key_validation_error,
    source_uri,
)
from isopleth.jobs.load import commit_loads, resolve_dataset, load_files, quarantine
from isopleth.jobs.migrations import migrate, prepare_tables
from isopleth.operators.decode import inspect_files
from isopleth.operators.lake_state import (
    WRITE_ORDER,
    filter_new_or_changed,
    explode_regions,
)
from isopleth.regions import STORED_REGIONS, RegionNames, validate_load_regions
from isopleth.scratch import materialized, qualify_path, scratch_folder
from isopleth.session import repartition_for_parallelism, run_concurrently
from isopleth.sources.files import read_text, replace_file
from isopleth.sources.lake import Lake, spool_uploads
from isopleth.sources.warehouse import Warehouse
from isopleth.streaming.runner import start_foreach_batch, start_upserts

VERSION_COLUMNS = {
    "source_uri": "string",
    "written_at": "timestamp",
    "write_id": "bigint",
}


def start_ingest(
    warehouse: Warehouse,
    writes: DataFrame,
    checkpoint_dir: str,
    dataset: str | Dataset = "hourly",
    regions: RegionNames = STORED_REGIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid version of each object from a stream of lake ``writes`` into a dataset's table.

    Deletions and invalid uploads never remove rows; invalid uploads are quarantined. The ``<dataset>_versions`` table
    tracks each object's latest accepted write, so older writes are ignored no matter how late they arrive.
    """
    dataset = resolve_dataset(warehouse, dataset)
    regions = validate_load_regions(regions)
    prepare_tables(warehouse, dataset)
    migrate(warehouse, dataset)
    warehouse.ensure_table(_versions_table_name(dataset), VERSION_COLUMNS)
    uploads_df = writes.filter(
        col("content").isNotNull() & is_dataset_file(dataset, "object_key")
    )
    enriched_df = uploads_df.withColumns(
        {"source_uri": source_uri(), "checksum": checksum("content")}
    )
    return start_foreach_batch(
        enriched_df,
        partial(_load_batch, warehouse, dataset, regions),
        checkpoint_dir,
        every,
    )


def watch_lake(
    lake: Lake,
    warehouse: Warehouse,
    checkpoint_dir: str,
    dataset: str | Dataset = "hourly",
    regions: RegionNames = STORED_REGIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a dataset's table in sync with the lake directory by loading new files and reloading overwritten ones.

    The directory is polled at the interval ``every``, or once if it is unset. After a restart, only files changed since
    the last completed poll are read. Deletions and invalid uploads never remove rows; invalid uploads are quarantined.

    The record of processed files is valid only for the regions and ledger version saved by the last poll. If a region
    is added, the table is dropped or another job modifies the ledger, the next poll reconciles all files with the ledger.
    """
    dataset, regions = resolve_dataset(warehouse, dataset), validate_load_regions(
        regions
    )
    prepare_tables(warehouse, dataset)
    state_path = f"{qualify_path(warehouse.spark, checkpoint_dir)}/target.json"

    def get_target_state() -> str:
        return json.dumps(
            {"regions": sorted(regions), "ledger": warehouse.version(dataset.ledger)}
        )

    def process_batch(new_files_df: DataFrame) -> None:
        prepare_tables(warehouse, dataset)
        target_state = get_target_state()
        needs_full_scan = read_text(state_path) not in ("", target_state)
        # An idle poll saves the state it compared against, so the next poll detects any concurrent modification.
        if needs_full_scan or not new_files_df.isEmpty():
            load_files(
                warehouse,
                dataset,
                (
                    lake.dataset_files(dataset)
                    if needs_full_scan
                    else repartition_for_parallelism(new_files_df)
                ),
                regions,
            )
            target_state = get_target_state()
        replace_file(state_path, [target_state.encode()])

    return start_upserts(lake.arrivals(dataset), process_batch, checkpoint_dir, every)


def _versions_table_name(dataset: Dataset) -> str:
    return f"{dataset.name}_versions"


def _load_batch(
    warehouse: Warehouse,
    dataset: Dataset,
    regions: tuple[str, ...],
    batch: DataFrame,
    _: int,
) -> None:
    """Spool each upload to a scratch file once, deduplicate on metadata, and decode the latest from those files."""
    with scratch_folder(warehouse.spark, "uploads") as spool_dir:
        inspected_df = inspect_files(
            spool_uploads(batch, spool_dir), key_validation_error(dataset, "object_key")
        )
        with (
            materialized(inspected_df, "batch") as uploads_df,
            materialized(
                _select_latest_uploads(
                    uploads_df, warehouse.read(_versions_table_name(dataset))
                ),
                "winners",
            ) as latest_df,
        ):
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.upsert(
                    _versions_table_name(dataset),
                    latest_df.select(*VERSION_COLUMNS),
                    ["source_uri"],
                ),
                lambda: quarantine(warehouse, dataset, uploads_df),
                lambda: _load_changed_objects(
                    warehouse, dataset, explode_regions(latest_df, regions)
                ),
            )


def _select_latest_uploads(uploads_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the latest valid upload for each object, unless a newer version is already recorded.

    A replayed batch may find its own writes in the versions table. They are selected again, and the ledger determines
    what still needs loading.
    """
    version_expr = f"struct({', '.join(WRITE_ORDER)})"
    valid_by_uri = uploads_df.filter("problem IS NULL").groupBy("source_uri")
    latest_df = valid_by_uri.agg(
        max_by(struct(*uploads_df.columns), expr(version_expr)).alias("upload")
    ).select("upload.*")
    recorded_df = versions_df.selectExpr("source_uri", f"{version_expr} AS known")
    return (
        latest_df.join(recorded_df, "source_uri", "left")
        .filter(f"known IS NULL OR {version_expr} >= known")
        .drop("known")
    )


def _load_changed_objects(
    warehouse: Warehouse, dataset: Dataset, candidates_df: DataFrame
) -> None:
    with materialized(
        filter_new_or_changed(candidates_df, warehouse.read(dataset.ledger)), "loads"
    ) as loads_df:
        commit_loads(warehouse, dataset, loads_df)
