"""Incrementally load forecast files from the lake into a dataset's table, using checksums to detect changes.

The unit of loading is an (object, region) pair, identified by its ``db_path``. The ledger records the checksum of
each unit at load time. A ledger entry is deleted before the unit's rows change and written again afterwards, so
an interrupted load at worst causes the unit to be reloaded.

The cost of a load is one listing plus work proportional to the changed data. A hidden table caches checksums by file
size and modification time, so unchanged files are not opened. Only data files containing stale rows are rewritten.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    map_keys,
    regexp_extract,
    when,
)

from isopleth import regions as region_names
from isopleth.datasets import DATASETS, Dataset, find_dataset
from isopleth.functions.objects import key_validation_error, lead_month, source_uri
from isopleth.jobs.migrations import (
    current_ledger,
    ledger_key,
    pending_updates,
    prepare_tables,
    rekey_ledger,
)
from isopleth.operators.decode import decode_files, inspect_files
from isopleth.operators.lake_state import (
    OBJECT_KEY,
    filter_new_or_changed,
    explode_regions,
)
from isopleth.operators.revisions import compare_versions
from isopleth.operators.selection import CYCLE_KEY, MEMBER_COLUMN, VALID_TIME_KEY
from isopleth.scratch import materialize, materialized
from isopleth.session import repartition_for_parallelism, run_concurrently
from isopleth.sources.exports import write_export
from isopleth.sources.files import read_text, replace_file
from isopleth.sources.frames import LocalFrame, from_local
from isopleth.sources.lake import Lake, file_checksum
from isopleth.sources.table_files import cluster_key
from isopleth.sources.warehouse import Update, Warehouse

logger = logging.getLogger(__name__)

DAYS_PER_COMMIT = 100
QUARANTINE_COLUMNS = {"source_uri": "string", "checksum": "string", "reason": "string"}
CHECKSUM_COLUMNS = {"source_uri": "string", "stamp": "string", "checksum": "string"}

ProgressCallback = Callable[[int, int], None] | None


def register_dataset(warehouse: Warehouse, dataset: Dataset) -> None:
    """Create a dataset's tables, and save its definition so that any session can load it by name."""
    if dataset.name in DATASETS:
        raise ValueError(f"{dataset.name!r} is the name of a preset dataset.")
    prepare_tables(warehouse, dataset)
    replace_file(
        _definition_uri(warehouse, dataset.name), [json.dumps(asdict(dataset)).encode()]
    )


def resolve_dataset(warehouse: Warehouse, dataset: str | Dataset) -> Dataset:
    """Look up a preset or registered dataset by name. A ``Dataset`` instance is returned unchanged."""
    definition_json = isinstance(dataset, str) and read_text(
        _definition_uri(warehouse, dataset)
    )
    return (
        Dataset(**json.loads(definition_json))
        if definition_json
        else find_dataset(dataset)
    )


def load_dataset(
    lake: Lake,
    warehouse: Warehouse,
    dataset: str | Dataset,
    regions: region_names.RegionNames,
    *,
    bucket: str | None = None,
    key: str | None = None,
    verify: bool = False,
    min_commits: int = 1,
    on_rows_written: ProgressCallback = None,
) -> int:
    """Load a dataset's new and changed files for ``regions``, and return the number of (object, region) pairs loaded.

    ``bucket`` and ``key`` optionally restrict the load to one bucket or file. Invalid files are skipped and recorded
    in the dataset's quarantine table. ``verify`` recomputes every checksum, which also detects files whose content
    changed while their size and modification time did not. A large backlog is committed in at least ``min_commits``
    batches (at most one per run date) to limit the work lost on failure. ``on_rows_written(batch, num_batches)`` is
    called after a batch's rows are written and before its checksums are recorded.
    """
    dataset = resolve_dataset(warehouse, dataset)
    regions = region_names.validate_load_regions(regions)
    files = lake.dataset_files(dataset, bucket, key)
    if key is not None and files.isEmpty():
        raise FileNotFoundError(f"The lake holds no object {key!r}.")
    prepare_tables(warehouse, dataset)
    return load_files(
        warehouse, dataset, files, regions, verify, min_commits, on_rows_written
    )


def load_files(
    warehouse: Warehouse,
    dataset: Dataset,
    files: DataFrame,
    regions: Sequence[str],
    verify: bool = False,
    min_commits: int = 1,
    on_rows_written: ProgressCallback = None,
) -> int:
    """Load a file listing into already prepared tables; see ``load_dataset``. ``files`` is evaluated once."""
    checksum_cache = _get_checksum_cache(warehouse)
    checksum_cache.ensure_table(dataset.name, CHECKSUM_COLUMNS)
    ledger = current_ledger(warehouse, dataset)
    updates = pending_updates(warehouse, dataset)
    with (
        materialized(
            _with_checksums(checksum_cache, dataset, files, verify), "checksums"
        ) as hashed_files,
        materialized(
            _validate_files(
                filter_new_or_changed(explode_regions(hashed_files, regions), ledger),
                dataset,
            ),
            "load-plan",
        ) as pending,
    ):
        valid_loads = pending.filter("problem IS NULL")
        num_loaded, *_ = run_concurrently(
            warehouse.spark,
            lambda: commit_loads(
                warehouse, dataset, valid_loads, updates, min_commits, on_rows_written
            ),
            lambda: quarantine(warehouse, dataset, pending),
            lambda: _cache_checksums(checksum_cache, dataset, hashed_files),
        )
    logger.info(
        "%s: %d objects loaded for %s.", dataset.table, num_loaded, ", ".join(regions)
    )
    return num_loaded


def find_changed_files(
    files: DataFrame, ledger: DataFrame, regions: region_names.RegionNames
) -> DataFrame:
    """Return one row per (file, region) pair whose current checksum is not in the ledger."""
    hashed_files = files.withColumn("checksum", file_checksum())
    return filter_new_or_changed(
        explode_regions(hashed_files, region_names.validate_load_regions(regions)),
        ledger,
    )


def find_rejected_files(
    lake: Lake, dataset: str | Dataset, bucket: str | None = None
) -> DataFrame:
    """Dry-run load validation and return the files that would be quarantined, each with its ``reason``."""
    dataset = find_dataset(dataset)
    inspected = inspect_files(
        lake.dataset_files(dataset, bucket), key_validation_error(dataset, "object_key")
    )
    rejected = inspected.filter("problem IS NOT NULL").withColumn(
        "dataset", lit(dataset.name)
    )
    return rejected.selectExpr(
        "dataset", *OBJECT_KEY, "size_bytes", "problem AS reason"
    )


def preview_reload(
    lake: Lake,
    warehouse: Warehouse,
    dataset: str | Dataset,
    regions: region_names.RegionNames,
    bucket: str | None = None,
) -> DataFrame:
    """Dry-run a load and return the ``compare_versions`` diff for every object whose rows would be overwritten.

    The diff shows what a corrected upload changes and which manual edits it would revert. Cells are keyed by cycle,
    valid time, member and grid point, where the dataset stores these columns. No table is modified, objects without
    existing rows are not decoded, and data files that cannot contain the objects are skipped. Raises ``ValueError``
    if the table has an outdated schema.
    """
    dataset, regions = resolve_dataset(
        warehouse, dataset
    ), region_names.validate_load_regions(regions)
    missing_columns = {name.lower() for name in dataset.layout} - {
        name.lower() for name in warehouse.columns(dataset.table)
    }
    if missing_columns or ledger_key(warehouse, dataset) != "db_path":
        raise ValueError(
            f"Table {dataset.table!r} has an older layout. Migrate it before previewing a reload."
        )
    checksum_cache = _get_checksum_cache(warehouse)
    hashed_files = _with_checksums(
        checksum_cache,
        dataset,
        lake.dataset_files(dataset, bucket),
        not checksum_cache.exists(dataset.name),
    )
    changed = materialize(
        filter_new_or_changed(
            explode_regions(hashed_files, regions), warehouse.read(dataset.ledger)
        ),
        "changed",
    )
    existing_paths = (
        warehouse.rows_with(dataset.table, changed.select("db_path"))
        .select("db_path")
        .distinct()
    )
    inspected = _validate_files(
        changed.join(existing_paths, "db_path", "left_semi"), dataset
    )
    reloads = materialize(inspected.filter("problem IS NULL"), "reloads")

    column_map = dataset.stored_names
    cell_key = [
        column_map[name]
        for name in (
            *CYCLE_KEY,
            *VALID_TIME_KEY,
            MEMBER_COLUMN,
            "latitude",
            "longitude",
        )
        if name in column_map
    ]
    existing_rows = warehouse.rows_with(dataset.table, reloads.select("db_path"))
    return compare_versions(
        existing_rows, dataset_rows(reloads, dataset), cell_key, column_map.get("value")
    )


def commit_loads(
    warehouse: Warehouse,
    dataset: Dataset,
    loads: DataFrame,
    updates: Sequence[Update] = (),
    min_commits: int = 1,
    on_rows_written: ProgressCallback = None,
) -> int:
    """Replace the rows of each ``db_path`` in the materialized and validated ``loads``, and record its checksum.

    Only data files containing existing rows for these paths are rewritten; new objects are appended. Migration
    ``updates`` are applied in the same merge as the first batch.
    """
    run_date = regexp_extract("db_path", "/date=([0-9]{8})/", 1).try_cast("int")
    loads = loads.withColumn("day", coalesce(run_date, lit(0)))
    counts = loads.groupBy("day").agg(
        count("*").alias("loads"), count("ledger_checksum").alias("known")
    )
    daily_counts = sorted(counts.collect())
    if not daily_counts:
        warehouse.merge(dataset.table, updates=updates)
        rekey_ledger(warehouse, dataset)
    num_batches = min(
        len(daily_counts), max(min_commits, ceil(len(daily_counts) / DAYS_PER_COMMIT))
    )
    for batch in range(num_batches):
        batch_days = daily_counts[
            batch
            * len(daily_counts)
            // num_batches : (batch + 1)
            * len(daily_counts)
            // num_batches
        ]
        batch_loads = loads.filter(
            col("day").between(batch_days[0].day, batch_days[-1].day)
        )

        pre_merge_steps = [partial(dataset_rows, batch_loads, dataset)]
        if any(row.known for row in batch_days):
            pre_merge_steps.append(
                partial(_invalidate_checksums, warehouse, dataset, batch_loads)
            )
        new_rows, *_ = run_concurrently(warehouse.spark, *pre_merge_steps)
        paths = batch_loads.select("db_path")
        warehouse.merge(
            dataset.table,
            updates=() if batch else updates,
            removed=paths,
            added=new_rows,
            in_key_order=True,
        )
        rekey_ledger(warehouse, dataset)
        if on_rows_written:
            on_rows_written(batch + 1, num_batches)
        warehouse.append(dataset.ledger, batch_loads.select("db_path", "checksum"))
    return sum(row.loads for row in daily_counts)


def quarantine(warehouse: Warehouse, dataset: Dataset, inspected: DataFrame) -> None:
    """Record rejected files and their reasons in the quarantine table, skipping file versions already recorded."""
    warehouse.ensure_table(dataset.quarantine, QUARANTINE_COLUMNS)
    rejected = inspected.filter("problem IS NOT NULL").selectExpr(
        "source_uri", "checksum", "problem AS reason"
    )
    newly_rejected = rejected.join(
        warehouse.read(dataset.quarantine), ["source_uri", "checksum"], "left_anti"
    ).distinct()
    if not newly_rejected.isEmpty():
        warehouse.append(dataset.quarantine, newly_rejected)


def dataset_rows(loads: DataFrame, dataset: Dataset) -> DataFrame:
    """Decode validated loads into the dataset's schema, in key order. Each file is read once for all its regions."""
    null_int = lit(None).cast("int")
    files = loads.groupBy(
        "file_uri", "object_key", "source_uri", "problem", "chunks"
    ).agg(
        expr(
            "map_from_entries(sort_array(collect_list(struct(region, db_path)))) AS paths"
        )
    )
    with_lead_month = files.withColumn(
        "fcmonth", lead_month("object_key") if dataset.monthly else null_int
    )
    passthrough_columns = ["fcmonth", "source_uri", "paths"]
    sort_key = cluster_key("source_uri")
    decoded = decode_files(
        with_lead_month,
        passthrough_columns,
        map_keys("paths"),
        dataset.unit,
        order=sort_key,
    )
    decoded = decoded.withColumn("db_path", expr("paths[region]"))
    if dataset.monthly:
        decoded = decoded.withColumns({"datatime": null_int, "validitytime": null_int})
    return decoded.select(*dataset.stored_names).toDF(*dataset.stored_names.values())


def decode_objects(
    objects: DataFrame,
    *,
    region: str | None = None,
    max_messages: int | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Decode listed objects without loading them, optionally cropped to ``region`` or limited to ``max_messages`` each.

    Objects that fail to decode produce no rows; they are exported with the reason to ``quarantine_dir``, if given.
    """
    regions = None if region is None else lit([region_names.resolve_regions(region)[0]])
    inspected = materialize(
        inspect_files(objects, max_messages=max_messages), "inspected"
    )
    if quarantine_dir is not None:
        rejected = inspected.filter("problem IS NOT NULL").selectExpr(
            *OBJECT_KEY, "problem AS reason"
        )
        write_export(quarantine_dir, {"quarantine": rejected})
    return decode_files(inspected, OBJECT_KEY, regions).drop("region")


def append_rows(
    warehouse: Warehouse,
    dataset: str | Dataset,
    df: DataFrame | LocalFrame,
    region: str,
) -> None:
    """Append cleaned rows without lineage under a region label. They are untracked, so reloads never replace them."""
    dataset = resolve_dataset(warehouse, dataset)
    warehouse.ensure_table(dataset.table, dataset.layout)
    warehouse.append(
        dataset.table, from_local(df, warehouse.spark).withColumn("region", lit(region))
    )


def _get_checksum_cache(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, f"{warehouse.location}/.checksums")


def _with_checksums(
    checksum_cache: Warehouse, dataset: Dataset, files: DataFrame, verify: bool
) -> DataFrame:
    """Add ``checksum`` and ``is_hashed`` (true if the file had to be read). Cache entries are location-specific."""
    files = files.withColumns(
        {
            "source_uri": source_uri(),
            "stamp": expr("stamp || '@' || xxhash64(file_uri)"),
        }
    )
    if verify or not checksum_cache.live_files(dataset.name):
        return files.withColumns({"checksum": file_checksum(), "is_hashed": lit(True)})
    joined = repartition_for_parallelism(
        files.join(checksum_cache.read(dataset.name), ["source_uri", "stamp"], "left"),
        "file_uri",
    )
    is_cache_miss = col("checksum").isNull()
    checksum = coalesce("checksum", file_checksum(when(is_cache_miss, col("file_uri"))))
    return joined.withColumns({"checksum": checksum, "is_hashed": is_cache_miss})


def _cache_checksums(
    checksum_cache: Warehouse, dataset: Dataset, hashed_files: DataFrame
) -> None:
    new_checksums = hashed_files.filter("is_hashed AND stamp IS NOT NULL").select(
        *CHECKSUM_COLUMNS
    )
    if not new_checksums.isEmpty():
        checksum_cache.upsert(dataset.name, new_checksums, ["source_uri"])


def _validate_files(changed: DataFrame, dataset: Dataset) -> DataFrame:
    """Validate each changed file once, regardless of how many regions it is loaded for."""
    per_file = repartition_for_parallelism(changed, "file_uri").groupBy(
        "file_uri", "object_key", "source_uri", "checksum"
    )
    files = per_file.agg(
        expr("collect_list(struct(region, db_path, ledger_checksum)) AS loads")
    )
    return inspect_files(files, key_validation_error(dataset, "object_key")).selectExpr(
        "* EXCEPT (loads)", "inline(loads)"
    )


def _invalidate_checksums(
    warehouse: Warehouse, dataset: Dataset, loads: DataFrame
) -> None:
    stale_keys = loads.filter("ledger_checksum IS NOT NULL").select(
        ledger_key(warehouse, dataset)
    )
    warehouse.merge(dataset.ledger, removed=stale_keys)


def _definition_uri(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.location}/{name}.dataset.json"
