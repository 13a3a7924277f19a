"""A directory of named Parquet tables with copy-on-write updates, deletes and merges.

Each table has a small snapshot file, ``<location>/<table>/table.json``, that points to its manifest. Every call
rereads the snapshot, so it sees commits from any session. A write finds the files containing matching rows, rewrites
only those, and then replaces the snapshot: commits are atomic and do not affect running queries. Data files are never
modified or deleted; ``reclaimable_files`` lists unreferenced files for a retention job. See ``table_files`` for the
file layout.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from math import ceil
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, struct, when
from pyspark.sql.types import StructType

from isopleth.functions import quoted
from isopleth.joins import join_lookup
from isopleth.scratch import (
    get_broadcast_threshold,
    materialized,
    new_scratch_path,
    qualify_path,
)
from isopleth.session import run_concurrently
from isopleth.sources import files
from isopleth.sources.bound_sql import BoundSql, Parameters
from isopleth.sources.frames import LocalFrame, from_local
from isopleth.sources.merging import CLAUSE_COLUMN, Merge
from isopleth.sources.statements import MATCH_COUNT_COLUMN, run_statement
from isopleth.sources.table_files import (
    ATTACHED,
    CLUSTERED,
    FILE_COLUMN,
    LOOSE,
    DataFile,
    TableFiles,
    cluster_key,
    compute_key_ranges,
    find_overlapping_files,
)
from isopleth.sources.tables import to_ddl

# Roughly 120 MB of forecast data.
ROWS_PER_FILE = 2**24
# Up to this many keys are looked up individually and broadcast. Larger sets are aggregated into ranges and shuffled.
FEW_KEYS = 50_000
# Computing key statistics costs a Spark job, so up to this many managed files (whose size is bounded) may lack them.
_MAX_UNMEASURED = 2

Change = Callable[[DataFrame], DataFrame]


class UnknownTableError(ValueError):
    """The requested table does not exist in the warehouse."""


class ConcurrentEditError(RuntimeError):
    """Another writer modified the table during this operation. Nothing was committed, so it is safe to retry."""


class Update(NamedTuple):
    """Set columns to constants or expressions where ``condition`` is true. Both are evaluated on pre-update values."""

    assignments: Mapping[str, Any]
    condition: Column

    def apply(self, rows: DataFrame) -> DataFrame:
        values = {name.lower(): lit(value) for name, value in self.assignments.items()}
        return rows.withColumns(
            {
                name: when(self.condition, values[name.lower()].cast(dtype)).otherwise(
                    col(quoted(name))
                )
                for name, dtype in rows.dtypes
                if name.lower() in values
            }
        )


class StreamCommit(NamedTuple):
    """The stream that writes to a table, and its last committed batch ID."""

    stream: str
    batch: int


@dataclass(frozen=True)
class _TableSnapshot:
    layout: dict
    version: str = ""
    manifest: str | None = None
    attached: str | None = None
    mark: Sequence | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.layout)


class Warehouse:
    """Manages the tables under ``location``. Supports any number of readers and one writer per table at a time.

    Files are written with at most ``rows_per_file`` rows, which bounds the write amplification of a one-row change.
    """

    def __init__(
        self, spark: SparkSession, location: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.rows_per_file = rows_per_file

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch directory, which is removed when the application ends."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def tables(self) -> list[str]:
        """Return the table names in ascending order."""
        return [
            name
            for name in files.list_subfolders(self.location)
            if _is_valid_identifier(name) and self.exists(name)
        ]

    def listing(self) -> DataFrame:
        """Return ``tables`` as a DataFrame of ``table_name``, ``list_position`` and ``row_count``."""
        tables_df = self.spark.sql(
            "SELECT string(NULL) AS table_name, 0 AS list_position, 0L AS row_count WHERE false"
        )
        for position, name in enumerate(self.tables()):
            tables_df = tables_df.union(
                self.read(name).select(lit(name), lit(position), count("*"))
            )
        return tables_df

    def exists(self, name: str) -> bool:
        return self._find(name) is not None

    def columns(self, name: str) -> list[str]:
        """Return a table's column names without reading its data files."""
        return self._pointer(name).schema.names

    def version(self, name: str) -> str:
        """Return a table's version ID, which changes on every commit."""
        return self._pointer(name).version

    def stream_mark(self, name: str) -> StreamCommit | None:
        """Return the last stream commit passed to ``replace``. All other writes preserve it."""
        stream_commit = self._pointer(name).mark
        return StreamCommit(*stream_commit) if stream_commit else None

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Filtering a forecast table on ``datadate`` prunes partitions."""
        _, store, data_files = self._open(name)
        return store.visible(store.scan(data_files))

    def rows_with(self, name: str, keys: DataFrame) -> DataFrame:
        """Semi-join a table with the materialized ``keys``, e.g. to look up objects by ``db_path``.

        If ``keys`` includes the table's key column, files are pruned by key range.
        """
        _, store, data_files = self._open(name)
        df = store.visible(store.scan(_prune_files_by_keys(store, data_files, keys)[0]))
        return store.visible(join_lookup(df, keys, keys.columns, "left_semi"))

    def query(self, sql: str, parameters: Parameters = None) -> DataFrame:
        """Run one SQL statement, binding ``parameters`` as values to its ``?`` or ``:name`` placeholders.

        Queries are evaluated lazily. INSERT, UPDATE, DELETE, MERGE, TRUNCATE, CREATE [OR REPLACE] TABLE, schema
        changes and DROP TABLE are committed before the call returns, and report ``rows_changed``. A failed statement
        changes nothing. Any other statement type raises ``UnsupportedStatementError``.
        """
        return run_statement(self, self._bound(sql, parameters))

    def live_files(self, name: str) -> set[str]:
        """Return the URIs of the data files in a table's current snapshot."""
        _, store, data_files = self._open(name)
        return set(map(store.uri, data_files))

    def reclaimable_files(self, name: str) -> set[str]:
        """Return an existing or dropped table's unreferenced files, left by earlier versions or aborted writes.

        A retention job may delete those that predate every in-progress write, once no running query reads them.
        """
        folder = self._folder(name)
        snapshot = self._find(name)
        all_uris = {
            f"{folder}/{path}"
            for path, entry in files.list_folder(folder, True).items()
            if entry.is_file
        }
        live_uris = (
            self.live_files(name) | {f"{folder}/{snapshot.manifest}"}
            if snapshot
            else set()
        )
        return {
            uri
            for uri in all_uris - live_uris
            if not uri.endswith((".crc", "/_SUCCESS", "/table.json"))
        }

    def attach(self, name: str, path: str) -> None:
        """Register the Parquet files currently at ``path`` as a new table. Writes copy only the affected files."""
        if self.exists(name):
            raise ValueError(f"There is a table {name!r} already.")
        path = qualify_path(self.spark, path)
        source_df = self.spark.read.parquet(files.without_wildcards(path))
        data_files = [
            DataFile(files.from_spark(url), ATTACHED) for url in source_df.inputFiles()
        ]
        self._commit(
            name,
            _TableSnapshot(source_df.schema.jsonValue(), attached=path),
            data_files,
        )

    def ensure_table(self, name: str, columns: Mapping[str, str]) -> None:
        """Create a table with ``columns``, or add any that are missing. New columns are null for existing rows."""
        snapshot = self._find(name) or _TableSnapshot(StructType().jsonValue())
        existing = _lowercase_names(snapshot.schema.names)
        if missing := {
            quoted(column): dtype
            for column, dtype in columns.items()
            if column.lower() not in existing
        }:
            merged_schema = StructType(
                snapshot.schema.fields + StructType.fromDDL(to_ddl(missing)).fields
            )
            new_snapshot = replace(snapshot, layout=merged_schema.jsonValue())
            old_store = self._store(name, snapshot)
            data_files = None
            if (
                snapshot.manifest
                and self._store(name, new_snapshot).placing_columns
                != old_store.placing_columns
            ):
                data_files = [
                    file.unclustered()
                    for file in old_store.load_manifest(snapshot.manifest)
                ]
            self._commit(name, new_snapshot, data_files)

    def replace(
        self, name: str, rows: DataFrame | LocalFrame, mark: StreamCommit | None = None
    ) -> int:
        """Create a table from ``rows``, or overwrite its data and schema, and return the row count."""
        rows = from_local(rows, self.spark)
        old_snapshot = self._find(name) or _TableSnapshot({})
        snapshot = _TableSnapshot(
            rows.schema.toNullable().jsonValue(),
            old_snapshot.version,
            mark=mark or old_snapshot.mark,
        )
        return self._write(name, snapshot, [], unordered=[rows])

    def append(
        self, name: str, rows: DataFrame | LocalFrame, overwrite: bool = False
    ) -> int:
        """Append rows, or replace all existing rows if ``overwrite`` is set, and return the number written.

        Columns are matched by name. Missing columns are filled with null; an unknown column fails the whole call.
        """
        snapshot, _, data_files = self._open(name)
        conformed_df = _conform_to_schema(from_local(rows, self.spark), snapshot.schema)
        return self._write(
            name, snapshot, [] if overwrite else data_files, unordered=[conformed_df]
        )

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows into a table that is unique on ``keys``, replacing existing rows with the same key."""
        self.merge(name, removed=rows.select(*keys), added=rows)

    def merge(
        self,
        name: str,
        *,
        updates: Sequence[Update] = (),
        removed: DataFrame | None = None,
        added: DataFrame | None = None,
        in_key_order: bool = False,
    ) -> None:
        """Apply ``updates`` in order, delete rows matching ``removed``, and insert ``added``, all in one commit.

        If ``removed`` includes the table's key column, files are pruned by key range. With ``in_key_order``, each
        partition of ``added`` must cover a contiguous ``cluster_key`` range and is written without a shuffle.
        """
        snapshot, store, data_files = self._open(name)
        matched_dfs = [
            store.scan(data_files).filter(update.condition)
            for update in updates
            if data_files
        ]
        updated_columns = [
            column for update in updates for column in update.assignments
        ]
        transforms = [update.apply for update in updates]
        candidate_files = []
        needs_shuffle = False

        def apply_changes(rows: DataFrame) -> DataFrame:
            return reduce(DataFrame.transform, transforms, rows)

        with ExitStack() as stack:
            if removed is not None and data_files:
                join_keys = removed.columns
                candidate_files, needs_shuffle = _prune_files_by_keys(
                    store, data_files, removed
                )
                if candidate_files:
                    delete_keys_df = removed if needs_shuffle else broadcast(removed)
                    matched_keys_df = store.values_in(candidate_files, join_keys).join(
                        delete_keys_df, join_keys, "left_semi"
                    )
                    # Most keys in a large load are new and can skip the anti-join, unless an update could assign them.
                    if needs_shuffle and not _lowercase_names(
                        updated_columns
                    ) & _lowercase_names(join_keys):
                        matched_keys_df = stack.enter_context(
                            materialized(matched_keys_df, "found-keys")
                        )
                        removed = matched_keys_df.select(*join_keys)
                        _, needs_shuffle = _prune_files_by_keys(
                            store, candidate_files, removed
                        )
                    matched_dfs.append(matched_keys_df)
                removed = removed if needs_shuffle else broadcast(removed)
                transforms.append(
                    lambda rows: rows.join(removed, join_keys, "left_anti")
                )
            affected_files = (
                store.count_by_file(
                    data_files, _union(df.select(FILE_COLUMN) for df in matched_dfs)
                )
                if matched_dfs
                else {}
            )

            if needs_shuffle and affected_files:
                write_kwargs = {
                    "unordered": [apply_changes(store.scan(list(affected_files)))]
                }
            else:
                write_kwargs = _prepare_rewrite(
                    store, affected_files, apply_changes, updated_columns
                )
            if added is not None:
                write_kwargs.setdefault(
                    "ordered" if in_key_order else "unordered", []
                ).append(_conform_to_schema(added, snapshot.schema))
            if write_kwargs:
                self._write(
                    name,
                    snapshot,
                    [file for file in data_files if file not in affected_files],
                    candidate_files,
                    **write_kwargs,
                )

    def delete_where(
        self, name: str, condition: str | Column, parameters: Parameters = None
    ) -> int:
        """Delete rows where ``condition`` is true and return their count. Rows where it is null are kept."""
        return self.edit_marked(name, self._marker(name, condition, parameters))

    def update_where(
        self,
        name: str,
        assignments: Mapping[str, Any],
        condition: str | Column,
        parameters: Parameters = None,
    ) -> int:
        """Set columns to constants or expressions where ``condition`` is true, and return the matched row count.

        The expressions and the condition are all evaluated on pre-update values.
        """
        if not assignments:
            raise ValueError("An update needs at least one assignment.")
        return self.edit_marked(
            name, self._marker(name, condition, parameters), assignments
        )

    def edit_marked(
        self, name: str, mark: Change, assignments: Mapping[str, Any] | None = None
    ) -> int:
        """Update the rows ``mark`` flags in ``MATCH_COUNT_COLUMN``, or delete them if there are no ``assignments``."""
        snapshot, store, data_files = self._open(name)
        _validate_columns_exist(assignments or (), snapshot.schema.names)

        def apply_changes(rows: DataFrame) -> DataFrame:
            if assignments:
                return Update(assignments, col(MATCH_COUNT_COLUMN)).apply(mark(rows))
            return mark(rows).filter(f"{MATCH_COUNT_COLUMN} IS NOT TRUE")

        if matches_by_file := store.count_by_file(
            data_files, mark(store.scan(data_files)).filter(MATCH_COUNT_COLUMN)
        ):
            unchanged_files = [
                file for file in data_files if file not in matches_by_file
            ]
            self._write(
                name,
                snapshot,
                unchanged_files,
                **_prepare_rewrite(
                    store, matches_by_file, apply_changes, assignments or ()
                ),
            )
        return sum(matches_by_file.values())

    def merge_into(self, name: str, merge: Merge) -> int:
        """Apply a MERGE in one commit and return the number of rows updated, deleted or inserted.

        Only files with changed rows are rewritten. Unless the merge is insert-only, a target row matching multiple
        source rows raises ``AmbiguousMergeError``.
        """
        snapshot, store, data_files = self._open(name)
        _validate_columns_exist(merge.assigned, snapshot.schema.names)
        with (
            merge.stored() as merge,
            merge.meetings(store.scan(data_files)) as matches_df,
            materialized(
                merge.inserted(matches_df, snapshot.schema), "inserted"
            ) as inserts_df,
        ):
            changes_by_file = store.count_by_file(
                data_files, matches_df.filter(f"{CLAUSE_COLUMN} IS NOT NULL")
            )
            insert_count = inserts_df.count()
            output_dfs = [
                merge.changed(store.scan(list(changes_by_file)), snapshot.schema),
                inserts_df,
            ]
            if changes_by_file or insert_count:
                self._write(
                    name,
                    snapshot,
                    [file for file in data_files if file not in changes_by_file],
                    unordered=output_dfs,
                )
        return sum(changes_by_file.values()) + insert_count

    def compact(self, name: str) -> int:
        """Rewrite a table's attached, loose and small files as clustered files, and return the number replaced.

        A small file has under a quarter of ``rows_per_file`` rows, and is skipped if its partition has no other.
        """
        snapshot, store, data_files = self._open(name)
        row_counts = Counter(store.count_by_file(data_files, store.scan(data_files)))
        small_files = [
            file
            for file in data_files
            if file.kind == CLUSTERED and row_counts[file] < self.rows_per_file / 4
        ]
        small_file_counts = Counter(file.partition for file in small_files)
        files_to_compact = [file for file in data_files if file.kind != CLUSTERED] + [
            f for f in small_files if small_file_counts[f.partition] > 1
        ]
        if files_to_compact:
            # Range boundaries are estimated from a sample, so leave headroom for uneven partitions.
            num_partitions = ceil(
                1.5
                * sum(row_counts[file] for file in files_to_compact)
                / self.rows_per_file
            )
            clustered_df = store.in_key_order(
                store.visible(store.scan(files_to_compact)), num_partitions
            )
            self._write(
                name,
                snapshot,
                sorted(set(data_files).difference(files_to_compact)),
                ordered=[clustered_df],
            )
        return len(files_to_compact)

    def drop_tables(self, names: Iterable[str] = ()) -> list[str]:
        """Drop the named tables and return the remaining table names. If any name is unknown, nothing is dropped."""
        tables_to_drop = _lowercase_names(names)
        existing_tables = self.tables()
        if unknown_tables := sorted(tables_to_drop.difference(existing_tables)):
            raise UnknownTableError(
                f"Nothing was dropped: no such tables as {unknown_tables}."
            )
        for name in tables_to_drop:
            files.replace_file(f"{self._folder(name)}/table.json", [])
        return [name for name in existing_tables if name not in tables_to_drop]

    def _marker(
        self, name: str, condition: str | Column, parameters: Parameters
    ) -> Change:
        if isinstance(condition, Column):
            return lambda rows: rows.select("*", condition.alias(MATCH_COUNT_COLUMN))
        sql = self._bound(condition, parameters)
        return lambda rows: sql.with_columns(
            rows, name, {MATCH_COUNT_COLUMN: sql.expression()}
        )

    def _bound(self, text: str, parameters: Parameters) -> BoundSql:
        tables = {
            name: self.read(name) for name in self.tables() if name in text.lower()
        }
        return BoundSql(self.spark, text, parameters, tables)

    def _write(
        self,
        name: str,
        snapshot: _TableSnapshot,
        kept: Sequence[DataFile],
        scanned_files: Sequence[DataFile] = (),
        loose: Sequence[DataFrame] = (),
        ordered: Sequence[DataFrame] = (),
        unordered: Sequence[DataFrame] = (),
    ) -> int:
        """Write new files, commit them together with the ``kept`` files, and return the number of rows written.

        Only ``unordered`` rows are shuffled and sorted. Missing key statistics are computed for clustered files and
        for any ``scanned_files`` that could not be pruned without them.
        """
        store = self._store(name, snapshot)

        def write_files(
            kind: str, dfs: Sequence[DataFrame]
        ) -> tuple[list[DataFile], int]:
            observation = Observation()
            df = _union(map(store.visible, dfs)).observe(
                observation, count("*").alias("rows")
            )
            return store.write(df, kind, self.rows_per_file), observation.get["rows"]

        shuffled_dfs = (
            [store.in_key_order(_union(map(store.visible, unordered)))]
            if unordered
            else []
        )
        dfs_by_kind = {LOOSE: loose, CLUSTERED: [*ordered, *shuffled_dfs]}
        results = run_concurrently(
            self.spark,
            *(
                partial(write_files, kind, dfs)
                for kind, dfs in dfs_by_kind.items()
                if dfs
            ),
        )
        data_files = {
            *kept,
            *(
                file
                for new_files, row_count in results
                if row_count
                for file in new_files
            ),
        }
        files_to_analyze = {
            file for file in data_files if file.kind == CLUSTERED
        }.union(data_files.intersection(scanned_files))
        files_to_analyze = [file for file in files_to_analyze if file.low is None]
        if store.key_column and (
            len(files_to_analyze) > _MAX_UNMEASURED
            or any(f.kind == ATTACHED for f in files_to_analyze)
        ):
            data_files = data_files.difference(files_to_analyze).union(
                store.measured(files_to_analyze)
            )
        self._commit(name, snapshot, data_files)
        return sum(row_count for _, row_count in results)

    def _commit(
        self,
        name: str,
        snapshot: _TableSnapshot,
        data_files: Iterable[DataFile] | None = None,
    ) -> None:
        """Commit ``snapshot``, with new ``data_files`` if given. Its version must be the one the write started from."""
        manifest = (
            snapshot.manifest
            if data_files is None
            else self._store(name, snapshot).save_manifest(data_files)
        )
        current_snapshot = self._find(name)
        if (current_snapshot.version if current_snapshot else "") != snapshot.version:
            raise ConcurrentEditError(
                f"Table {name!r} was changed by another writer during this edit."
            )
        content = json.dumps(
            asdict(replace(snapshot, version=uuid4().hex, manifest=manifest))
        )
        files.replace_file(f"{self._folder(name)}/table.json", [content.encode()])

    def _open(self, name: str) -> tuple[_TableSnapshot, TableFiles, list[DataFile]]:
        snapshot = self._pointer(name)
        store = self._store(name, snapshot)
        return snapshot, store, store.load_manifest(snapshot.manifest)

    def _store(self, name: str, snapshot: _TableSnapshot) -> TableFiles:
        return TableFiles(
            self.spark, self._folder(name), snapshot.schema, snapshot.attached
        )

    def _pointer(self, name: str) -> _TableSnapshot:
        if (snapshot := self._find(name)) is None:
            raise UnknownTableError(f"There is no table {name!r} in {self.location}.")
        return snapshot

    def _find(self, name: str) -> _TableSnapshot | None:
        text = files.read_text(f"{self._folder(name)}/table.json")
        return _TableSnapshot(**json.loads(text)) if text else None

    def _folder(self, name: str) -> str:
        if not _is_valid_identifier(name):
            raise ValueError(
                f"A table name consists of letters, digits and underscores: {name!r}."
            )
        return f"{self.location}/{name.lower()}"


def _prune_files_by_keys(
    store: TableFiles, data_files: list[DataFile], keys: DataFrame
) -> tuple[list[DataFile], bool]:
    """Return the files that may contain any of ``keys``, and whether ``keys`` is too large to broadcast."""
    has_key_column = (store.key_column or "").lower() in {
        name.lower() for name, dtype in keys.dtypes if dtype == "string"
    }
    key = cluster_key(store.key_column) if has_key_column else lit(b"")
    sample = keys.select(key, "*").limit(FEW_KEYS + 1).toArrow()
    exceeds_key_limit = sample.num_rows > FEW_KEYS
    if has_key_column and exceeds_key_limit:
        data_files = find_overlapping_files(
            data_files, compute_key_ranges(data_files, keys.select(key))
        )
    elif has_key_column:
        data_files = find_overlapping_files(
            data_files,
            sorted({(value, value) for value in sample[0].drop_null().to_pylist()}),
        )
    return data_files, exceeds_key_limit or sample.nbytes > get_broadcast_threshold(
        store.spark
    )


def _prepare_rewrite(
    store: TableFiles,
    affected_files: Iterable[DataFile],
    transform: Change,
    updated_columns: Iterable[str],
) -> dict[str, list[DataFrame]]:
    """Build the ``_write`` kwargs to rewrite the affected files. Only rows whose key or date changes need a shuffle."""
    write_kwargs = {}
    if unclustered_files := [file for file in affected_files if file.kind != CLUSTERED]:
        write_kwargs["loose"] = [transform(store.scan(unclustered_files))]
    if clustered_files := [file for file in affected_files if file.kind == CLUSTERED]:
        if _lowercase_names(updated_columns) & _lowercase_names(store.placing_columns):
            layout_key = struct(*map(quoted, store.placing_columns))
            updated_df = transform(
                store.scan(clustered_files).select("*", layout_key.alias("_place"))
            )
            is_same_key = layout_key == col("_place")
            if updated_df._jdf.queryExecution().analyzed().deterministic():
                return write_kwargs | {
                    "ordered": [updated_df.filter(is_same_key)],
                    "unordered": [updated_df.filter(~is_same_key)],
                }
            # Two evaluations of a non-deterministic update could disagree on which rows move, so shuffle them all.
            return write_kwargs | {"unordered": [updated_df]}
        write_kwargs["ordered"] = [transform(store.scan(clustered_files))]
    return write_kwargs


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _is_valid_identifier(name: str) -> bool:
    return name.replace("_", "").isalnum()


def _lowercase_names(names: Iterable[str]) -> set[str]:
    return {name.lower() for name in names}


def _validate_columns_exist(
    columns: Iterable[str], table_columns: Iterable[str]
) -> None:
    if unknown_columns := sorted(
        _lowercase_names(columns) - _lowercase_names(table_columns)
    ):
        raise ValueError(f"The table has no such columns as {unknown_columns}.")


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    _validate_columns_exist(rows.columns, schema.names)
    source_types = {name.lower(): dtype for name, dtype in rows.dtypes}

    def build_cast_expr(name: str, dtype: str) -> str:
        source_expr = quoted(name) if name.lower() in source_types else "NULL"
        return (
            source_expr
            if source_types.get(name.lower()) == dtype
            else f"CAST({source_expr} AS {dtype})"
        )

    return rows.selectExpr(
        *(
            f"{build_cast_expr(c.name, c.dataType.simpleString())} AS {quoted(c.name)}"
            for c in schema
        )
    )
