"""Parquet file layout for stored tables, and file pruning by key range.

New rows are written to *clustered* files: forecast tables are partitioned by ``datadate``, and each file covers a
contiguous range of the cluster key (a lineage path prefixed with its run date). An object's rows therefore span one or
two files whose size is independent of the table size, and min/max key statistics locate them without opening any file.

*Attached* files are externally owned and read-only. Editing one writes its remaining rows to a *loose* file, which
preserves the original row order so that unchanged rows are never shuffled.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from posixpath import dirname
from typing import NamedTuple, Self
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id
from pyspark.sql.types import IntegralType, StringType, StructType

from isopleth.functions import quoted
from isopleth.session import enable_concurrent_writers, get_shuffle_partitions
from isopleth.sources import files

CLUSTERED = "clustered"
LOOSE = "loose"
ATTACHED = "attached"
# Column added by scans to identify each row's source file.
FILE_COLUMN = "_file"

_KEY_COLUMNS = ("db_path", "source_uri", "run_date")
_WRITE_COLUMN = "_write"
# Maximum number of key range boundaries sent to tasks, and the byte length each is truncated to.
_MOST_LIMITS, _LIMIT_BYTES = 2**16, 256
_KEYS_PER_BATCH = 2**17
_EMPTY_KEY_RANGE = {"low": b"\xff", "high": b""}
_MANIFEST_SCHEMA = pa.schema(
    dict(
        path=pa.string(),
        kind=pa.string(),
        peers=pa.int64(),
        low=pa.binary(),
        high=pa.binary(),
    )
)


class DataFile(NamedTuple):
    """A manifest entry. ``path`` is a URI for attached files and table-relative otherwise. ``peers`` is the number of
    files in the same directory. ``low`` and ``high`` are the min and max cluster keys, or ``None`` until computed.
    """

    path: str
    kind: str
    peers: int | None = None
    low: bytes | None = None
    high: bytes | None = None

    @property
    def partition(self) -> str:
        """The date partition directory of a clustered file, without the write ID prefix."""
        return dirname(self.path).partition("/")[2]

    def unclustered(self) -> Self:
        """Return an unclustered copy with no key statistics, for when the table's clustering columns change."""
        return self._replace(
            kind=LOOSE if self.kind == CLUSTERED else self.kind, low=None, high=None
        )


def cluster_key(column: str) -> Column:
    """Build a sort key that orders lineage paths by ``/date=YYYYMMDD`` first, co-locating each day's objects."""
    return expr(
        f"binary(substring({quoted(column)}, instr({quoted(column)}, '/date='), 14) || {quoted(column)})"
    )


def find_overlapping_files(
    data_files: Iterable[DataFile], key_ranges: Sequence[tuple[bytes, bytes]]
) -> list[DataFile]:
    """Return the files that may contain a key in ``key_ranges``, which must be sorted and disjoint."""
    upper_bounds = [high for _, high in key_ranges]

    def overlaps(file: DataFile) -> bool:
        index = bisect_left(upper_bounds, file.low)
        return index < len(key_ranges) and key_ranges[index][0] <= file.high

    return [
        file
        for file in data_files
        if key_ranges and (file.low is None or overlaps(file))
    ]


def compute_key_ranges(
    data_files: Iterable[DataFile], keys: DataFrame
) -> list[tuple[bytes, bytes]]:
    """Bucket ``cluster_key`` values by the files' key boundaries and return each bucket's min/max range, sorted.

    A range therefore overlaps a file only if the file's range contains at least one of its keys. With very many
    files the boundaries are downsampled, which widens the ranges but never misses a file.
    """
    file_ranges = (
        (file.low, file.high + b"\0") for file in data_files if file.low is not None
    )
    bounds = sorted(
        {bound[:_LIMIT_BYTES] for file_range in file_ranges for bound in file_range}
    )
    bounds = bounds[:: len(bounds) // _MOST_LIMITS + 1]

    def assign_buckets(batch: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in batch.to_pylist()], pa.int32()
        )

    buckets = keys.toDF("key").dropna().groupBy(arrow_udf(assign_buckets, "int")("key"))
    return sorted(
        (bytes(low), bytes(high))
        for _, low, high in buckets.agg(F.min("key"), F.max("key")).collect()
    )


@dataclass(frozen=True)
class TableFiles:
    """Reads and writes the files of the table in ``folder``. ``attached`` is its external Parquet source, if any."""

    spark: SparkSession
    folder: str
    schema: StructType
    attached: str | None = None

    @property
    def key_column(self) -> str | None:
        """The string column that files are clustered by, if the table has one."""
        string_columns = {
            field.name.lower(): field.name
            for field in self.schema
            if field.dataType == StringType()
        }
        return next(
            (string_columns[name] for name in _KEY_COLUMNS if name in string_columns),
            None,
        )

    @property
    def date_columns(self) -> list[str]:
        """The date partition column of a forecast table. Empty for other tables."""
        columns = [
            c.name
            for c in self.schema
            if c.name.lower() == "datadate" and isinstance(c.dataType, IntegralType)
        ]
        return columns if (self.key_column or "").lower() == "db_path" else []

    @property
    def placing_columns(self) -> list[str]:
        """The partition and clustering columns that determine which file a clustered row belongs in."""
        return [*self.date_columns, self.key_column] if self.key_column else []

    def uri(self, file: DataFile) -> str:
        return file.path if file.kind == ATTACHED else f"{self.folder}/{file.path}"

    def scan(self, data_files: Sequence[DataFile]) -> DataFrame:
        """Read the given files, adding each row's source file as ``FILE_COLUMN``."""
        scans = []
        for kind in sorted({file.kind for file in data_files} or {LOOSE}):
            uris = self._fewest_uris([file for file in data_files if file.kind == kind])
            reader = self.spark.read.schema(self.schema)
            if kind == CLUSTERED and self.date_columns:
                reader.schema(
                    StructType([*self.schema]).add(_WRITE_COLUMN, "string")
                ).option("basePath", self.folder)
            elif kind == ATTACHED and uris[0].startswith(f"{self.attached}/"):
                reader.option("basePath", self.attached)
            df = reader.parquet(*map(files.without_wildcards, uris))
            scans.append(
                df.select(
                    "*", df.metadataColumn("_metadata")["file_path"].alias(FILE_COLUMN)
                )
            )
        return reduce(
            DataFrame.union,
            (
                df.selectExpr(*map(quoted, self.schema.names), FILE_COLUMN)
                for df in scans
            ),
        )

    def values_in(
        self, data_files: Sequence[DataFile], columns: Sequence[str]
    ) -> DataFrame:
        """Return the values of ``columns`` per ``FILE_COLUMN``, deduplicated on a best-effort basis.

        Keys are long paths shared by thousands of rows. For managed files, tasks read them from the Parquet
        dictionaries to avoid copying and hashing them for every row. Attached files may be readable only by Spark.
        """
        is_key = [name.lower() for name in columns] == [(self.key_column or "").lower()]
        dfs = []
        if files_to_scan := [
            file for file in data_files if not is_key or file.kind == ATTACHED
        ]:
            dfs.append(
                self.scan(files_to_scan)
                .select(FILE_COLUMN, *map(quoted, columns))
                .distinct()
            )
        if managed_urls := [
            quote(self.uri(file))
            for file in data_files
            if is_key and file.kind != ATTACHED
        ]:
            urls_df = self.spark.createDataFrame(
                pa.table({FILE_COLUMN: managed_urls})
            ).repartition(min(len(managed_urls), get_shuffle_partitions(self.spark)))
            schema = StructType().add(FILE_COLUMN, "string").add(columns[0], "string")
            dfs.append(
                urls_df.mapInArrow(partial(_extract_distinct_keys, columns[0]), schema)
            )
        return reduce(DataFrame.union, dfs)

    def visible(self, rows: DataFrame) -> DataFrame:
        """Select only the columns in the table schema."""
        return rows.selectExpr(*map(quoted, self.schema.names))

    def count_by_file(
        self, data_files: Sequence[DataFile], rows: DataFrame
    ) -> dict[DataFile, int]:
        """Count scanned ``rows`` by source file. Files that contribute no rows are omitted."""
        counts = {
            files.from_spark(url): count
            for url, count in rows.groupBy(FILE_COLUMN).count().collect()
        }
        files_by_uri = {self.uri(file): file for file in data_files}
        return {files_by_uri[uri]: count for uri, count in counts.items()}

    def in_key_order(
        self, rows: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Range-partition by key and sort within partitions. Skewed keys are split by source partition ID."""
        if not self.key_column:
            return (
                rows.repartition(num_partitions)
                if num_partitions
                else rows.hint("rebalance")
            )
        range_keys = [
            *map(quoted, self.date_columns),
            cluster_key(self.key_column),
            spark_partition_id(),
        ]
        partitioned_df = (
            rows.repartitionByRange(num_partitions, *range_keys)
            if num_partitions
            else rows.repartitionByRange(*range_keys)
        )
        return partitioned_df.sortWithinPartitions(*map(quoted, self.placing_columns))

    def write(self, rows: DataFrame, kind: str, rows_per_file: int) -> list[DataFile]:
        """Write each partition to new files of the given ``kind``, preserving row order."""
        write_dir = f"{_WRITE_COLUMN}={uuid4().hex[:12]}"
        partition_columns = self.date_columns if kind == CLUSTERED else []
        if partition_columns:
            enable_concurrent_writers(rows.sparkSession)
        rows.write.partitionBy(*partition_columns).option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(f"{self.folder}/{write_dir}")
        written_files = files.list_folder(f"{self.folder}/{write_dir}", recursive=True)
        paths = [
            f"{write_dir}/{path}" for path in written_files if path.endswith(".parquet")
        ]
        files_per_dir = Counter(map(dirname, paths))
        return [DataFile(path, kind, files_per_dir[dirname(path)]) for path in paths]

    def measured(self, data_files: Sequence[DataFile]) -> list[DataFile]:
        """Return the files with min/max key statistics, computed by reading only the key column."""
        keys_df = self.values_in(data_files, [self.key_column])
        key = cluster_key(self.key_column)
        # Without the count, Spark would optimize away the scan's distinct and sort every row to compare keys.
        stats = (
            keys_df.filter(key.isNotNull())
            .groupBy(FILE_COLUMN)
            .agg(F.min(key), F.max(key), F.count("*"))
            .collect()
        )
        key_ranges = {
            files.from_spark(url): {"low": bytes(low), "high": bytes(high)}
            for url, low, high, _ in stats
        }
        return [
            file._replace(**key_ranges.get(self.uri(file), _EMPTY_KEY_RANGE))
            for file in data_files
        ]

    def save_manifest(self, data_files: Iterable[DataFile]) -> str:
        """Write a manifest of the given files and return its file name."""
        name = f"_files-{uuid4().hex[:12]}"
        buffer = pa.BufferOutputStream()
        entries = pa.Table.from_pylist(
            [file._asdict() for file in sorted(data_files)], _MANIFEST_SCHEMA
        )
        pq.write_table(entries, buffer, compression="zstd")
        files.replace_file(f"{self.folder}/{name}", [buffer.getvalue()])
        return name

    def load_manifest(self, name: str | None) -> list[DataFile]:
        if name is None:
            return []
        with files.open_file(f"{self.folder}/{name}") as manifest:
            return [
                DataFile(**entry)
                for entry in pq.ParquetFile(manifest).read().to_pylist()
            ]

    def _fewest_uris(self, data_files: Sequence[DataFile]) -> list[str]:
        """Return the URIs to read, collapsing fully selected directories because Spark looks up every input path."""
        selected_per_dir = Counter(dirname(file.path) for file in data_files)
        return sorted(
            {
                (
                    dirname(self.uri(f))
                    if f.peers == selected_per_dir[dirname(f.path)]
                    else self.uri(f)
                )
                for f in data_files
            }
        )


def _extract_distinct_keys(
    column: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct keys in each record batch of each file, skipping files that predate the key column."""
    for url in (url for batch in batches for url in batch[FILE_COLUMN].to_pylist()):
        with files.open_file(files.from_spark(url)) as source:
            if key_columns := [
                name
                for name in pq.read_schema(source).names
                if name.lower() == column.lower()
            ]:
                parquet_file = pq.ParquetFile(source, read_dictionary=key_columns)
                for key_batch in parquet_file.iter_batches(
                    _KEYS_PER_BATCH, columns=key_columns, use_threads=False
                ):
                    keys = key_batch.column(0).unique().dictionary_decode()
                    yield pa.record_batch(
                        {FILE_COLUMN: pa.repeat(url, len(keys)), column: keys}
                    )
