"""Materialize intermediate tables on shared storage and check table sizes before broadcasting."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from isopleth.functions import quoted

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.isopleth.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Fixed overhead per value in a row and per row in a hash table, excluding the payload.
_VALUE_BYTES, _ROW_BYTES = 8, 32

# Decoded size of each intermediate table, keyed by folder name and collected during the write.
_size_observations: dict[str, Observation] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so Python tasks and Spark resolve it to the same location."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return filesystem.makeQualified(hadoop_path).toString()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory. It is deleted when the application exits."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return f"{_create_app_folder(spark.sparkContext, checkpoint_dir)}/{label}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str, measured: bool = True) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    The result is computed once and survives executor loss, and its size is recorded. Measuring adds a small
    per-row overhead, so pass ``measured=False`` for bulk data that will not be broadcast.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label), measured)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a ``new_scratch_path`` and delete it on exit, so long-running streams don't accumulate scratch data."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
        filesystem.delete(hadoop_path, True)
        _size_observations.pop(hadoop_path.getName(), None)


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Context manager version of ``materialize`` that deletes the data on exit."""
    with scratch_folder(rows.sparkSession, label) as folder:
        yield _write_and_read(rows, folder)


def get_file_bytes(df: DataFrame) -> int:
    """Return the total size of a table scan's source files, ignoring any filter or projection."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )


def estimate_decoded_bytes(df: DataFrame) -> int:
    """Estimate a stored table's in-memory size as a hash table. For a filter or projection, this is an upper bound."""
    folders = {path.split("/")[-2] for path in df.inputFiles()}
    if folders and folders <= _size_observations.keys():
        return sum(_size_observations[folder].get["bytes"] for folder in folders)
    return df.selectExpr(_table_size_sql(df.schema)).first()["bytes"]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum decoded size of a broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a stored table can be broadcast. File size alone is not enough, as Parquet can compress 100x."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return get_file_bytes(df) <= threshold and estimate_decoded_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small enough. Larger tables fall back to a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table and broadcast it if small. Knowing its size up front avoids shuffling the large side."""
    return broadcast_if_small(materialize(rows, label))


def _write_and_read(rows: DataFrame, folder: str, measured: bool = True) -> DataFrame:
    if measured:
        observation = _size_observations[folder.rsplit("/", 1)[1]] = Observation()
        rows = rows.observe(observation, expr(_table_size_sql(rows.schema)))
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _table_size_sql(schema: StructType) -> str:
    column_sizes = (
        _value_size_sql(quoted(field.name), field.dataType) for field in schema
    )
    return f"coalesce(sum({' + '.join([f'{_ROW_BYTES}L', *column_sizes])}), 0) AS bytes"


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression for the decoded size of ``value``."""
    fixed_size = f"{_VALUE_BYTES}L"
    if isinstance(data_type, StringType | BinaryType):
        return f"{fixed_size} + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                fixed_size,
                *(
                    _value_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        keys_size = _value_size_sql(f"map_keys({value})", ArrayType(data_type.keyType))
        return f"{keys_size} + {_value_size_sql(f'map_values({value})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql("item", data_type.elementType)
        variable_size = (
            f"aggregate({value}, 0L, (total, item) -> total + {element_size})"
        )
        return f"{fixed_size} + coalesce({variable_size if 'item' in element_size else f'array_size({value}) * ({element_size})'}, 0)"
    return fixed_size


def _resolve_hadoop_path(context: SparkContext, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


@cache
def _create_app_folder(context: SparkContext, shared: str | None) -> str:
    """Create the application's scratch folder under ``shared`` and register it for deletion on exit."""
    if shared is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        shared = f"file:{tempfile.gettempdir()}"
    filesystem, app_folder = _resolve_hadoop_path(
        context, f"{shared}/isopleth-{uuid4().hex}"
    )
    filesystem.mkdirs(app_folder)
    filesystem.deleteOnExit(app_folder)
    return filesystem.makeQualified(app_folder).toString()
