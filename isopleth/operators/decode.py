"""Decode a table of forecast files into one row per message and grid point.

Decoding takes two passes. ``inspect_files`` validates each entire file without unpacking any values, and splits it
into chunks at message boundaries. ``decode_files`` distributes those chunks across the cluster. As a result, a corrupt
file produces no rows, and a large file is decoded by many tasks. Files are referenced by a ``file_uri`` column and read
directly by the tasks, so their bytes are never shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import islice, product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, inline, lit, struct
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from isopleth.functions import sql_literal
from isopleth.regions import REGION_BOUNDS
from isopleth.session import get_max_concurrent_writers
from isopleth.sources.files import open_file
from isopleth.sources.grib import GribError, Message, read_messages

# A chunk ends once it reaches this many grid points, or when the cycle date changes. If a single message makes a chunk
# much larger, the chunk is split into parts that each cover a range of the grid's rows.
CHUNK_POINTS = 500_000
PART_POINTS = 2_000_000
_CHUNKS_PER_TASK = 64
_BATCH_POINTS = 500_000
_WORK_SORT_KEY = ("place", "start", "part")

_CHUNK_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "first_message": pa.int32(),
        "points": pa.int64(),
        "_date": pa.int32(),
    }
)
_INSPECTION_TYPE = pa.struct({"problem": pa.string(), "chunks": pa.list_(_CHUNK_TYPE)})
_METADATA_FIELDS = {
    "message": pa.int32(),
    "datadate": pa.int32(),
    "datatime": pa.int32(),
    "validitydate": pa.int32(),
    "validitytime": pa.int32(),
    "steprange": pa.string(),
    "perturbationnumber": pa.int32(),
}
_GRID_FIELDS = dict.fromkeys(
    ("latitudes", "longitudes", "values"), pa.list_(pa.float64())
)
_FIELD_TYPE = pa.struct(_METADATA_FIELDS | _GRID_FIELDS | {"region": pa.string()})


def inspect_files(
    files: DataFrame,
    known_error: Column | None = None,
    max_messages: int | None = None,
    chunk_points: int = CHUNK_POINTS,
) -> DataFrame:
    """Validate each file, adding ``problem`` (the error message, or null) and ``chunks`` for ``decode_files``.

    Files with a ``known_error`` are not opened. If ``max_messages`` is set, reading stops after that many messages.
    """
    if max_messages is not None and max_messages < 1:
        raise ValueError("max_messages must be positive, or None for all messages.")

    def inspect_batch(file_uris: pa.Array, errors: pa.Array) -> pa.Array:
        results = [
            (
                {"problem": error}
                if error
                else _inspect_file(file_uri.as_py(), max_messages, chunk_points)
            )
            for file_uri, error in zip(file_uris, errors.to_pylist())
        ]
        return pa.array(results, _INSPECTION_TYPE)

    inspect_udf = arrow_udf(
        inspect_batch, from_arrow_type(_INSPECTION_TYPE)
    ).asNondeterministic()
    inspection = inspect_udf("file_uri", lit(known_error).cast("string"))
    return files.withColumn("verdict", inspection).select(*files.columns, "verdict.*")


def decode_files(
    inspected: DataFrame,
    passthrough_cols: Sequence[str],
    regions: Column | None = None,
    unit: str = "K",
    part_points: int = PART_POINTS,
    order: Column | None = None,
) -> DataFrame:
    """Decode the valid files in a materialized ``inspect_files`` result, preserving ``passthrough_cols``.

    Given a list of ``regions`` per file, each message is read once and cropped to each region, which is recorded in a
    ``region`` column. Points outside the region bounds are never unpacked. Missing points keep their row, with a null
    value. Python returns one array per message, and Spark explodes it into rows. Given a file ``order``, each task
    decodes a contiguous range, so the output rows are clustered without being shuffled or sorted. Each task is also
    limited to the number of cycle date partitions it can write without a sort.
    """
    chunks = inspected.where("problem IS NULL").select("*", inline("chunks"))
    points_by_date = dict(chunks.groupBy("_date").sum("points").collect())
    total_points = sum(points_by_date.values())
    num_parts_sql = f"greatest(1, points div {part_points})"
    part_cols = [
        expr(f"{num_parts_sql} AS parts"),
        expr(f"explode(sequence(0, {num_parts_sql} - 1)) AS part"),
    ]
    regions_col = lit(regions).cast("array<string>").alias("regions")
    work_cols = [
        struct(*passthrough_cols).alias("kept"),
        "file_uri",
        "start",
        "stop",
        *part_cols,
        "first_message",
        regions_col,
    ]
    work_items = chunks.select(*work_cols, "_date", lit(order).alias("place"))

    num_tasks = max(
        total_points // (_CHUNKS_PER_TASK * CHUNK_POINTS),
        inspected.sparkSession.sparkContext.defaultParallelism,
    )
    if order is None:
        partitioned = work_items.repartition(num_tasks)
    else:
        partitioned = _partition_work(
            work_items, num_tasks, points_by_date
        ).sortWithinPartitions(*_WORK_SORT_KEY)
    schema = StructType([work_items.schema["kept"]]).add(
        "field", from_arrow_type(_FIELD_TYPE)
    )
    fields = partitioned.drop("_date", "place").mapInArrow(_decode_chunks, schema)
    return fields.selectExpr(
        "kept", "field", "posexplode(field.values) AS (point, value)"
    ).selectExpr(
        "kept.*",
        *([] if regions is None else ["field.region"]),
        *(f"field.{name}" for name in _METADATA_FIELDS),
        f"{sql_literal(unit)} AS units",
        "field.latitudes[int(point div size(field.longitudes))] AS latitude",
        "field.longitudes[point % size(field.longitudes)] AS longitude",
        "nanvl(value, NULL) AS value",
    )


def _partition_work(
    work_items: DataFrame, num_tasks: int, points_by_date: Mapping[int, int]
) -> DataFrame:
    """Range-partition the work items.

    If the dates exceed the concurrent writer limit, split them into ranges and allocate tasks by point count.
    """
    dates = sorted(points_by_date)
    max_dates = get_max_concurrent_writers(work_items.sparkSession)
    if not max_dates or len(dates) <= max_dates:
        return work_items.repartitionByRange(num_tasks, *_WORK_SORT_KEY)

    total_points = sum(points_by_date.values()) or 1
    range_dfs = []
    for offset in range(0, len(dates), max_dates):
        date_range = dates[offset : offset + max_dates]
        # Use at least two partitions, because Spark runs a union of single partitions as one task.
        num_partitions = max(
            2,
            ceil(
                num_tasks
                * sum(points_by_date[date] for date in date_range)
                / total_points
            ),
        )
        range_df = work_items.where(col("_date").between(date_range[0], date_range[-1]))
        range_dfs.append(range_df.repartitionByRange(num_partitions, *_WORK_SORT_KEY))
    return reduce(DataFrame.union, range_dfs)


def _inspect_file(file_uri: str, max_messages: int | None, chunk_points: int) -> dict:
    chunks: list[dict] = []
    start = 0
    with open_file(file_uri) as stream:
        try:
            for message_index, (message, stop) in enumerate(
                islice(read_messages(stream, 0, stream.size()), max_messages)
            ):
                date, _ = _encode_date_and_time(message.cycle)
                if (
                    not chunks
                    or chunks[-1]["points"] >= chunk_points
                    or chunks[-1]["_date"] != date
                ):
                    chunks.append(
                        {
                            "start": start,
                            "first_message": message_index,
                            "points": 0,
                            "_date": date,
                        }
                    )
                chunks[-1]["points"] += message.points
                chunks[-1]["stop"] = start = stop
        except GribError as error:
            return {"problem": str(error)}
    return {"chunks": chunks} if chunks else {"problem": "the file is empty"}


def _decode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_indices, fields, buffered_points = [], [], 0
        for chunk_index, chunk in enumerate(batch.drop_columns("kept").to_pylist()):
            for field in _decode_chunk(**chunk):
                chunk_indices.append(chunk_index)
                fields.append(field)
                buffered_points += len(field["values"])
                if buffered_points >= _BATCH_POINTS:
                    yield _build_field_batch(batch, chunk_indices, fields)
                    chunk_indices, fields, buffered_points = [], [], 0
        if fields:
            yield _build_field_batch(batch, chunk_indices, fields)


def _build_field_batch(
    chunks: pa.RecordBatch, chunk_indices: list[int], fields: list[dict]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "kept": chunks["kept"].take(chunk_indices),
            "field": pa.array(fields, _FIELD_TYPE),
        }
    )


def _decode_chunk(
    file_uri: str,
    start: int,
    stop: int,
    parts: int,
    part: int,
    first_message: int,
    regions: list[str] | None,
) -> Iterator[dict]:
    with open_file(file_uri) as stream:
        for message_index, (message, _) in enumerate(
            read_messages(stream, start, stop), first_message
        ):
            height, width = message.rows.size, message.columns.size
            if not message.points:
                continue
            part_rows = np.arange(height * part // parts, height * (part + 1) // parts)
            for region, column_offset in product(
                regions or [None], range(0, width, PART_POINTS)
            ):
                part_columns = np.arange(
                    column_offset, min(column_offset + PART_POINTS, width)
                )
                rows, columns = _crop(message, part_rows, part_columns, region)
                if rows.size and columns.size:
                    yield _metadata(message_index, message) | {
                        "region": region,
                        "latitudes": message.latitudes(rows),
                        "longitudes": message.longitudes(columns),
                        "values": message.values_at(
                            np.add.outer(rows * width, columns).ravel()
                        ),
                    }


def _crop(
    message: Message, rows: np.ndarray, columns: np.ndarray, region: str | None
) -> tuple[np.ndarray, ...]:
    if region is None:
        return rows, columns
    south, north, west, east = REGION_BOUNDS[region]
    latitudes = message.latitudes(rows)
    longitudes = message.longitudes(columns)
    signed_lons = np.where(longitudes >= 180, longitudes - 360, longitudes)
    return (
        rows[(south <= latitudes) & (latitudes <= north)],
        columns[(west <= signed_lons) & (signed_lons <= east)],
    )


def _metadata(message_index: int, message: Message) -> dict:
    times = (
        *_encode_date_and_time(message.cycle),
        *_encode_date_and_time(message.valid),
    )
    return dict(
        zip(_METADATA_FIELDS, (message_index, *times, message.step, message.member))
    )


def _encode_date_and_time(timestamp: datetime) -> tuple[int, int]:
    return (
        timestamp.year * 10_000 + timestamp.month * 100 + timestamp.day,
        timestamp.hour * 100 + timestamp.minute,
    )
