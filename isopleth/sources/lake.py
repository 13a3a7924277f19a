"""File-backed object storage laid out as ``<root>/<bucket>/<key>``, used for both the lake and the staging area.

Executors list, read and write the files. Spark's ``binaryFile`` source is not used: it skips empty files, loads each
file in full, and misses overwritten files when streaming. An ordinary key maps directly to a path. Keys that are not
safe paths, such as ``a//b`` or ``../c``, are percent-encoded, and overlong names are split across subfolders. If both
``a/b`` and ``a/b/c`` exist, whichever ``b`` was created second gets the suffix ``%%``.

Deletes are soft: a delete marker (tombstone) is written next to the object, as in a versioned object store. The
tombstone identifies the deleted content and hides it from every listing and stream; physical removal is left to the
store's retention policy.
"""

import hashlib
import logging
import posixpath
import re
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_type

from isopleth.datasets import DATASETS, Dataset, find_dataset
from isopleth.functions.objects import is_forecast_file, partition_value
from isopleth.scratch import qualify_path
from isopleth.session import repartition_for_parallelism
from isopleth.sources import files

logger = logging.getLogger(__name__)

_OBJECT_KEY_FIELDS = {"bucket": pa.string(), "object_key": pa.string()}
_FILE_FIELDS = {"size_bytes": pa.int64(), "file_uri": pa.string(), "stamp": pa.string()}
_LISTING_SCHEMA = pa.schema(_OBJECT_KEY_FIELDS | _FILE_FIELDS | {"deleted": pa.bool_()})
_CONTENTS_SCHEMA = pa.schema(_OBJECT_KEY_FIELDS | {"content": pa.binary()})
_FOLDERS_SCHEMA = pa.schema({"folder": pa.string()})
_SUBTREES_SCHEMA = pa.schema({"folder": pa.string(), "recursive": pa.bool_()})
_SUBTREES_PER_BUCKET = 16
# Stores record mtimes to a second or finer. A file newer than this could be modified again without its mtime changing.
_MTIME_GRACE_NANOSECONDS = 2 * 10**9

_UNSAFE_CHARS_PATTERN = re.compile(r"^[._]|[%:/\\\x00-\x1f]")
_SECOND, _CONTINUED = "%%", "%-"
# File names are limited to 255 bytes, and a tombstone's name is slightly longer than its object's.
_LONGEST_NAME_BYTES, _SPLIT_CHARACTERS = 240, 58
_NAME_SUFFIX_PATTERN = re.compile(f"{_CONTINUED}/|%+(?![^/])")


class Lake:
    """An object store under ``root``, which may be any URI accessible to both Hadoop and Arrow."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root).rstrip("/")

    def objects(
        self, *prefixes: str, bucket: str | None = None, deleted: bool = False
    ) -> DataFrame:
        """List ``bucket``, ``object_key``, ``size_bytes``, ``file_uri`` and ``stamp``, optionally filtered by prefix.

        ``stamp`` is a fingerprint of size and mtime that is stable until the file is rewritten; it is null for the
        first two seconds. Rows are repartitioned evenly so that downstream steps can read the files in parallel. With
        ``deleted``, soft-deleted files are listed instead, for a retention job to reclaim.
        """
        return (
            self.stored_files(*prefixes, bucket=bucket)
            .where(col("deleted") == deleted)
            .drop("deleted")
        )

    def stored_files(self, *prefixes: str, bucket: str | None = None) -> DataFrame:
        """List both live and soft-deleted files, with the columns of ``objects`` plus a ``deleted`` flag."""
        if not all(prefix.strip("/") for prefix in prefixes):
            raise ValueError("A key prefix must not be empty.")
        top_folders = list(_list_top_folders(self.root, prefixes, bucket))
        if not top_folders:
            logger.warning("There is no bucket in %s.", self.root)
        return repartition_for_parallelism(
            self._files_below(
                self.spark.createDataFrame(
                    pa.Table.from_pylist(top_folders, _FOLDERS_SCHEMA)
                )
            )
        )

    def inventory(
        self, *datasets: str | Dataset, bucket: str | None = None
    ) -> DataFrame:
        """List the objects of the given datasets (default: all) with key-derived metadata, without opening them."""
        selected_datasets = [find_dataset(dataset) for dataset in datasets or DATASETS]
        dataset_name_exprs = [
            when(col("object_key").startswith(f"{dataset.prefix}/"), dataset.name)
            for dataset in selected_datasets
        ]
        return self.objects(
            *(dataset.prefix for dataset in selected_datasets), bucket=bucket
        ).select(
            coalesce(*dataset_name_exprs).alias("dataset"),
            "bucket",
            "object_key",
            "size_bytes",
            is_forecast_file("object_key").alias("is_forecast_file"),
            partition_value("object_key", "date").alias("run_date"),
            partition_value("object_key", "cycle").alias("cycle"),
        )

    def dataset_files(
        self, dataset: Dataset, bucket: str | None = None, key: str | None = None
    ) -> DataFrame:
        """List a dataset's forecast files, or just the one at ``key``."""
        if key is None:
            return self.objects(dataset.prefix, bucket=bucket).where(
                is_forecast_file("object_key")
            )
        if not key.startswith(f"{dataset.prefix}/"):
            raise ValueError(
                f"Key {key!r} lies outside the prefix of dataset {dataset.name!r}."
            )
        return self.objects(posixpath.dirname(key), bucket=bucket).where(
            col("object_key") == key
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed objects one at a time, returning ``bucket``, ``object_key`` and the full ``content``."""
        return _flat_map(
            listing_df.select("bucket", "object_key", "file_uri"),
            _read_object,
            _CONTENTS_SCHEMA,
            batch_rows=1,
        )

    def arrivals(self, dataset: str | Dataset) -> DataFrame:
        """Stream a dataset's new and overwritten files as ``objects`` rows, for stores without a change log.

        Each micro-batch is one poll, in which executors list the folder without opening the files. The streaming state
        holds every file's path, size and mtime, and a file is emitted unless the previous poll saw the same version.
        This also holds across restarts and when an old version is restored. A file with a null ``stamp`` is emitted
        again once it has one. The stream must be written in update mode.
        """
        polls_df = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        list_dataset_folders = partial(
            _list_top_folders, self.root, [find_dataset(dataset).prefix]
        )
        folders_df = _flat_map(
            polls_df.selectExpr("value AS poll"),
            list_dataset_folders,
            _FOLDERS_SCHEMA,
            keep=["poll"],
        )
        listing_df = self._files_below(repartition_for_parallelism(folders_df))
        grouped_by_version = listing_df.where(
            ~col("deleted") & is_forecast_file("object_key")
        ).groupBy(*_OBJECT_KEY_FIELDS, *_FILE_FIELDS)
        # The last even and odd polls that saw a version are consecutive only if the previous poll also saw it.
        last_even_poll, last_odd_poll = (
            F.max(when(col("poll") % 2 == parity, col("poll"))) for parity in (0, 1)
        )
        versions_df = grouped_by_version.agg(
            F.abs(last_even_poll - last_odd_poll).eqNullSafe(1).alias("known")
        )
        return versions_df.where("stamp IS NULL OR NOT known").drop("known")

    def put(self, objects_df: DataFrame) -> None:
        """Store each row's ``content`` at its ``bucket`` and ``object_key``; null content deletes the object."""
        _for_each(
            objects_df.select("bucket", "object_key", "content"),
            partial(_put_object, self.root),
        )

    def copy_in(self, objects_df: DataFrame) -> None:
        """Copy the file at each row's ``file_uri`` to its ``bucket`` and ``object_key``."""
        _for_each(
            repartition_for_parallelism(
                objects_df.select("bucket", "object_key", "file_uri")
            ),
            partial(_copy_object, self.root),
        )

    def delete(self, objects_df: DataFrame) -> None:
        """Soft-delete the object at each row's ``bucket`` and ``object_key``. Missing objects are ignored.

        An object stays deleted until ``put`` stores it again or an external writer overwrites it with different content.
        """
        self.put(
            repartition_for_parallelism(
                objects_df.select(
                    "bucket", "object_key", lit(None).cast("binary").alias("content")
                )
            )
        )

    def clear(self, listing_df: DataFrame) -> None:
        """Soft-delete the listed downloads once processed. A re-downloaded file reappears even if it is unchanged."""
        _for_each(
            repartition_for_parallelism(listing_df.select("file_uri")),
            partial(_write_tombstone, by_content=False),
        )

    def holds(self, file_uri: Column) -> Column:
        """Check whether the object at a row's ``bucket`` and ``object_key`` has the same content as ``file_uri``."""
        return _apply_nondeterministic_udf(
            partial(_has_same_content, self.root),
            pa.bool_(),
            "bucket",
            "object_key",
            file_uri,
        )

    def _files_below(self, folders_df: DataFrame) -> DataFrame:
        """Recursively list the files under each ``folder``, passing the other columns through."""
        passthrough_columns = folders_df.drop("folder").columns
        subtrees_df = repartition_for_parallelism(
            _flat_map(
                folders_df,
                partial(_list_subtrees, self.root),
                _SUBTREES_SCHEMA,
                keep=passthrough_columns,
            )
        )
        return _flat_map(
            subtrees_df,
            partial(_list_objects, self.root),
            _LISTING_SCHEMA,
            keep=passthrough_columns,
        )


def file_checksum(file_uri: Column | str = "file_uri") -> Column:
    """Compute a file's SHA-256, reading it in blocks. Returns null for a null URI."""
    return _apply_nondeterministic_udf(
        lambda uri: uri and _sha256(uri), pa.string(), file_uri
    )


def read_header_and_trailer(file_uri: str = "file_uri") -> Column:
    """Read a file's first and last four bytes, which are all that the format marker checks need."""
    return _apply_nondeterministic_udf(_read_marker_bytes, pa.binary(), file_uri)


def spool_uploads(uploads_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to a file in ``folder`` named by ``checksum``, and replace it with ``file_uri``."""
    file_uri = _apply_nondeterministic_udf(
        partial(_spool_content, folder), pa.string(), "checksum", "content"
    )
    return uploads_df.withColumn("file_uri", file_uri).drop("content")


def _apply_nondeterministic_udf(
    func: Callable, return_type: pa.DataType, *columns: Column | str
) -> Column:
    """Apply ``func`` to each row as an Arrow UDF.

    The UDF is marked non-deterministic so that Spark never duplicates the call into a filter and opens a file twice.
    """

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            (func(*(value.as_py() for value in row)) for row in zip(*arrays)),
            return_type,
        )

    return arrow_udf(apply_to_batch, from_arrow_type(return_type)).asNondeterministic()(
        *columns
    )


def _encode_key_segment(segment: str) -> list[str]:
    """Encode a key segment as path components, escaping characters that would hide a file or allow path traversal."""

    def escape(text: str) -> str:
        return _UNSAFE_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match.group()):02X}", text
        )

    if len(escape(segment).encode()) <= _LONGEST_NAME_BYTES:
        return [escape(segment) or "%"]
    *leading_chunks, last_chunk = (
        escape(segment[offset : offset + _SPLIT_CHARACTERS])
        for offset in range(0, len(segment), _SPLIT_CHARACTERS)
    )
    return [*(chunk + _CONTINUED for chunk in leading_chunks), last_chunk]


def _folder_path(prefix: str) -> str:
    return "/".join(
        name
        for segment in prefix.rstrip("/").split("/")
        for name in _encode_key_segment(segment)
    )


def _folder_uri(root: str, names: list[str]) -> str:
    """Resolve the URI of an existing or new folder, suffixing any path component that collides with a file."""
    if not names or files.is_folder("/".join([root, *names])):
        return "/".join([root, *names])
    uri = f"{_folder_uri(root, names[:-1])}/{names[-1]}"
    return uri + _SECOND if files.is_file(uri) else uri


def _object_uri(root: str, bucket: str, key: str) -> str:
    *folders, name = (
        name
        for segment in (bucket, *key.split("/"))
        for name in _encode_key_segment(segment)
    )
    uri = f"{_folder_uri(root, folders)}/{name}"
    return uri + _SECOND if files.is_folder(uri) else uri


def _marker(path: str) -> str:
    folder, name = posixpath.split(path)
    return posixpath.join(folder, f".{name}.deleted")


def _file_fingerprint(file_info: FileInfo) -> str:
    return f"{file_info.size}@{file_info.mtime_ns}"


def _write_tombstone(file_uri: str, by_content: bool = True) -> None:
    fingerprint = _file_fingerprint(files.describe(file_uri))
    checksum = _sha256(file_uri) if by_content else ""
    files.replace_file(_marker(file_uri), [f"{fingerprint} {checksum}".encode()])


def _is_deleted(uri: str) -> bool:
    """Check whether a file matches its tombstone.

    Comparing size and mtime avoids reading an unmodified file. Otherwise, the checksum is compared if one was recorded.
    """
    fingerprint, _, checksum = files.read_text(_marker(uri)).partition(" ")
    return bool(fingerprint) and (
        fingerprint == _file_fingerprint(files.describe(uri))
        or (bool(checksum) and checksum == _sha256(uri))
    )


def _is_hidden(path: str) -> bool:
    return any(name.startswith(".") for name in path.split("/"))


def _flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    schema: pa.Schema,
    batch_rows: int = 10_000,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with each row's fields on the executors, and return the rows that it yields.

    The ``keep`` columns are not passed to ``func`` but are copied to each output row.
    """
    schema = pa.schema(
        [
            *schema,
            *(pa.field(name, to_arrow_type(df.schema[name].dataType)) for name in keep),
        ]
    )

    def expand_row(row: dict) -> Iterator[dict]:
        passthrough_values = {name: row.pop(name) for name in keep}
        return (result | passthrough_values for result in func(**row))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in expand_row(row)
        )
        while chunk := list(islice(output_rows, batch_rows)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _for_each(df: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` with each row's fields on the executors. It must be idempotent because tasks can be retried."""

    def apply_action(**row) -> list[dict]:
        action(**row)
        return []

    _flat_map(df, apply_action, pa.schema({"done": pa.bool_()})).write.format(
        "noop"
    ).mode("append").save()


def _list_top_folders(
    root: str, prefixes: Sequence[str], bucket: str | None = None
) -> Iterator[dict]:
    for bucket_path in (
        files.list_subfolders(root)
        if bucket is None
        else ["/".join(_encode_key_segment(bucket))]
    ):
        for prefix_path in [f"/{_folder_path(prefix)}" for prefix in prefixes] or [""]:
            yield {"folder": bucket_path + prefix_path}


def _list_subtrees(root: str, folder: str) -> Iterator[dict]:
    """Split a folder into subtrees so that no single task lists a whole bucket.

    Traverses breadth-first until the tree fans out, usually at the date partitions.
    """
    current_level = [_folder_uri(root, folder.split("/")).removeprefix(f"{root}/")]
    while 0 < len(current_level) < _SUBTREES_PER_BUCKET:
        yield from ({"folder": parent, "recursive": False} for parent in current_level)
        current_level = [
            f"{parent}/{name}"
            for parent in current_level
            for name in files.list_subfolders(f"{root}/{parent}")
        ]
    yield from ({"folder": subtree, "recursive": True} for subtree in current_level)


def _list_objects(root: str, folder: str, recursive: bool) -> Iterator[dict]:
    now_ns = time.time_ns()
    entries = {
        f"{folder}/{path}": entry
        for path, entry in files.list_folder(f"{root}/{folder}", recursive).items()
    }
    for path, entry in entries.items():
        if entry.is_file and not _is_hidden(path):
            bucket, *key_segments = map(
                unquote, _NAME_SUFFIX_PATTERN.sub("", path).split("/")
            )
            deleted = _marker(path) in entries and _is_deleted(f"{root}/{path}")
            fingerprint = (
                _file_fingerprint(entry)
                if abs(now_ns - (entry.mtime_ns or now_ns)) > _MTIME_GRACE_NANOSECONDS
                else None
            )
            yield dict(
                zip(
                    _LISTING_SCHEMA.names,
                    (
                        bucket,
                        "/".join(key_segments),
                        entry.size,
                        f"{root}/{path}",
                        fingerprint,
                        deleted,
                    ),
                )
            )


def _read_object(file_uri: str, **names: str) -> list[dict]:
    return [names | {"content": b"".join(files.read_blocks(file_uri))}]


def _store(
    root: str, bucket: str, key: str, get_blocks: Callable[[], Iterable[bytes]]
) -> None:
    uri = _object_uri(root, bucket, key)
    try:
        files.replace_file(uri, get_blocks())
    except OSError:
        # A concurrent task may have created a file where this path needs a folder, or vice versa. Retry if so.
        if _object_uri(root, bucket, key) == uri:
            raise
        _store(root, bucket, key, get_blocks)
    if files.is_file(_marker(uri)):
        files.replace_file(_marker(uri), [])


def _put_object(root: str, bucket: str, object_key: str, content: bytes | None) -> None:
    if content is not None:
        _store(root, bucket, object_key, lambda: [content])
    elif files.is_file(uri := _object_uri(root, bucket, object_key)):
        _write_tombstone(uri)


def _copy_object(root: str, bucket: str, object_key: str, file_uri: str) -> None:
    _store(root, bucket, object_key, partial(files.read_blocks, file_uri))


def _spool_content(folder: str, checksum: str, content: bytes) -> str:
    uri = f"{folder}/{checksum}"
    files.replace_file(uri, [content])
    return uri


def _has_same_content(root: str, bucket: str, key: str, file_uri: str | None) -> bool:
    if file_uri is None:
        return False
    uri = _object_uri(root, bucket, key)
    return (
        files.is_file(uri)
        and not _is_deleted(uri)
        and _sha256(uri) == _sha256(file_uri)
    )


def _sha256(uri: str) -> str:
    digest = hashlib.sha256()
    for block in files.read_blocks(uri):
        digest.update(block)
    return digest.hexdigest()


def _read_marker_bytes(uri: str) -> bytes:
    with files.open_file(uri) as source:
        size = source.size()
        return (
            source.read()
            if size <= 8
            else source.read_at(4, 0) + source.read_at(4, size - 4)
        )
