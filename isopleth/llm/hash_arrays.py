"""A hash table from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A hash's leading bits select a shard (one Arrow file), and the next few select a bucket of about eight entries in it.
Only the following 32 bits are stored, giving about two false positives per billion lookups of missing hashes; an exact
table stores the remaining bits too. There are few distinct rows of counts, so they are dictionary-encoded.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from isopleth.llm.arrays import lengths_to_offsets, runs
from isopleth.sources import files

LookupFn = Callable[[np.ndarray], np.ndarray]

_MOST_OPEN_SHARDS, _SEARCHES_AT_ONCE = 8192, 2**14


@dataclass(frozen=True)
class HashTable:
    """A hash table stored as a directory of 2^``shard_bits`` shard files, with ``columns`` counts per row."""

    folder: str
    shard_bits: int
    columns: int
    exact: bool

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard index of each hash. Sorted hashes map to non-decreasing indices."""
        return hashes >> 1 >> 63 - self.shard_bits

    def write_shard(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> int:
        """Write a shard's sorted, distinct hashes and their counts, and return the file size in bytes.

        The write is atomic, so retries are safe.
        """
        bucket_bits = max(len(hashes).bit_length() - 3, 1)
        buckets, keys = self._split(hashes, bucket_bits)
        rows = pa.py_buffer(np.ascontiguousarray(counts, "<i8"))
        rows = pa.Array.from_buffers(
            pa.binary(8 * self.columns), len(hashes), [None, rows]
        ).dictionary_encode()
        arrays = {
            "buckets": lengths_to_offsets(
                np.bincount(buckets, minlength=2**bucket_bits)
            ).astype(np.uint32),
            "keys": keys,
            "row_numbers": rows.indices.to_numpy().astype(
                np.min_scalar_type(len(rows.dictionary))
            ),
            "rows": np.frombuffer(b"".join(rows.dictionary.to_pylist()), "<i8"),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        files.replace_file(self._uri(shard), [content := sink.getvalue()])
        return content.size

    def reader(self) -> LookupFn:
        """Return a lookup function that maps hashes to one array per column, with zeros for missing hashes."""
        load_shard = lru_cache(_MOST_OPEN_SHARDS)(
            lambda shard: _mmap_arrays(self._uri(shard))
        )

        def lookup_counts(unique_hashes: np.ndarray) -> np.ndarray:
            shards = self.shard_of(unique_hashes)
            counts = np.zeros((len(unique_hashes), self.columns), np.int64)
            run_offsets = runs(shards)
            for start, stop in zip(run_offsets, run_offsets[1:]):
                self._search(
                    unique_hashes[start:stop],
                    counts[start:stop],
                    **load_shard(int(shards[start])),
                )
            return counts

        return make_hash_lookup(lookup_counts)

    def shard_reader(self, shard: int) -> LookupFn:
        """Return a function that maps one shard's hashes to rows of counts, bypassing the executor's file cache."""
        arrays = _mmap_arrays(self._uri(shard), cached=False)

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            counts = np.zeros((len(hashes), self.columns), np.int64)
            for start in range(0, len(hashes), _SEARCHES_AT_ONCE):
                chunk = slice(start, start + _SEARCHES_AT_ONCE)
                self._search(hashes[chunk], counts[chunk], **arrays)
            return counts

        return lookup_counts

    def _search(
        self, hashes: np.ndarray, counts: np.ndarray, buckets, keys, row_numbers, rows
    ) -> None:
        if not len(keys):
            return
        bucket, query_keys = self._split(hashes, (len(buckets) - 1).bit_length() - 1)
        pos = buckets.take(bucket).astype(np.int64)
        stop = buckets.take(bucket + 1).astype(np.int64)
        for level in reversed(range(int((stop - pos).max()).bit_length())):
            probe = pos + 2**level
            pos += (
                (probe < stop) & (keys.take(probe, mode="clip") <= query_keys)
            ) * 2**level
        found = np.flatnonzero(
            (pos < stop) & (keys.take(pos, mode="clip") == query_keys)
        )
        counts[found] = rows.reshape(-1, self.columns).take(
            row_numbers.take(pos[found]), axis=0
        )

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        within_shard = hashes << self.shard_bits
        suffix = within_shard << bucket_bits
        return (within_shard >> 64 - bucket_bits).view(np.int64), (
            suffix if self.exact else (suffix >> 32).astype(np.uint32)
        )

    def _uri(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06}.arrow"


def make_hash_lookup(lookup_counts: LookupFn) -> LookupFn:
    """Wrap a row lookup for sorted, distinct hashes so it accepts any hashes and returns one array per column."""

    def lookup(hashes: np.ndarray) -> np.ndarray:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return lookup_counts(unique_hashes).take(inverse, axis=0).T

    return lookup


def _mmap_arrays(uri: str, cached: bool = True) -> dict[str, np.ndarray]:
    batch = pa.ipc.open_file(_mmap_file(uri, cached)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _mmap_file(uri: str, cached: bool) -> pa.Buffer:
    """Memory-map a local or mounted file in place.

    A remote file is first downloaded to the executor's file cache, or read into memory if ``cached`` is false.
    """
    filesystem, path = files.locate(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        if not cached:
            return pa.py_buffer(b"".join(files.read_blocks(uri)))
        path = os.path.abspath(
            os.path.join(
                SparkFiles.getRootDirectory(),
                f"{sha256(uri.encode()).hexdigest()}.arrow",
            )
        )
        if not os.path.exists(path):
            files.replace_file(f"file:{path}", files.read_blocks(uri))
    with pa.memory_map(path) as source:
        return source.read_buffer()
