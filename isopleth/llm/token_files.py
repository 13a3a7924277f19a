"""Read and write a corpus as compressed files of token ids.

A folder contains one ``.tok`` file per range of document ids, and a Parquet ``manifest`` that lists the files and
their blocks. A file is a sequence of blocks. Each block holds whole documents and can be decoded independently:

====================  =========================================================================================
header                ``ITK1``, then the vocabulary size, the document count and the CRC-32 of the token ids
document entries      per document: its id (64 bits), a not-null flag (8 bits) and its token count (32 bits)
payload               the token ids, encoded by ``range_coder``
trailer               the CRC-32 of all of the above
====================  =========================================================================================

Numbers are little-endian, and 32 bits wide unless stated otherwise.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from isopleth.llm import range_coder
from isopleth.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    chunk_ranges,
    slice_batches,
)
from isopleth.llm.documents import select_texts
from isopleth.llm.exchange import shuffles_released
from isopleth.llm.tokens import ENCODE_BYTES, SharedTokenizer
from isopleth.scratch import qualify_path
from isopleth.session import get_shuffle_partitions
from isopleth.sources import files

BLOCK_IDS = 2**21

_DIVIDING_CHARS = 32
_MAGIC = b"ITK1"
_HEADER_FORMAT = "<4sIII"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")])
_MANIFEST_SCHEMA = "part bigint, file string, n_ids bigint, blocks array<struct<offset: bigint, size: bigint, start: bigint>>"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: SharedTokenizer, block_ids: int = BLOCK_IDS
) -> None:
    """Tokenize each text in full, append the end token, and write the ids to a new folder in ascending ``doc_id`` order.

    A block holds up to ``block_ids`` tokens; a longer document gets its own block. A null or empty text produces only
    the end token. Rows with a null ``doc_id`` come first, rows with a duplicate ``doc_id`` are all written, sorted by
    text, and other columns are ignored. Empty input produces an empty manifest.

    Each task attempt writes to a unique file name, and only attempts that Spark commits are added to the manifest,
    so a lost executor leaves at most an orphan file. Fails if the folder already has a manifest.
    """
    if tokenizer.vocabulary > range_coder.MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"Token files hold ids below {range_coder.MAX_VOCABULARY_SIZE}."
        )
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    # Partition by text prefix too, so rows with a duplicate or null id can be split across files.
    partitioned = select_texts(docs).repartitionByRange(
        get_shuffle_partitions(spark), "doc_id", substring("text", 1, _DIVIDING_CHARS)
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
    write_partition = partial(_write_file, folder, tokenizer, block_ids)
    manifest = sorted_docs.selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    ).mapInArrow(write_partition, _MANIFEST_SCHEMA)
    with shuffles_released(spark):
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files, decoding blocks in parallel. A checksum mismatch raises an error.

    Returns one row per document with ``doc_id``, ``start`` (the total token count of all preceding documents),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). The last two include the end token.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # The unpartitioned window is cheap: it sums only one value per file.
    with_offsets = manifest.join(
        manifest.selectExpr(
            "part", "sum(n_ids) OVER (ORDER BY part) - n_ids AS file_start"
        ),
        "part",
    )
    blocks = with_offsets.selectExpr(
        "file", "file_start", "inline(blocks)"
    ).repartition(get_shuffle_partitions(spark))
    return blocks.mapInArrow(
        partial(_read_blocks, folder),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _write_file(
    folder: str,
    tokenizer: SharedTokenizer,
    block_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    token_blocks = _tokenize_into_blocks(tokenizer, block_ids, batches)
    first_block = next(token_blocks, None)
    if first_block is None:
        return
    partition_id = TaskContext.get().partitionId()
    manifest_row = {
        "part": partition_id,
        "file": f"part-{partition_id:06}-{uuid4().hex[:12]}.tok",
        "n_ids": 0,
        "blocks": [],
    }

    def encode_blocks() -> Iterator[bytes]:
        offset = 0
        for entries, ids in chain([first_block], token_blocks):
            block = _encode_block(entries, ids, tokenizer.vocabulary)
            manifest_row["blocks"].append(
                {"offset": offset, "size": len(block), "start": manifest_row["n_ids"]}
            )
            manifest_row["n_ids"] += len(ids)
            offset += len(block)
            yield block

    files.replace_file(f"{folder}/{manifest_row['file']}", encode_blocks())
    yield pa.RecordBatch.from_pylist([manifest_row])


def _tokenize_into_blocks(
    tokenizer: SharedTokenizer, block_ids: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    entries = np.empty(0, _ENTRY_DTYPE)
    ids = np.empty(0, tokenizer.id_type)
    for batch in slice_batches(batches, ENCODE_BYTES):
        batch_ids, offsets = tokenizer.encode(batch["text"])
        batch_entries = np.empty(batch.num_rows, _ENTRY_DTYPE)
        batch_entries["doc_id"], batch_entries["has_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        batch_entries["length"] = np.diff(offsets)
        entries = np.concatenate([entries, batch_entries])
        ids = np.concatenate([ids, batch_ids])
        offsets = lengths_to_offsets(entries["length"])
        *full_ranges, (pending_start, _) = chunk_ranges(offsets, block_ids)
        for start, stop in full_ranges:
            yield entries[start:stop], ids[offsets[start] : offsets[stop]]
        entries = entries[pending_start:]
        ids = ids[offsets[pending_start] :]
    if len(entries):
        yield entries, ids


def _encode_block(entries: np.ndarray, ids: np.ndarray, vocab_size: int) -> bytes:
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, vocab_size, len(entries), zlib.crc32(ids.astype("<u4"))
    )
    body = header + entries.tobytes() + range_coder.encode(ids, vocab_size)
    return body + zlib.crc32(body).to_bytes(4, "little")


def _read_blocks(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_file(f"{folder}/{block_info['file']}") as source:
            block = source.read_at(block_info["size"], block_info["offset"])
        entries, ids = _decode_block(
            block, f"The block at byte {block_info['offset']} of {block_info['file']}"
        )
        offsets = lengths_to_offsets(entries["length"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": offsets[:-1] + block_info["file_start"] + block_info["start"],
                "n_tokens": np.diff(offsets),
                "ids": binary_column(ids, offsets),
            }
        )


def _decode_block(block: bytes, description: str) -> tuple[np.ndarray, np.ndarray]:
    body = block[:-4]
    if not body.startswith(_MAGIC) or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise ValueError(f"{description} fails its checksum.")
    _, vocab_size, num_docs, ids_crc = struct.unpack_from(_HEADER_FORMAT, body)
    entries = np.frombuffer(
        body, _ENTRY_DTYPE, num_docs, struct.calcsize(_HEADER_FORMAT)
    )
    payload = body[struct.calcsize(_HEADER_FORMAT) + entries.nbytes :]
    ids = range_coder.decode(payload, int(entries["length"].sum()), vocab_size)
    if zlib.crc32(ids) != ids_crc:
        raise ValueError(f"{description} decodes to ids that fail their checksum.")
    return entries, ids
