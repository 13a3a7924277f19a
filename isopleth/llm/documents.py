"""Shared helpers for document tables: selecting texts, adding columns and dropping rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    count,
    explode_outer,
    expr,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    size,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from isopleth.functions import quoted
from isopleth.llm.arrays import flat, chunk_ranges
from isopleth.llm.exchange import checkpoint_table
from isopleth.llm.row_keys import join_decisions, row_key
from isopleth.sources.tables import spread

DOC_ID = "CAST(doc_id AS bigint)"
TEXT = "coalesce(CAST(text AS string), '')"

_CHUNK_CHARACTERS = 4096
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3900 * 2**10


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    By default a batch can reach 64 MB, and the JVM and the Python worker each hold several off-heap copies.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and any extra SQL expressions, for use in Python tasks."""
    use_small_batches(docs.sparkSession)
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text", *extra_exprs)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``select_texts`` columns plus ``row_key``, the key for joining decisions back to their rows."""
    use_small_batches(docs.sparkSession)
    return docs.select(
        expr(f"{DOC_ID} AS doc_id"), expr(f"{TEXT} AS text"), _row_key(docs)
    )


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.selectExpr(f"coalesce(sum(octet_length({TEXT})), 0)").first()[0]


def assign_fold(n_folds: int) -> Column:
    """Assign each document a holdout fold from 0 to ``n_folds`` - 1. The fold is null if the id is null."""
    return expr(f"crc32(CAST({DOC_ID} AS string)) % {n_folds}")


def sample_text_chunks(texts: DataFrame, fraction: Column | float) -> DataFrame:
    """Sample ``select_texts`` output by chunk, one row per chunk, so that even a few long texts yield a sample.

    About ``fraction`` of all chunks are selected. The sample is deterministic and independent of partitioning.
    """
    starts = sequence(lit(1), greatest(length("text"), lit(1)), lit(_CHUNK_CHARACTERS))
    sampled_starts = zip_with(
        starts,
        array_repeat(xxhash64("doc_id", "text"), size(starts)),
        lambda start, seed: when(
            pmod(xxhash64(seed, start), lit(2**40)) < fraction * 2**40, start
        ),
    )
    chunks = transform(
        array_compact(sampled_starts),
        lambda start: substring("text", start, _CHUNK_CHARACTERS),
    )
    return texts.withColumn("text", explode_outer(chunks)).filter("text IS NOT NULL")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is backed by a few small files. Return any other table unchanged."""
    return (
        spread(df)
        if 0 < len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def with_text_columns(
    docs: DataFrame,
    added_ddl: str,
    init_task: Callable[[], Callable[[pa.Array], Iterable[np.ndarray]]],
    chunk_bytes: int,
) -> DataFrame:
    """Append columns computed from the text, without a shuffle. Input columns with the same names are replaced.

    Each task calls ``init_task`` once. The function it returns receives about ``chunk_bytes`` of text at a time, with
    nulls as empty strings, and must return one array per column in the DDL schema ``added_ddl``.
    """
    use_small_batches(docs.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    passthrough = docs.drop(*added_schema.names)
    text_index = [name.lower() for name in passthrough.columns].index("text")
    renamed = passthrough.toDF(*(f"_{i}" for i in range(len(passthrough.columns))))

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = init_task()
        for batch in batches:
            texts = batch.column(text_index).cast(pa.string())
            texts = texts.fill_null("") if texts.null_count else texts
            for start, stop in chunk_ranges(flat(texts)[1], chunk_bytes):
                columns = [*batch[start:stop].columns, *compute(texts[start:stop])]
                yield pa.record_batch(
                    columns, names=batch.schema.names + added_schema.names
                )

    schema = StructType(renamed.schema.fields + added_schema.fields)
    return renamed.mapInArrow(append_columns, schema).toDF(
        *passthrough.columns, *added_schema.names
    )


def drop_rows_by_key(docs: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` is in the materialized table ``stored_keys``, leaving the rest unchanged."""
    return _unwrap_rows(
        join_decisions(_wrap_rows(docs), stored_keys.select("row_key"), "anti"), docs
    )


def kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by per-row ``row_key`` and ``kept`` decisions, deduplicating kept rows on id and text."""
    by_key = decisions.groupBy("row_key").agg(
        F.max("kept").alias("kept"), count("*").alias("copies")
    )
    affected_keys = checkpoint_table(
        by_key.filter("NOT kept OR copies > 1").drop("copies"), "affected"
    )
    duplicate_keys = affected_keys.filter("kept").select("row_key")
    if duplicate_keys.isEmpty():
        return drop_rows_by_key(docs, affected_keys)
    deduplicated = join_decisions(
        _wrap_rows(docs), duplicate_keys, "semi"
    ).dropDuplicates(["row_key"])
    return drop_rows_by_key(docs, affected_keys).union(_unwrap_rows(deduplicated, docs))


def _row_key(docs: DataFrame) -> Column:
    """Build a row key that handles null or duplicate ids. Only rows with the same id and text can share a key."""
    return row_key(
        docs, expr(f"coalesce({DOC_ID}, 0)"), expr(f"xxhash64({DOC_ID}, {TEXT})")
    )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct next to its key, to avoid name collisions with the caller's columns."""
    return docs.select(_row_key(docs), expr("struct(*) AS row"))


def _unwrap_rows(wrapped: DataFrame, docs: DataFrame) -> DataFrame:
    return wrapped.select(*(f"row.{quoted(name)}" for name in docs.columns))
