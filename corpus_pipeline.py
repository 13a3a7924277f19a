"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last are
row filters that preserve any extra columns. Texts are never truncated, and empty input produces empty output. See
the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from isopleth.llm.contamination import drop_contaminated
from isopleth.llm.documents import repartition_if_small
from isopleth.llm.exact_copies import drop_exact_copies
from isopleth.llm.exchange import checkpoint_table
from isopleth.llm.jaccard_join import drop_near_copies
from isopleth.llm.language import filter_by_language, train_language_model
from isopleth.llm.packing import pack_documents
from isopleth.llm.tokens import SharedTokenizer
from isopleth.sources.tables import read_table

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on rows with a ``lang`` label, and drop texts that clearly match no known language.

    Null texts and texts with no letters are dropped. If there are no labelled rows to train on, log a warning and
    keep all rows.
    """
    docs = repartition_if_small(docs)
    model = train_language_model(docs)
    if not model.size:
        logger.warning(
            "No document has both a text and a language label, so none is dropped for its language."
        )
        return docs
    return filter_by_language(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_copies(repartition_if_small(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (5-word shingles, Jaccard threshold 0.8) and keep one lowest-id row per cluster.

    Null texts and texts with no words never match another document and are kept.
    """
    return drop_near_copies(repartition_if_small(docs), width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of a ``benchmark`` item's 5-word shingles. Null texts are kept."""
    return drop_contaminated(
        repartition_if_small(docs),
        read_table(spark, sf_dir, "benchmark"),
        width=5,
        threshold=0.8,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning the chunks with their ids. Null text is one end token."""
    return pack_documents(
        repartition_if_small(docs), SharedTokenizer(spark), window=1024
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written to the checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir), name)
    return docs
