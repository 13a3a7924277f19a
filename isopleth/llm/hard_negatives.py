"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Each task bulk-loads its own rows into R-trees of bounded size (see ``rtree``), so vectors are never shuffled and no
label or duplicate group is ever collected in one place. Queries run against the trees in blocks: first the anchors,
to find their positives, and then each (anchor, positive) pair, with the score window that its negatives must fall in.
Large tables are searched in multiple rounds (see ``blocks``).
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from isopleth.llm.blocks import (
    ANY_ID,
    SideTable,
    sampling_hash,
    split_into_rounds,
    rebatch,
    search_in_rounds,
)
from isopleth.llm.exchange import checkpoint_table
from isopleth.llm.rtree import LEAST, MOST, Queries, RTree
from isopleth.llm.vectors import as_matrix, select_vectors

POINTS_PER_TREE = 2**15
FIRST_ROUND_ROWS = 2**20

_QUERIES_PER_BLOCK = 2048


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[float, float] = (0.8, 1.0),
    scale: float = 256,
    points_per_tree: int = POINTS_PER_TREE,
    first_round_rows: int = FIRST_ROUND_ROWS,
) -> DataFrame:
    """For each anchor and each of its top ``positives``, find the top ``negatives`` rows within the score window.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``, and ``is_anchor`` may reference any of its columns. The
    score is the exact inner product with the anchor after quantising each component x to floor(``scale`` * x).
    Positives have the anchor's label and a different id. Negatives have a different label and a score from
    ``window[0]`` to ``window[1]`` times the positive's. Rows are ranked by descending score, then by ascending id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. ``points_per_tree`` and ``first_round_rows`` never affect the result.

    Rows with a null id, label or vector, or with a null or non-finite component, are skipped. Shorter vectors are
    zero-padded, and components and scores saturate at the 64-bit limits. Each duplicate row counts separately as an
    anchor, positive or negative. Other columns are ignored, and an empty input gives an empty result.
    """
    if (
        min(positives, negatives, points_per_tree, first_round_rows) < 1
        or window[0] > window[1]
    ):
        raise ValueError(
            "The counts must be positive, and the window must not end before it starts."
        )

    def select_labelled(df: DataFrame) -> DataFrame:
        return select_vectors(df, "CAST(label AS string) AS label").dropna()

    rows = select_labelled(embeddings)
    rounds = split_into_rounds(
        rows, sampling_hash("vec_id"), embeddings.count(), first_round_rows
    )

    def search(queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        return search_in_rounds(
            rounds,
            queries,
            partial(_search_trees, scale, points_per_tree, count, same_label),
            count,
        )

    positive_queries = _build_queries(
        select_labelled(embeddings.filter(is_anchor)), lit(LEAST), lit(MOST)
    )
    pairs = search(positive_queries, positives, same_label=True).selectExpr(
        *rows.columns, "found_id AS positive_id", "score AS positive_score"
    )
    negative_queries = _build_queries(
        pairs,
        _scale_positive_score(window[0], "ceil"),
        _scale_positive_score(window[1], "floor"),
    )
    renames = {
        "vec_id": "anchor_id",
        "found_id": "negative_id",
        "score": "negative_score",
    }
    matches = search(negative_queries, negatives, same_label=False).withColumnsRenamed(
        renames
    )
    return matches.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _scale_positive_score(ratio: float, rounding: str) -> Column:
    """Multiply the positive's score by ``ratio`` using exact arithmetic, then round to an integer."""
    numerator, denominator = Fraction(ratio).limit_denominator(10**5).as_integer_ratio()
    scaled_sql = (
        f"{rounding}(CAST(positive_score AS decimal(19)) * {numerator} / {denominator})"
    )
    return expr(f"bigint(greatest(least({scaled_sql}, {MOST}), {LEAST}))")


def _build_queries(rows: DataFrame, low: Column, high: Column) -> DataFrame:
    """Checkpoint rows as numbered queries for scores from ``low`` to ``high``, dropping those with an empty range."""
    bounded = rows.withColumns(
        {"low": low, "high": high, "last_id": lit(ANY_ID)}
    ).filter("low <= high")
    return checkpoint_table(
        bounded.withColumn("query", monotonically_increasing_id()), "queries"
    )


def _search_trees(
    scale: float,
    size: int,
    count: int,
    same_label: bool,
    queries: SideTable,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, points in _quantise_batches(rebatch(batches, size), scale):
        labels = rows["label"].dictionary_encode()
        tree = RTree(points, rows["vec_id"].to_numpy(), labels.indices.to_numpy())
        sorted_blocks = (
            block.sort_by("vec_id") for block in queries.blocks(_QUERIES_PER_BLOCK)
        )
        for block, query_points in _quantise_batches(sorted_blocks, scale):
            label = (
                pc.index_in(block["label"], labels.dictionary).fill_null(-1).to_numpy()
            )
            ids, low, high, last_id = (
                block[name].to_numpy() for name in ("vec_id", "low", "high", "last_id")
            )
            query_idx, match_ids, scores = tree.search(
                Queries(query_points, ids, label, low, high, last_id, same_label), count
            )
            yield pa.record_batch(
                {
                    "query": block["query"].take(query_idx),
                    "found_id": match_ids,
                    "score": scores,
                }
            )


def _quantise_batches(
    batches: Iterable[pa.RecordBatch], scale: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch's valid rows with their quantised vectors, skipping batches that have no valid rows."""
    for batch in batches:
        matrix, is_valid = as_matrix(batch["embedding"])
        if is_valid.any():
            with np.errstate(over="ignore"):
                scaled = np.floor(matrix[is_valid].astype(float) * scale)
            points = np.clip(scaled, LEAST, np.nextafter(2.0**63, 0)).astype(np.int64)
            yield batch.filter(is_valid), np.where(scaled < 2.0**63, points, MOST)
