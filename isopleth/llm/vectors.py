"""Shared helpers for embedding tables with the columns ``vec_id`` and ``embedding``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isopleth.llm.documents import use_small_batches


def select_vectors(embeddings: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and the SQL expressions in ``extra_exprs`` for use in Python tasks.

    Single precision is preserved, since it upcasts losslessly and takes half the space; other types are cast to double.
    """
    use_small_batches(embeddings.sparkSession)
    element_type = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    embedding_expr = f"CAST(embedding AS array<{element_type}>) AS embedding"
    return embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", embedding_expr, *extra_exprs
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a list column to a zero-padded matrix and a per-row validity mask.

    A vector is invalid if it is null or has a null or non-finite component. Invalid rows are set to all zeros.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    components = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(
        matrix
    ).all(axis=1)
    matrix[~is_valid] = 0
    return matrix, is_valid


def pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    """Right-pad a matrix with zeros to at least ``width`` columns."""
    return (
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
        if matrix.shape[1] < width
        else matrix
    )
