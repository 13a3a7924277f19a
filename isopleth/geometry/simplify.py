"""Simplify lines and rings with the Douglas-Peucker algorithm (1973)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from isopleth.functions import ColumnOrName
from isopleth.geometry.index import Mesh, PolygonIndex
from isopleth.scratch import materialize


def simplified_vertex_indices(path: ColumnOrName, tolerance: float) -> Column:
    """Return the indices of the vertices needed to approximate a non-empty path within ``tolerance``."""

    def simplify_batch(paths: pa.Array) -> pa.Array:
        x, y = (coordinate.to_numpy() for coordinate in paths.flatten().flatten())
        offsets = paths.offsets.to_numpy() - paths.offsets[0].as_py()
        kept_indices = _douglas_peucker(x, y, offsets, tolerance)
        kept_offsets = np.searchsorted(kept_indices, offsets)
        local_indices = kept_indices - np.repeat(offsets[:-1], np.diff(kept_offsets))
        return pa.ListArray.from_arrays(
            pa.array(kept_offsets, pa.int32()), pa.array(local_indices, pa.int32())
        )

    return arrow_udf(simplify_batch, "array<int>").asNondeterministic()(path)


def simplify_paths(paths: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each row's ``path`` independently and add the original indices of the retained vertices as ``kept``."""
    with_indices = paths.withColumn(
        "kept", simplified_vertex_indices("path", tolerance)
    )
    return with_indices.withColumn("path", expr("transform(kept, i -> path[i])"))


def simplify_rings(rings: DataFrame, tolerance: float, mesh: Mesh) -> DataFrame:
    """Simplify the closed ``path`` of each ``ring_id`` so that no ring collapses, crosses another or changes sides.

    A simplified segment can only break the topology if another vertex lies in the sliver between it and the vertices
    it skips. The slivers are indexed as polygons, and any that contain a vertex have their original vertices restored.
    """
    non_degenerate_indices = expr(
        "if(size(kept) < 4, sequence(0, size(path) - 1), kept)"
    )
    with_indices = rings.withColumn(
        "kept", simplified_vertex_indices("path", tolerance)
    ).withColumn("kept", non_degenerate_indices)
    simplified = materialize(with_indices, "thinned")

    sliver_sql = (
        "struct(a AS first, b AS last, array(slice(path, a + 1, b - a + 1)) AS paths)"
    )
    slivers = simplified.selectExpr(
        "ring_id",
        f"inline(zip_with(kept, slice(kept, 2, size(kept)), (a, b) -> {sliver_sql}))",
    )
    sliver_index = PolygonIndex(
        slivers.filter("last > first + 1"), ["ring_id", "first", "last"], mesh
    )
    vertices = simplified.selectExpr(
        "ring_id AS own_ring",
        "size(path) - 1 AS closing",
        "posexplode(path) AS (i, vertex)",
    )
    hits = sliver_index.locate(
        vertices.filter("i < closing"), col("vertex.x"), col("vertex.y")
    )
    is_own_vertex = "ring_id = own_ring AND (i BETWEEN first AND last OR (i = 0 AND last = closing))"
    conflicts = (
        hits.selectExpr("*", "inline(hits)")
        .filter(f"NOT ({is_own_vertex})")
        .groupBy("ring_id")
    )
    restored = conflicts.agg(
        expr("flatten(collect_set(sequence(first, last))) AS restored")
    )

    path_sql = "transform(sort_array(array_union(kept, coalesce(restored, kept))), i -> path[i])"
    return (
        simplified.join(restored, "ring_id", "left")
        .withColumn("path", expr(path_sql))
        .select(rings.columns)
    )


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the vertex indices to keep in concatenated paths. Each vectorised pass processes all pending spans."""
    first, last = offsets[:-1], offsets[1:] - 1
    keep_mask = np.zeros(len(x), bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        counts = last - first - 1
        starts = np.cumsum(counts) - counts
        span = np.repeat(np.arange(len(counts)), counts)
        a, b = first[span], last[span]
        vertex = a + 1 + np.arange(len(span)) - starts[span]

        distance = _segment_distance(
            x[vertex] - x[a], y[vertex] - y[a], x[b] - x[a], y[b] - y[a]
        )
        max_distance = np.maximum.reduceat(distance, starts)
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance[span], vertex, len(x)), starts
        )

        needs_split = max_distance > tolerance
        split_indices = farthest[needs_split]
        keep_mask[split_indices] = True
        first = np.concatenate([first[needs_split], split_indices])
        last = np.concatenate([split_indices, last[needs_split]])
    return np.flatnonzero(keep_mask)


def _segment_distance(
    x: np.ndarray, y: np.ndarray, dx: np.ndarray, dy: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to the segment between the origin and (``dx``, ``dy``)."""
    length_squared = dx * dx + dy * dy
    fraction = np.clip(
        (x * dx + y * dy) / np.where(length_squared > 0, length_squared, 1), 0, 1
    )
    return np.hypot(x - fraction * dx, y - fraction * dy)
