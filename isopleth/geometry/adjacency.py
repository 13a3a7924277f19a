"""Adjacency of pieces that share exact vertices: shared borders, connected land masses and merged lines.

Neighbours are found by grouping on the shared edge or endpoint, which avoids a pairwise self-join. An edge shared
by thousands of duplicates yields one link per duplicate.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from isopleth.geometry.components import LINKS_PER_TASK, with_component
from isopleth.geometry.planar import (
    EDGE_COLUMNS,
    PATH_SCHEMA,
    PIECE_KEY,
    bind,
    path_length,
    point,
    polygon_area,
)
from isopleth.joins import join_lookup
from isopleth.scratch import materialize

# The generated IDs are stable because the DataFrame is materialized immediately after they are assigned.
_NEW_ID = "monotonically_increasing_id() AS id"


def classify_edges(polygons: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the distinct edges per group, with their ``polygon_count`` and ``side`` (``outline`` or ``interior``)."""
    edges = polygons.selectExpr(*group_cols, f"inline({_distinct_edges_sql()})")
    edge_counts = edges.groupBy(*group_cols, *EDGE_COLUMNS).agg(
        count("*").alias("polygon_count")
    )
    return edge_counts.selectExpr(
        "*", "if(polygon_count = 1, 'outline', 'interior') AS side"
    )


def land_masses(polygons: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Group polygon pieces into land masses connected by shared edges.

    Returns one row per piece with the minimum piece key, piece count and area of its land mass. Pieces with
    identical rings count towards the area only once.
    """
    derived_cols = [
        f"{_distinct_edges_sql()} AS edges",
        f"{polygon_area()} AS area",
        "unhex(sha2(string(paths), 256)) AS rings",
    ]
    pieces = materialize(
        polygons.selectExpr(*PIECE_KEY, _NEW_ID, *derived_cols), "polygons"
    )

    edges = pieces.selectExpr("id AS a", "inline(edges)")
    edge_owners = edges.groupBy(*EDGE_COLUMNS).agg(
        F.min("a").alias("b"), F.max("a").alias("a"), count("*").alias("owners")
    )
    shared_edges = materialize(edge_owners.filter("owners > 1"), "shared-edges")
    multi_owner_links = join_lookup(
        edges,
        materialize(shared_edges.filter("owners > 2").drop("a"), "crowded-edges"),
        EDGE_COLUMNS,
    )
    links = (
        shared_edges.filter("owners = 2")
        .select("a", "b")
        .union(multi_owner_links.select("a", "b"))
        .distinct()
    )
    labelled = materialize(
        with_component(pieces.drop("edges"), "id", links, links_per_task), "labelled"
    )

    deduplicated = labelled.groupBy("component", "rings").agg(
        F.min(struct(*PIECE_KEY)).alias("least"),
        count("*").alias("pieces"),
        F.max("area").alias("area"),
    )
    masses = deduplicated.groupBy("component").agg(
        F.min("least").alias("least"),
        F.sum("pieces").alias("mass_size"),
        F.sum("area").alias("mass_area"),
    )
    return join_lookup(labelled, materialize(masses, "masses"), "component").selectExpr(
        *PIECE_KEY,
        *(f"least.{key} AS mass_{key}" for key in PIECE_KEY),
        "mass_size",
        "mass_area",
    )


def merged_lines(lines: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return the minimum piece key, ``piece_count``, length and ``is_loop`` of each unbranched chain of line pieces."""
    derived_cols = [
        "array(paths[0][0], element_at(paths[0], -1)) AS ends",
        f"{path_length('paths[0]')} AS length",
    ]
    pieces = materialize(lines.selectExpr(*PIECE_KEY, _NEW_ID, *derived_cols), "lines")
    links = _find_adjacent_pieces(pieces)

    # An open chain of n pieces has n - 1 links, and a loop has n.
    pieces_and_links = pieces.select(
        "id", struct(*PIECE_KEY).alias("piece"), "length"
    ).unionByName(
        links.selectExpr("a AS id", "true AS joint"), allowMissingColumns=True
    )
    chains = with_component(pieces_and_links, "id", links, links_per_task).groupBy(
        "component"
    )
    return chains.agg(
        F.min("piece").alias("least"),
        count("piece").alias("piece_count"),
        F.sum("length").alias("length_degrees"),
        expr("count(joint) = count(piece) AS is_loop"),
    ).select("least.*", "piece_count", "length_degrees", "is_loop")


def stitch_segments(segments: DataFrame) -> DataFrame:
    """Merge distinct segments into maximal unbranched lines, one ``path`` per row."""
    endpoints_sql = f"array({point('x1', 'y1')}, {point('x2', 'y2')}) AS ends"
    pieces = materialize(segments.selectExpr(_NEW_ID, endpoints_sql), "segments")
    return (
        with_component(pieces, "id", _find_adjacent_pieces(pieces))
        .groupBy("component")
        .applyInArrow(_stitch, PATH_SCHEMA)
    )


def _distinct_edges_sql() -> str:
    """Return SQL for a polygon's distinct undirected edges. Sorting finds duplicates without comparing all pairs."""
    edges = """array_compact(flatten(transform(paths, ring -> zip_with(ring, slice(ring, 2, size(ring)), (a, b) ->
        CASE WHEN a < b THEN struct(a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2)
             WHEN b < a THEN struct(b.x AS x1, b.y AS y1, a.x AS x2, a.y AS y2) END))))"""
    return bind(
        "sorted",
        f"sort_array({edges})",
        "filter(sorted, (edge, i) -> i = 0 OR edge != sorted[i - 1])",
    )


def _find_adjacent_pieces(pieces: DataFrame) -> DataFrame:
    """Return the piece IDs ``a`` and ``b`` wherever exactly two endpoints coincide. A closed piece links to itself."""
    by_endpoint = pieces.selectExpr("id", "inline(ends)").groupBy("x", "y")
    endpoint_counts = by_endpoint.agg(
        F.min("id").alias("a"), F.max("id").alias("b"), count("*").alias("ends")
    )
    return endpoint_counts.filter("ends = 2").select("a", "b")


def _stitch(segments: pa.Table) -> pa.Table:
    neighbours = defaultdict(list)
    for endpoints in segments["ends"].to_pylist():
        a, b = ((endpoint["x"], endpoint["y"]) for endpoint in endpoints)
        neighbours[a].append(b)
        neighbours[b].append(a)
    path = [min(neighbours, key=lambda vertex: (len(neighbours[vertex]), vertex))]
    while candidates := neighbours[path[-1]]:
        next_vertex = min(candidates)
        candidates.remove(next_vertex)
        neighbours[next_vertex].remove(path[-1])
        path.append(next_vertex)
    return pa.table({"path": [[{"x": x, "y": y} for x, y in path]]})
