"""Spark SQL expression builders for planar geometry, and helpers for the edge DataFrames they operate on.

An edge has the columns or fields ``x1``, ``y1``, ``x2`` and ``y2``. The builders take an ``edge`` prefix: empty for
top-level columns, or a struct name followed by a dot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, transform

from isopleth.functions import ColumnOrName
from isopleth.functions.coordinates import mercator_x, mercator_y, round_to_decimetre

EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]
PIECE_KEY = ["file_id", "feature_no", "piece_no"]
PATH_SCHEMA = "path array<struct<x: double, y: double>>"

_INFINITY = "double('inf')"


def bind(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def point(x: str, y: str) -> str:
    """Return SQL for a point struct with fields ``x`` and ``y``."""
    return f"named_struct('x', {x}, 'y', {y})"


def length(edge: str = "") -> str:
    """Return SQL for the length of an edge."""
    return f"hypot({edge}x2 - {edge}x1, {edge}y2 - {edge}y1)"


def turn(x: str, y: str, edge: str = "") -> str:
    """Return SQL for the cross product: positive if a point is left of an edge's line, negative if right, else zero."""
    return f"(({edge}x2 - {edge}x1) * ({y} - {edge}y1) - ({x} - {edge}x1) * ({edge}y2 - {edge}y1))"


def offset(x: str, y: str, edge: str = "") -> str:
    """Return SQL for a point's signed distance from an edge's line: positive on the left, null for a zero-length edge."""
    return f"try_divide({turn(x, y, edge)}, {length(edge)})"


def locate_along_edge(x: str, y: str, edge: str = "") -> str:
    """Return SQL for a point's fractional position along an edge's line: 0 at its start and 1 at its end."""
    dx = f"({edge}x2 - {edge}x1)"
    dy = f"({edge}y2 - {edge}y1)"
    return f"try_divide(({x} - {edge}x1) * {dx} + ({y} - {edge}y1) * {dy}, {dx} * {dx} + {dy} * {dy})"


def offset_point(fraction: str, distance: float = 0, edge: str = "") -> tuple[str, str]:
    """Return SQL for the x and y of the point at ``fraction`` along an edge, offset by ``distance`` to its left."""
    dx = f"({edge}x2 - {edge}x1)"
    dy = f"({edge}y2 - {edge}y1)"
    x = f"({edge}x1 + ({fraction}) * {dx})"
    y = f"({edge}y1 + ({fraction}) * {dy})"
    scale = f"coalesce(try_divide({distance}d, {length(edge)}), 0)"
    return (
        (f"({x} - {scale} * {dy})", f"({y} + {scale} * {dx})") if distance else (x, y)
    )


def clip_interval(start: str, end: str, low: str, high: str) -> tuple[str, str]:
    """Return SQL for the fractions at which a value interpolated from ``start`` to ``end`` enters and exits low..high."""
    fractions = (
        f"({low} - {start}) / ({end} - {start}), ({high} - {start}) / ({end} - {start})"
    )
    exit_if_constant = (
        f"if({start} >= {low} AND {start} <= {high}, {_INFINITY}, -{_INFINITY})"
    )
    return (
        f"if({start} = {end}, -{exit_if_constant}, least({fractions}))",
        f"if({start} = {end}, {exit_if_constant}, greatest({fractions}))",
    )


def box_clip_interval(
    south: str, north: str, west: str, east: str, edge: str = ""
) -> tuple[str, str]:
    """Return SQL for the start and end fractions of an edge clipped to a bounding box.

    The edge does not intersect the box if the start exceeds the end.
    """
    x_interval = clip_interval(f"{edge}x1", f"{edge}x2", west, east)
    y_interval = clip_interval(f"{edge}y1", f"{edge}y2", south, north)
    return (
        f"greatest(0d, {x_interval[0]}, {y_interval[0]})",
        f"least(1d, {x_interval[1]}, {y_interval[1]})",
    )


def ring_edges(paths: str = "paths") -> str:
    """Return SQL for an array of all edges of a polygon, closing any open rings."""
    edge = "named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y)"
    next_vertices = "slice(ring, 2, size(ring)) || slice(ring, 1, 1)"
    return f"flatten(transform({paths}, ring -> zip_with(ring, {next_vertices}, (a, b) -> {edge})))"


def position(x: str, y: str, edges: str, parity: str = "0") -> str:
    """Return SQL for an even-odd point-in-polygon test: 0 outside, 1 strictly inside, and 2 or more on an edge.

    Casts a ray east from the point; ``parity`` accounts for its crossings with edges not included in ``edges``.
    """
    orientation = turn(x, y, "e.")
    return f"""aggregate({edges}, {parity}, (state, e) -> CASE
        WHEN {y} < least(e.y1, e.y2) OR {y} > greatest(e.y1, e.y2) THEN state
        WHEN {orientation} = 0 AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2) THEN state | 2
        WHEN (e.y1 > {y}) != (e.y2 > {y}) AND ({orientation} > 0) = (e.y2 > e.y1) THEN state ^ 1
        ELSE state END)"""


def signed_area(ring: str) -> str:
    """Return SQL for a ring's signed area (shoelace formula), positive if the ring is anticlockwise.

    Coordinates are taken relative to the first vertex to preserve precision for small areas.
    """
    origin = f"{ring}[0]"
    cross_product = f"(a.x - {origin}.x) * (b.y - {origin}.y) - (b.x - {origin}.x) * (a.y - {origin}.y)"
    return f"({_sum_over_edges(ring, cross_product)} / 2)"


def polygon_area(paths: str = "paths") -> str:
    """Return SQL for the area of a polygon's exterior minus that of its holes."""
    ring_areas = f"transform({paths}, (ring, number) -> if(number = 0, 1, -1) * abs({signed_area('ring')}))"
    return f"aggregate({ring_areas}, 0d, (so_far, area) -> so_far + area)"


def path_length(path: str) -> str:
    """Return SQL for the length of a path."""
    return _sum_over_edges(path, "hypot(b.x - a.x, b.y - a.y)")


def projected(path: ColumnOrName) -> Column:
    """Project a path from degrees to Mercator metres."""
    return transform(
        path, lambda p: struct(mercator_x(p.x).alias("x"), mercator_y(p.y).alias("y"))
    )


def round_path(path: ColumnOrName) -> Column:
    """Round the vertices of a path in metres to the nearest 0.1."""
    return transform(
        path,
        lambda p: struct(
            round_to_decimetre(p.x).alias("x"), round_to_decimetre(p.y).alias("y")
        ),
    )


def explode_paths(pieces: DataFrame) -> DataFrame:
    """Explode each piece into one row per ``path``, indexed by ``path_no``."""
    return pieces.selectExpr("* EXCEPT (paths)", "posexplode(paths) AS (path_no, path)")


def explode_edges(paths: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each ``path`` into one row per pair of consecutive vertices, with ``edge_no`` and ``keep_cols``."""
    edge = (
        "struct(i AS edge_no, path[i].x AS x1, path[i].y AS y1, b.x AS x2, b.y AS y2)"
    )
    return paths.selectExpr(
        *keep_cols, f"inline(transform(slice(path, 2, size(path)), (b, i) -> {edge}))"
    )


def orient_edges(edges: DataFrame, is_forward: str) -> DataFrame:
    """Select only the edge columns, swapping the endpoints unless the SQL predicate ``is_forward`` is true."""
    return edges.selectExpr(
        *(
            f"if({is_forward}, {a}, {b}) AS {a}"
            for a, b in zip(EDGE_COLUMNS, EDGE_COLUMNS[2:] + EDGE_COLUMNS[:2])
        )
    )


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop zero-length edges, orient the rest to start at their smaller endpoint, and deduplicate."""
    return orient_edges(
        edges.filter("x1 != x2 OR y1 != y2"), "x1 < x2 OR (x1 = x2 AND y1 < y2)"
    ).distinct()


def _sum_over_edges(path: str, term: str) -> str:
    terms = f"zip_with({path}, slice({path}, 2, size({path})), (a, b) -> coalesce({term}, 0d))"
    return f"aggregate({terms}, 0d, (total, term) -> total + term)"
