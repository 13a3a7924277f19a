"""Spatial predicates and clipping for polygons and lines against a bounding box or an ``Overlay``, in degrees."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_and, col, count_if, expr, lag

from isopleth.geometry import planar
from isopleth.geometry.index import (
    CELL_KEY,
    DEGREE_MESH,
    build_cell_entries,
    position_in_cell,
)
from isopleth.geometry.overlay import PROBE_OFFSET, Overlay
from isopleth.geometry.planar import (
    locate_along_edge,
    offset_point,
    bind,
    length,
    offset,
    clip_interval,
    point,
)
from isopleth.joins import join_lookup
from isopleth.regions import BoundingBox
from isopleth.scratch import materialize

# Chosen far from any simple fraction so that the probe point does not coincide with another geometry's vertex.
_PROBE_FRACTION = (3 - 5**0.5) / 2


def intersects_box(box: BoundingBox) -> Column:
    """Test whether the polygon in ``paths`` intersects ``box``, either along an edge or by containing it."""
    south, north, west, east = (f"({side}d)" for side in box)
    t_enter, t_exit = planar.box_clip_interval(south, north, west, east, "edge.")
    intersects = f"exists(edges, edge -> {t_enter} <= {t_exit}) OR {planar.position(west, south, 'edges')} > 0"
    return expr(bind("edges", planar.ring_edges(), intersects))


def filter_within(polygons: DataFrame, keys: Sequence[str], area: Overlay) -> DataFrame:
    """Return the materialized ``polygons``, identified by ``keys``, that lie entirely within ``area``.

    Touching the boundary is allowed. A polygon is connected, so it is enough to check that one of its points is in
    the area and that the area's boundary never crosses its interior. The second check catches edges that leave the
    area between two inside vertices, as well as enclosed holes.
    """
    start = "paths[0][0]"
    end = f"coalesce(get(filter(paths[0], vertex -> vertex != {start}), 0), {start})"
    first_edges = polygons.selectExpr(
        *keys,
        f"{start}.x AS x1",
        f"{start}.y AS y1",
        f"{end}.x AS x2",
        f"{end}.y AS y2",
    )
    point_inside = (
        area.probe_right(first_edges, _PROBE_FRACTION)
        .filter("right_in")
        .selectExpr(*keys, "true AS passed")
    )

    boundary = DEGREE_MESH.cells(
        area.probe_right(area.cut_edges)
        .filter("NOT right_in")
        .select("x1", "y1", "x2", "y2")
    )
    candidate_pairs = join_boundary_segments(
        polygons, keys, materialize(boundary, "shore")
    )
    crossings = candidate_pairs.filter(_boundary_intersects_interior()).selectExpr(
        *keys, "false AS passed"
    )

    check_results = (
        point_inside.union(crossings)
        .groupBy(*keys)
        .agg(bool_and("passed").alias("passed"))
    )
    return polygons.join(check_results.filter("passed"), list(keys), "left_semi")


def join_boundary_segments(
    polygons: DataFrame, keys: Sequence[str], boundary: DataFrame
) -> DataFrame:
    """Join polygon cell entries to materialized ``boundary`` segments by cell, spreading skewed cells across tasks."""
    return join_lookup(
        build_cell_entries(polygons, keys, DEGREE_MESH),
        boundary,
        CELL_KEY,
        told_apart_by=keys,
    )


def clip_outside_buffer(
    paths: DataFrame,
    keys: Sequence[str],
    area: Overlay,
    boundary: DataFrame,
    distance: float,
) -> DataFrame:
    """Clip each ``path`` to the parts more than ``distance`` outside ``area``, whose outline is ``boundary``.

    Returns the ``keys`` columns that identify a path, ``part_no`` and the clipped part as ``path``.
    """
    edges = planar.explode_edges(paths, keys).filter("x1 != x2 OR y1 != y2")
    pairs = DEGREE_MESH.neighbours(edges, boundary, distance, "left")
    intervals = pairs.selectExpr(
        *edges.columns, f"{_buffer_interval(distance)} AS span"
    )
    intervals_by_edge = intervals.groupBy(*edges.columns).agg(
        expr("collect_set(if(span.low < span.high, span, NULL)) AS spans")
    )

    gap_starts = "filter(array_union(array(0d), spans.high), t -> NOT exists(spans, s -> s.low <= t AND t < s.high))"
    gaps_sql = f"transform({gap_starts}, t -> struct(t AS low, array_min(array(1d) || filter(spans.low, s -> s > t)) AS high))"
    gaps = intervals_by_edge.selectExpr(*edges.columns, f"inline({gaps_sql})").filter(
        "low < high"
    )
    located = area.index.locate(gaps, *map(expr, offset_point("(low + high) / 2")))
    outside = located.filter(f"NOT {area.holds()}").selectExpr(
        *keys,
        "edge_no + low AS place",
        f"{point(*offset_point('low'))} AS start",
        f"if(high = 1, {point('x2', 'y2')}, {point(*offset_point('high'))}) AS stop",
    )

    path_window = Window.partitionBy(*keys).orderBy("place")
    with_breaks = outside.withColumn(
        "jumps", col("start") != lag("stop").over(path_window)
    )
    parts = with_breaks.withColumn(
        "part_no", count_if("jumps").over(path_window).cast("int")
    ).groupBy(*keys, "part_no")
    collected = parts.agg(
        expr("sort_array(collect_list(struct(place, start, stop))) AS steps")
    )
    return collected.selectExpr(
        *keys, "part_no", "array(steps[0].start) || steps.stop AS path"
    )


def _boundary_intersects_interior() -> str:
    """Return SQL that tests whether a boundary segment crosses a cell entry's polygon within that cell.

    The segment is split where it intersects the lines through the polygon's edges and the cell's sides. It crosses
    the polygon if a probe point just outside the area, next to one of those parts, is inside the polygon.
    """
    start_turn = planar.turn("x1", "y1", "own.")
    end_turn = planar.turn("x2", "y2", "own.")
    edge_fractions = (
        f"transform(edges, own -> try_divide({start_turn}, {start_turn} - {end_turn}))"
    )
    side_fractions = ", ".join(
        f"try_divide((cell_{axis} + {side}) * {DEGREE_MESH.size}d - {axis}1, {axis}2 - {axis}1)"
        for axis in "xy"
        for side in (0, 1)
    )
    fractions = f"sort_array(filter({edge_fractions} || array(0d, 1d, {side_fractions}), t -> t >= 0 AND t <= 1))"
    probe = f"if((high - low) * {length()} > {100 * PROBE_OFFSET}d, {point(*offset_point('(low + high) / 2', -PROBE_OFFSET))}, NULL)"
    probes = f"zip_with(shares, slice(shares, 2, size(shares)), (low, high) -> {probe})"
    in_cell = f"{DEGREE_MESH.cell('probe.x')} = cell_x AND {DEGREE_MESH.cell('probe.y')} = cell_y"
    probe_inside = f"probe IS NOT NULL AND {in_cell} AND {position_in_cell('probe.x', 'probe.y')} > 0"
    any_probe_inside = bind(
        "shares", fractions, f"exists({probes}, probe -> {probe_inside})"
    )
    return f"exists(edges, own -> {_edge_crosses_segment()}) OR {any_probe_inside}"


def _edge_crosses_segment() -> str:
    """Return SQL that tests whether edge ``own`` crosses the segment. Catches zero-area spikes, which probes miss."""
    endpoint_offsets = [
        [offset(f"x{end}", f"y{end}", "own.") for end in (1, 2)],
        [offset(f"own.x{end}", f"own.y{end}") for end in (1, 2)],
    ]
    return " AND ".join(
        f"least({a}, {b}) < -{PROBE_OFFSET}d AND greatest({a}, {b}) > {PROBE_OFFSET}d"
        for a, b in endpoint_offsets
    )


def _buffer_interval(distance: float) -> str:
    """Return SQL for the fractional interval of an edge that is within ``distance`` of the segment ``other``.

    The buffer is a rectangle with a disc at each end. It is convex, so the three intervals merge into one.
    """
    intervals = []
    for x, y in (("other.x1", "other.y1"), ("other.x2", "other.y2")):
        half_chord = (
            f"nanvl(sqrt({distance**2}d - pow({offset(x, y)}, 2)), NULL) / {length()}"
        )
        intervals.append(
            (
                f"{locate_along_edge(x, y)} - {half_chord}",
                f"{locate_along_edge(x, y)} + {half_chord}",
            )
        )
    parallel = clip_interval(
        locate_along_edge("x1", "y1", "other."),
        locate_along_edge("x2", "y2", "other."),
        "0",
        "1",
    )
    perpendicular = clip_interval(
        offset("x1", "y1", "other."),
        offset("x2", "y2", "other."),
        f"(-{distance}d)",
        f"{distance}d",
    )
    intervals.append(
        (
            f"greatest({parallel[0]}, {perpendicular[0]})",
            f"least({parallel[1]}, {perpendicular[1]})",
        )
    )
    interval_structs = ", ".join(
        f"struct({low} AS low, {high} AS high)" for low, high in intervals
    )
    non_empty = f"filter(array({interval_structs}), s -> s.low <= s.high)"
    merged = "struct(greatest(0d, array_min(met.low)) AS low, least(1d, array_max(met.high)) AS high)"
    interval = bind("met", non_empty, f"if(size(met) > 0, {merged}, NULL)")
    return f"if(other IS NULL, NULL, {interval})"
