"""Union, difference and clipping of polygon tables, in degrees.

Edges are split at every intersection (noded), so coverage is constant along each resulting segment. Testing one
probe point on each side then determines whether the segment is on the boundary of the result. Overlaps, shared
borders, holes and clip windows need no special cases.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from isopleth.geometry import planar
from isopleth.geometry.components import with_component
from isopleth.geometry.index import DEGREE_MESH, PolygonIndex
from isopleth.geometry.planar import (
    EDGE_COLUMNS,
    PATH_SCHEMA,
    offset_point,
    offset,
    point,
)
from isopleth.regions import BoundingBox
from isopleth.scratch import materialize
from isopleth.session import run_concurrently

POLYGON_KEY = ["role", "shape_id", "piece_no"]

# All in degrees: the distance within which a vertex counts as on an edge; the grid that intersections are snapped
# to, so edges through one point get the same coordinates; and a probe point's offset from its segment (about 1 mm).
_TOUCH_TOLERANCE = 1e-10
_SNAP_GRID_SIZE = 2.0**-32
PROBE_OFFSET = 1e-8

_Point = tuple[float, float]
_RINGS_SCHEMA = pa.schema(
    {"path": pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))}
)


class Overlay:
    """The union of polygons with ``role`` ``add``, minus those with ``cut``, optionally clipped to ``clip``.

    ``index`` is the polygons' spatial index. ``cut_edges`` holds their distinct edges, split at every intersection.
    """

    def __init__(self, polygons: DataFrame, clip: BoundingBox | None = None):
        spark = polygons.sparkSession
        self.polygons = polygons.select(*POLYGON_KEY, "paths")
        self._needed_roles = ["add"]
        if clip is not None:
            self.polygons = self.polygons.union(_clip_polygon(spark, clip))
            self._needed_roles.append("clip")
        self.index, self.cut_edges = run_concurrently(
            spark,
            lambda: PolygonIndex(self.polygons, POLYGON_KEY, DEGREE_MESH),
            lambda: materialize(_split_at_intersections(self.polygons), "cut-edges"),
        )

    def holds(self, hits_col: str = "hits") -> str:
        """Return a SQL predicate for whether a point is in the area or on its boundary, given its ``index`` hits."""
        has_required_roles = " AND ".join(
            f"array_contains({hits_col}.role, '{role}')" for role in self._needed_roles
        )
        return f"({has_required_roles} AND NOT exists({hits_col}, hit -> hit.role = 'cut' AND hit.place = 1))"

    def probe_right(self, edges: DataFrame, fraction: float = 0.5) -> DataFrame:
        """Return each edge in both directions, with ``right_in`` set if the area lies immediately to its right."""
        both_directions = "inline(array(struct(x1, y1, x2, y2), struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2)))"
        directed_edges = edges.selectExpr(
            *(name for name in edges.columns if name not in EDGE_COLUMNS),
            both_directions,
        )
        probed = self.index.locate(
            directed_edges, *map(expr, offset_point(f"{fraction}d", -PROBE_OFFSET))
        )
        return probed.selectExpr("* EXCEPT (hits)", f"{self.holds()} AS right_in")

    def segments(self) -> DataFrame:
        """Materialize ``cut_edges`` with ``left_in``, ``right_in`` and ``divide`` (separates different shapes)."""
        probed = self.cut_edges
        for hits_col, distance in (
            ("left_hits", PROBE_OFFSET),
            ("right_hits", -PROBE_OFFSET),
        ):
            probed = self.index.locate(
                probed, *map(expr, offset_point("0.5d", distance)), hits_col
            )
        side_flags = [
            f"{self.holds(f'{side}_hits')} AS {side}_in" for side in ("left", "right")
        ]
        separates_shapes = "sort_array(left_hits.shape_id) != sort_array(right_hits.shape_id) AS divide"
        return materialize(
            probed.selectExpr(*EDGE_COLUMNS, *side_flags, separates_shapes), "segments"
        )


def outline(segments: DataFrame) -> DataFrame:
    """Return the ``Overlay.segments`` on the area's boundary, oriented with the area on their left."""
    return planar.orient_edges(segments.filter("left_in != right_in"), "left_in")


def inner_borders(segments: DataFrame) -> DataFrame:
    """Return the ``Overlay.segments`` that separate different shapes inside the area."""
    return segments.filter("left_in AND right_in AND divide").select(*EDGE_COLUMNS)


def trace_polygons(boundary: DataFrame) -> DataFrame:
    """Build closed rings from a materialized ``outline``: ``ring_id``, ``path``, signed ``area`` and ``polygon_id``.

    An exterior ring has a positive area and defines a polygon. A hole belongs to the smallest enclosing exterior.
    Each connected component of segments, which is a single ring unless rings touch, is traversed independently.
    """
    links = boundary.selectExpr("*", "xxhash64(x1, y1) AS a", "xxhash64(x2, y2) AS b")
    paths = (
        with_component(links, "a", links)
        .groupBy("component")
        .applyInArrow(_build_rings, PATH_SCHEMA)
    )
    area = f"{planar.signed_area('path')} AS area"
    rings = materialize(
        paths.selectExpr("monotonically_increasing_id() AS ring_id", "path", area),
        "rings",
    )

    exteriors = rings.filter("area > 0").selectExpr("*", "array(path) AS paths")
    first_edges = rings.selectExpr(
        "*", "path[0].x AS x1", "path[0].y AS y1", "path[1].x AS x2", "path[1].y AS y2"
    )
    probed = PolygonIndex(exteriors, ["area", "ring_id"], DEGREE_MESH).locate(
        first_edges, *map(expr, offset_point("0.5d", PROBE_OFFSET))
    )
    return probed.selectExpr(
        *rings.columns, "if(area > 0, ring_id, array_min(hits).ring_id) AS polygon_id"
    )


def _clip_polygon(spark: SparkSession, bbox: BoundingBox) -> DataFrame:
    corners = [
        (bbox.west, bbox.south),
        (bbox.east, bbox.south),
        (bbox.east, bbox.north),
        (bbox.west, bbox.north),
    ]
    ring = ", ".join(point(f"{x}d", f"{y}d") for x, y in corners)
    return spark.sql(
        f"SELECT 'clip' AS role, 0L AS shape_id, 0 AS piece_no, array(array({ring})) AS paths"
    )


def _split_at_intersections(polygons: DataFrame) -> DataFrame:
    """Split polygon edges at every intersection and return the distinct segments.

    Edges are deduplicated first, so a border costs the same regardless of how many shapes share it.
    """
    edges = planar.distinct_edges(polygons.selectExpr(f"inline({planar.ring_edges()})"))
    edge_pairs = DEGREE_MESH.neighbours(edges, edges, _TOUCH_TOLERANCE).selectExpr(
        "*",
        *(
            f"{offset(f'other.x{end}', f'other.y{end}')} AS theirs{end}"
            for end in (1, 2)
        ),
        *(f"{offset(f'x{end}', f'y{end}', 'other.')} AS ours{end}" for end in (1, 2)),
    )

    crosses = f"""theirs1 * theirs2 < 0 AND ours1 * ours2 < 0
        AND least(abs(theirs1), abs(theirs2), abs(ours1), abs(ours2)) > {_TOUCH_TOLERANCE}d"""
    touch_points = (
        f"if(abs(theirs{end}) <= {_TOUCH_TOLERANCE}d, {point(f'other.x{end}', f'other.y{end}')}, NULL)"
        for end in (1, 2)
    )
    intersections = f"array({', '.join(touch_points)}, if({crosses}, {point(_intersection_coordinate('x'), _intersection_coordinate('y'))}, NULL))"
    candidate_points = edge_pairs.selectExpr(
        *EDGE_COLUMNS, f"explode({intersections}) AS cut"
    )
    split_points = candidate_points.selectExpr(
        "*", f"{planar.locate_along_edge('cut.x', 'cut.y')} + 0d AS share"
    ).filter("share BETWEEN 0 AND 1")

    # The self-join also pairs each edge with itself, which supplies its two endpoints.
    paths = split_points.groupBy(*EDGE_COLUMNS).agg(
        expr("sort_array(collect_set(struct(share, cut))).cut AS path")
    )
    return planar.distinct_edges(planar.explode_edges(paths, []))


def _intersection_coordinate(axis: str) -> str:
    """Return SQL for one intersection coordinate. The formula is symmetric, so both edges split at the same point."""
    on_edge = f"({axis}1 + ({axis}2 - {axis}1) * ours1 / (ours1 - ours2))"
    on_other_edge = f"(other.{axis}1 + (other.{axis}2 - other.{axis}1) * theirs1 / (theirs1 - theirs2))"
    return f"""CASE WHEN {axis}1 = {axis}2 THEN {axis}1 WHEN other.{axis}1 = other.{axis}2 THEN other.{axis}1
        ELSE rint(({on_edge} + {on_other_edge}) / {2 * _SNAP_GRID_SIZE}d) * {_SNAP_GRID_SIZE}d END"""


def _build_rings(segments: pa.Table) -> pa.Table:
    successors = defaultdict(list)
    for x1, y1, x2, y2 in sorted(
        zip(*(segments[name].to_pylist() for name in EDGE_COLUMNS))
    ):
        successors[x1, y1].append((x2, y2))
    rings = [
        ring
        for start in list(successors)
        for ring in _trace_rings_from(successors, start)
    ]
    return pa.table({"path": rings}, schema=_RINGS_SCHEMA)


def _trace_rings_from(
    successors: dict[_Point, list[_Point]], start: _Point
) -> Iterator[list[_Point]]:
    """Traverse and remove segments beginning at ``start``, yielding a ring whenever the path revisits a vertex."""
    path, index_by_vertex = [start], {start: 0}
    previous = current = start
    while successors[current]:
        next_vertex = min(
            successors[current],
            key=lambda candidate: _clockwise_angle(current, previous, candidate),
        )
        successors[current].remove(next_vertex)
        previous, current = current, next_vertex
        if current in index_by_vertex:
            yield [*path[index_by_vertex[current] :], current]
            while path[-1] != current:
                del index_by_vertex[path.pop()]
        else:
            index_by_vertex[current] = len(path)
            path.append(current)
    if len(path) > 1:
        raise ValueError(f"Invalid outline: it breaks off at {current}.")


def _clockwise_angle(centre: _Point, first: _Point, second: _Point) -> float:
    """Return the clockwise angle from ``first`` to ``second`` around ``centre``.

    The smallest angle is the sharpest left turn, which keeps touching areas in separate rings.
    """
    angles = [math.atan2(y - centre[1], x - centre[0]) for x, y in (first, second)]
    return (angles[0] - angles[1]) % math.tau
