"""Footprints of the named regions, built from a table of state, country, land and lake shapes.

``us48``              the contiguous states, excluding lakes fully contained in them
``europe``, ``euro``  the European countries, clipped to that region's window
``land``              all land, excluding all lakes

Footprints include their boundaries: coastlines, lake shores and clip window edges.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    col,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)

from isopleth.functions.coordinates import (
    MERCATOR_WORLD,
    in_bbox,
    mercator_x,
    mercator_y,
    to_signed_longitude,
    has_valid_coordinates,
)
from isopleth.geometry.index import DEGREE_MESH, METRE_MESH, PolygonIndex
from isopleth.geometry.overlay import POLYGON_KEY, Overlay
from isopleth.geometry.planar import (
    offset_point,
    box_clip_interval,
    point,
    position,
    projected,
    ring_edges,
)
from isopleth.geometry.relations import filter_within
from isopleth.regions import LAND, REGION_BOUNDS, BoundingBox
from isopleth.scratch import materialize
from isopleth.sources.geojson import pieces

# The 48 contiguous states and the District of Columbia: FIPS codes up to 56, excluding Alaska and Hawaii.
CONTIGUOUS_STATES = r"""layer = 'state' AND statefp RLIKE r'^[0-9]+\z' AND try_cast(statefp AS int) <= 56
    AND (stusps IS NULL OR stusps NOT IN ('AK', 'HI'))"""
STATE_COUNT = 49

# Europe also includes Turkey, Cyprus, Northern Cyprus and the island's two Sovereign Base Areas.
EUROPEAN_COUNTRIES = "layer = 'country' AND (continent = 'Europe' OR adm0_a3 IN ('TUR', 'CYP', 'CYN', 'ESB', 'WSB'))"

# Maps each footprint name to its shape source and clip window.
DEFINITIONS = {
    "us48": ("us48", MERCATOR_WORLD),
    "europe": ("europe", REGION_BOUNDS["europe"]),
    "euro": ("europe", REGION_BOUNDS["euro"]),
    LAND: (LAND, MERCATOR_WORLD),
}

_PRESET = f"CASE WHEN {CONTIGUOUS_STATES} THEN 'us48' WHEN {EUROPEAN_COUNTRIES} THEN 'europe' END"


def select_preset_shapes(shapes: DataFrame) -> DataFrame:
    """Select the contiguous states and European countries, and add their ``preset`` (``us48`` or ``europe``)."""
    return shapes.filter(f"({CONTIGUOUS_STATES}) OR ({EUROPEAN_COUNTRIES})").withColumn(
        "preset", expr(_PRESET)
    )


def preset_report(shapes: DataFrame) -> DataFrame:
    """Return each preset shape with its preset's shape count and whether that count is as expected."""
    preset_shapes = select_preset_shapes(shapes)
    return preset_shapes.join(
        preset_shapes.groupBy("preset").count(), "preset"
    ).selectExpr(
        "shape_id",
        "preset",
        "name",
        "count AS preset_count",
        f"preset != 'us48' OR count = {STATE_COUNT} AS count_ok",
    )


def project_polygons(polygons: DataFrame) -> DataFrame:
    """Project the ``paths`` of each row from degrees to Mercator metres."""
    return polygons.withColumn("paths", transform("paths", projected))


def build_preset_index(shapes: DataFrame) -> PolygonIndex:
    """Build a spatial index, in metres, of the unclipped preset shapes. Each hit includes the ``shape_id``."""
    polygons = pieces(select_preset_shapes(shapes), ["shape_id"], "Polygon")
    return PolygonIndex(
        project_polygons(polygons), ["shape_id", "piece_no"], METRE_MESH
    )


def with_covering_shapes(points: DataFrame, index: PolygonIndex) -> DataFrame:
    """Add ``shape_ids``, the distinct shapes that cover each point.

    Expects signed longitudes and an ``index`` from ``build_preset_index``.
    """
    located = index.locate(points, mercator_x("longitude"), mercator_y("latitude"))
    return located.withColumn("shape_ids", array_distinct("hits.shape_id")).drop("hits")


class Footprints:
    """The footprints listed in ``names``, built from a shapes table. Derived data is materialized on first use.

    ``shape_polygons`` holds the input polygons, in degrees. Their ``source`` is a preset, ``land`` or ``lake``.
    """

    def __init__(self, shapes: DataFrame, names: Sequence[str] = tuple(DEFINITIONS)):
        self.names = tuple(names)
        self._sources = {DEFINITIONS[name][0] for name in names}
        required_sources = sorted(
            self._sources | ({"lake"} if self._sources - {"europe"} else set())
        )
        with_source = shapes.selectExpr(
            "*", f"if(layer IN ('land', 'lake'), layer, {_PRESET}) AS source"
        )
        polygons = pieces(
            with_source.filter(col("source").isin(required_sources)),
            ["source", "shape_id"],
            "Polygon",
        )
        with_role = polygons.selectExpr(
            "* EXCEPT (shape)", "if(source = 'lake', 'cut', 'add') AS role"
        )
        self.shape_polygons = materialize(with_role, "shapes")

    @cached_property
    def mainland(self) -> Overlay:
        """The union of the contiguous states, lakes included."""
        return Overlay(self.shape_polygons.filter("source = 'us48'"))

    @cached_property
    def polygons(self) -> DataFrame:
        """The polygons of each ``source``, in degrees. Their ``role`` marks them as added or subtracted."""
        lakes = self.shape_polygons.filter("role = 'cut'")
        result = self.shape_polygons.filter("role = 'add'")
        if LAND in self._sources:
            result = result.unionByName(lakes.withColumn("source", lit(LAND)))
        if "us48" in self._sources:
            inland_lakes = materialize(
                filter_within(lakes, POLYGON_KEY, self.mainland), "inland-lakes"
            )
            result = result.unionByName(inland_lakes.withColumn("source", lit("us48")))
        return result

    @cached_property
    def metres_index(self) -> PolygonIndex:
        return PolygonIndex(
            project_polygons(self.polygons), ["source", *POLYGON_KEY], METRE_MESH
        )

    def build_index(self) -> PolygonIndex:
        """Eagerly build the default index for ``locate``, so the build can run concurrently with other jobs."""
        return self.metres_index

    @cached_property
    def degrees_index(self) -> PolygonIndex:
        return PolygonIndex(self.polygons, ["source", *POLYGON_KEY], DEGREE_MESH)

    def locate(
        self,
        points: DataFrame,
        latitude: str = "latitude",
        longitude: str = "longitude",
        *,
        in_degrees: bool = False,
    ) -> DataFrame:
        """Add ``inside``, the names of the footprints that cover each point. Invalid coordinates match no footprint.

        Edges are straight lines in the Mercator projection, or in longitude and latitude if ``in_degrees`` is set.
        """
        x = when(
            has_valid_coordinates(latitude, longitude), to_signed_longitude(longitude)
        )
        y = col(latitude)
        if in_degrees:
            located = self.degrees_index.locate(points, x, y)
        else:
            located = self.metres_index.locate(points, mercator_x(x), mercator_y(y))
        is_included = "hit.role = 'add'"
        is_excluded = "hit.role = 'cut' AND hit.place = 1"
        sources_sql = f"array_except(filter(hits, hit -> {is_included}).source, filter(hits, hit -> {is_excluded}).source)"
        name_cols = [
            when(_footprint_covers(name, latitude, longitude), name).otherwise("")
            for name in self.names
        ]
        with_sources = located.selectExpr("* EXCEPT (hits)", f"{sources_sql} AS inside")
        return with_sources.withColumn("inside", array_remove(array(*name_cols), ""))

    def with_windows(self, polygons: DataFrame) -> DataFrame:
        """Project polygons and explode to one row per ``footprint`` that uses them, with its ``window`` in metres."""
        window_cols = []
        for name in self.names:
            source, bbox = DEFINITIONS[name]
            window_struct = struct(
                lit(name).alias("footprint"), _project_bbox(bbox).alias("window")
            )
            window_cols.append(when(col("source") == source, window_struct))
        return project_polygons(polygons).select(
            "*", inline(array_compact(array(*window_cols)))
        )

    def bounds(self) -> dict[str, BoundingBox]:
        """Return the bounding box, in metres, of each non-empty region footprint.

        The extremes lie at the endpoints of edges clipped to the window, or at window corners that a polygon covers.
        """
        window_bounds = [f"window.{side}" for side in BoundingBox._fields]
        t_enter, t_exit = box_clip_interval(*window_bounds, "edge.")
        endpoints = f"transform(if(t[0] <= t[1], t, array()), share -> {point(*offset_point('share', edge='edge.'))})"
        clipped_endpoints = f"flatten(transform(edges, edge -> transform(array(array({t_enter}, {t_exit})), t -> {endpoints})[0]))"
        corners = ", ".join(
            point(x, y) for x in window_bounds[2:] for y in window_bounds[:2]
        )
        covered_corners = f"filter(array({corners}), corner -> {position('corner.x', 'corner.y', 'edges')} > 0)"
        polygons = self.with_windows(
            self.shape_polygons.filter("source IN ('us48', 'europe')")
        )
        edges = polygons.selectExpr("footprint", "window", f"{ring_edges()} AS edges")
        candidate_points = edges.selectExpr(
            "footprint", f"inline({clipped_endpoints} || {covered_corners})"
        )
        bboxes = candidate_points.groupBy("footprint").agg(
            F.min("y"), F.max("y"), F.min("x"), F.max("x")
        )
        return {name: BoundingBox(*bbox) for name, *bbox in bboxes.collect()}


def _project_bbox(bbox: BoundingBox) -> Column:
    projections = (mercator_y, mercator_y, mercator_x, mercator_x)
    return struct(
        *(
            project(lit(float(bound))).alias(name)
            for project, bound, name in zip(projections, bbox, bbox._fields)
        )
    )


def _footprint_covers(name: str, latitude: str, longitude: str) -> Column:
    source, window = DEFINITIONS[name]
    is_covered = array_contains("inside", source)
    return (
        is_covered
        if window == MERCATOR_WORLD
        else is_covered & in_bbox(window, latitude, longitude)
    )
