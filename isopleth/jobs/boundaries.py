"""Build basemap boundary layers in Mercator metres from shapes and features in degrees."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

from isopleth.functions.coordinates import MERCATOR_WORLD
from isopleth.geometry.adjacency import stitch_segments
from isopleth.geometry.footprints import STATE_COUNT, Footprints
from isopleth.geometry.index import DEGREE_MESH, METRE_MESH
from isopleth.geometry.overlay import Overlay, inner_borders, outline, trace_polygons
from isopleth.geometry.planar import (
    PIECE_KEY,
    explode_paths,
    point,
    projected,
    round_path,
)
from isopleth.geometry.relations import clip_outside_buffer, intersects_box
from isopleth.geometry.simplify import simplify_paths, simplify_rings
from isopleth.operators.crop import report_problem
from isopleth.operators.masking import locate_places
from isopleth.operators.ranking import rank_values
from isopleth.regions import REGION_BOUNDS, BoundingBox
from isopleth.scratch import materialize
from isopleth.session import run_concurrently
from isopleth.sources.geojson import pieces
from isopleth.sources.layers import write_layers

# Region outlines are simplified to 450 m. Surrounding land is simplified to 0.06 degrees and parts below 0.0125
# square degrees are dropped. Its lines are clipped within 0.09 degrees of the region, whose outline is more precise.
REGION_TOLERANCE_METRES = 450.0
CONTEXT_TOLERANCE_DEGREES = 0.06
MIN_AREA = 0.0125
CLEARANCE_DEGREES = 0.09

# Country polygons that have this code and intersect this box are replaced by the state polygons.
US_CODE = "USA"
US_BOX = BoundingBox(23, 50, -126, -65)


def drop_us_polygons(polygons: DataFrame) -> DataFrame:
    """Drop the polygons that the states replace: those with the US code in ``adm0_a3`` that intersect ``US_BOX``."""
    return polygons.filter(
        ~(col("adm0_a3").eqNullSafe(US_CODE) & intersects_box(US_BOX))
    )


def build_europe(shapes: DataFrame, output_dir: str) -> None:
    """Write the ``region`` layer: the European countries, clipped to the region bounds, dissolved and simplified."""
    countries = Overlay(
        Footprints(shapes, ["europe"]).polygons, clip=REGION_BOUNDS["europe"]
    )
    write_layers(
        output_dir,
        _number_pieces({"region": _build_region_rings(countries.segments(), "Europe")}),
    )


def build_us(
    shapes: DataFrame,
    features: DataFrame,
    output_dir: str,
    cities: Sequence[str] = (),
    *,
    lines: DataFrame | None = None,
    strict: bool = False,
) -> None:
    """Write the map layers for the contiguous United States.

    ``region``   the dissolved states, excluding inland lakes
    ``states``   the land borders between states
    ``land``     the dissolved surrounding countries
    ``coast``    the outline of that land, outside a buffer around the states
    ``borders``  the features of kind ``border``, outside the same buffer
    ``cities``   the given ``cities``, which must all be in the region, or by default every named place in it

    If boundary ``lines`` are given, ``clip_context_lines`` supplies ``borders`` instead, plus a ``provinces`` layer.
    An unexpected state count is logged, or raised if ``strict``. Nothing is written unless every layer is valid.
    """
    footprints = Footprints(shapes, ["us48"])
    state_count = footprints.mainland.polygons.select("shape_id").distinct().count()
    if state_count != STATE_COUNT:
        report_problem(
            f"Expected {STATE_COUNT} contiguous states with an outline, but found {state_count}.",
            strict,
        )
    region_layers, context_layers = run_concurrently(
        shapes.sparkSession,
        lambda: _build_region_layers(footprints, features, cities),
        lambda: _build_context_layers(footprints.mainland, shapes, features, lines),
    )
    write_layers(output_dir, _number_pieces(region_layers | context_layers))


def clip_context_lines(
    lines: DataFrame, mainland: Overlay, boundary: DataFrame | None = None
) -> DataFrame:
    """Clip province and border ``lines`` to the parts outside a buffer around the states, splitting edges as needed.

    Returns ``layer``, ``line_id``, ``piece_no``, ``part_no`` and ``path``, in degrees. Pass ``boundary`` to reuse a
    precomputed outline of ``mainland``.
    """
    key = ["layer", "line_id"]
    paths = explode_paths(
        pieces(lines.filter("layer IN ('province', 'border')"), key, "LineString")
    )
    boundary = outline(mainland.segments()) if boundary is None else boundary
    return clip_outside_buffer(
        paths, [*key, "piece_no"], mainland, boundary, CLEARANCE_DEGREES
    )


def _build_region_layers(
    footprints: Footprints, features: DataFrame, cities: Sequence[str]
) -> dict[str, DataFrame]:
    segments = Overlay(footprints.polygons).segments()
    region, state_borders, places = run_concurrently(
        features.sparkSession,
        lambda: _build_region_rings(segments, "the United States"),
        lambda: stitch_segments(inner_borders(segments)).withColumn(
            "path", projected("path")
        ),
        lambda: locate_places(features, footprints, cities),
    )
    return {
        "region": region,
        "states": simplify_paths(state_borders, REGION_TOLERANCE_METRES),
        "cities": places.selectExpr("name", f"array({point('x', 'y')}) AS path"),
    }


def _build_context_layers(
    mainland: Overlay, shapes: DataFrame, features: DataFrame, lines: DataFrame | None
) -> dict[str, DataFrame]:
    land, boundary = run_concurrently(
        shapes.sparkSession,
        lambda: _build_context_land(shapes),
        lambda: outline(mainland.segments()),
    )
    unprojected = {
        "land": land,
        "coast": clip_outside_buffer(
            land, ["ring_id"], mainland, boundary, CLEARANCE_DEGREES
        ),
    }
    if lines is None:
        borders = explode_paths(
            pieces(
                features.filter("kind = 'border'"),
                ["file_id", "feature_no"],
                "LineString",
            )
        )
        unprojected["borders"] = clip_outside_buffer(
            borders, PIECE_KEY, mainland, boundary, CLEARANCE_DEGREES
        )
    else:
        clipped_lines = materialize(
            clip_context_lines(lines, mainland, boundary), "remote-lines"
        )
        unprojected |= {
            f"{layer}s": clipped_lines.filter(col("layer") == layer)
            for layer in ("border", "province")
        }
    return {
        layer: paths.withColumn("path", projected("path"))
        for layer, paths in unprojected.items()
    }


def _build_region_rings(segments: DataFrame, region_name: str) -> DataFrame:
    """Build the region's simplified rings. Vertices are rounded first so that topology checks use final coordinates."""
    boundary = outline(segments)
    if boundary.isEmpty():
        raise ValueError(f"The outline of {region_name} is empty.")
    rings = trace_polygons(boundary).withColumn("path", round_path(projected("path")))
    return simplify_rings(rings, REGION_TOLERANCE_METRES, METRE_MESH)


def _build_context_land(shapes: DataFrame) -> DataFrame:
    countries = drop_us_polygons(
        pieces(shapes.filter("layer = 'country'"), ["shape_id", "adm0_a3"], "Polygon")
    )
    dissolved = Overlay(
        materialize(countries.withColumn("role", lit("add")), "countries"),
        clip=MERCATOR_WORLD,
    )
    rings = trace_polygons(outline(dissolved.segments()))
    large_polygons = (
        rings.groupBy("polygon_id")
        .agg(F.sum("area").alias("area"))
        .filter(col("area") >= MIN_AREA)
    )
    retained_rings = rings.join(large_polygons, "polygon_id", "left_semi")
    return materialize(
        simplify_rings(retained_rings, CONTEXT_TOLERANCE_DEGREES, DEGREE_MESH), "land"
    )


def _number_pieces(layers: dict[str, DataFrame]) -> DataFrame:
    """Number each layer's pieces in hash order, which is deterministic and distributes them evenly."""
    all_pieces = materialize(
        reduce(DataFrame.union, (_as_pieces(*layer) for layer in layers.items())),
        "pieces",
    )
    numbered = rank_values(
        all_pieces, ["layer"], "fingerprint", shiftright("fingerprint", 50)
    )
    return numbered.selectExpr(
        "layer",
        "int(position) AS piece_no",
        "name",
        "posexplode(paths) AS (path_no, path)",
    )


def _as_pieces(layer: str, paths: DataFrame) -> DataFrame:
    """Group rings into one piece per ``polygon_id``, exterior first. Any other path becomes its own piece."""
    paths = paths.withColumn("path", round_path("path"))
    if "polygon_id" in paths.columns:
        rings = expr(
            "sort_array(collect_list(struct(area < 0 AS hole, path))).path AS paths"
        )
        grouped = paths.groupBy("polygon_id").agg(rings)
    else:
        grouped = paths.selectExpr("*", "array(path) AS paths")
    hash_columns = [
        column
        for column in ("paths", "name", "line_id", "part_no", *PIECE_KEY)
        if column in grouped.columns
    ]
    name_sql = "name" if "name" in hash_columns else "string(NULL) AS name"
    return grouped.selectExpr(
        f"'{layer}' AS layer",
        name_sql,
        "paths",
        f"xxhash64({', '.join(hash_columns)}) AS fingerprint",
    )
