"""Queries for GeoJSON features, boundary shapes and spatial filtering of grid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isopleth.datasets import HOURLY
from isopleth.functions import map_lookup
from isopleth.functions.coordinates import mercator_x, mercator_y, round_to_decimetre
from isopleth.geometry.adjacency import classify_edges, land_masses, merged_lines
from isopleth.geometry.footprints import (
    CONTIGUOUS_STATES,
    Footprints,
    build_preset_index,
    preset_report,
)
from isopleth.geometry.planar import (
    PIECE_KEY,
    explode_edges,
    explode_paths,
    polygon_area,
    projected,
)
from isopleth.geometry.relations import filter_within
from isopleth.geometry.simplify import simplify_paths
from isopleth.jobs.boundaries import (
    REGION_TOLERANCE_METRES,
    MIN_AREA,
    build_europe,
    build_us,
    drop_us_polygons,
    clip_context_lines,
)
from isopleth.joins import join_lookup
from isopleth.operators import masking
from isopleth.plans.forecasts import FIELD_COLUMNS, forecast_view
from isopleth.plans.inputs import scan_cells_without_time
from isopleth.regions import LAND
from isopleth.scratch import materialize, new_scratch_path
from isopleth.session import run_concurrently
from isopleth.sources import geojson
from isopleth.sources.exports import write_export
from isopleth.sources.layers import read_layers, write_layers
from isopleth.sources.tables import read_table, spread

_LAYER_OF_SHAPE = {"Polygon": "polygons", "LineString": "lines", "Point": "places"}


def geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per GeoJSON feature, quarantining unreadable files with the failure reason."""
    collections = _read_feature_collections(spark, data_dir)
    quarantine_df = collections.filter("problem IS NOT NULL").selectExpr(
        "file_id", "file_name", "problem AS reason"
    )
    write_export(new_scratch_path(spark, "quarantine"), {"quarantine": quarantine_df})
    return geojson.describe_geometry(geojson.features(collections)).select(
        "file_id",
        "feature_no",
        "name",
        "kind",
        "adm0_a3",
        "geometry_type",
        "vertex_count",
        "geometry",
    )


def boundary_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all polygons, lines and places as gzipped JSON layers and read them back."""
    output_dir = new_scratch_path(spark, "boundaries")
    paths = explode_paths(_read_geometry_parts(spark, data_dir))
    write_layers(
        output_dir, paths.withColumn("layer", map_lookup(_LAYER_OF_SHAPE, col("shape")))
    )
    return read_layers(spark, output_dir).select(
        *PIECE_KEY, "path_no", "layer", "name", "xs", "ys"
    )


def feature_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shapes for the contiguous US and Europe, and check the state count."""
    return preset_report(_read_boundary_shapes(spark, data_dir))


def explode_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode polygon rings into one row per edge."""
    rings = explode_paths(
        _read_geometry_parts(spark, data_dir, "Polygon")
    ).withColumnRenamed("path_no", "ring_no")
    return explode_edges(rings, [*PIECE_KEY, "ring_no"])


def project_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all ring and line vertices to Mercator coordinates in metres."""
    paths = explode_paths(
        _read_geometry_parts(spark, data_dir, "Polygon", "LineString")
    )
    vertices = paths.selectExpr(
        *PIECE_KEY, "path_no", "posexplode(path) AS (vertex_no, vertex)"
    )
    mercator_cols = {
        "x": round_to_decimetre(mercator_x("vertex.x")),
        "y": round_to_decimetre(mercator_y("vertex.y")),
    }
    return vertices.withColumns(mercator_cols).drop("vertex")


def simplify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify projected lines with a 450-metre tolerance and return the remaining vertices."""
    lines = explode_paths(
        _read_geometry_parts(spark, data_dir, "LineString")
    ).withColumn("path", projected("path"))
    vertices = simplify_paths(lines, REGION_TOLERANCE_METRES).selectExpr(
        *PIECE_KEY, "inline(arrays_zip(kept, path.x, path.y)) AS (vertex_no, x, y)"
    )
    return vertices.withColumns(
        {"x": round_to_decimetre("x"), "y": round_to_decimetre("y")}
    )


def polygon_area_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polygons that meet the minimum display area, with their area in square degrees."""
    polygons = _read_geometry_parts(spark, data_dir, "Polygon")
    areas_df = polygons.selectExpr(
        *PIECE_KEY, f"{polygon_area()} AS area", "size(paths) - 1 AS hole_count"
    )
    return areas_df.filter(col("area") >= MIN_AREA)


def parts_outside_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return context polygons for the US map by dropping US polygons that intersect its bounding box."""
    return drop_us_polygons(_read_geometry_parts(spark, data_dir, "Polygon")).select(
        *PIECE_KEY, "adm0_a3"
    )


def shared_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify state and district edges as internal borders or outer boundaries."""
    states = (
        _read_boundary_shapes(spark, data_dir)
        .filter(CONTIGUOUS_STATES)
        .select("layer", "geometry")
    )
    districts = (
        _read_features(spark, data_dir)
        .filter("kind = 'district'")
        .select("kind", "geometry")
    )
    return classify_edges(
        geojson.pieces(states.union(districts), ["layer"], "Polygon"), ["layer"]
    )


def dissolve_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign district polygons to connected land masses and flag masses that meet the minimum display area."""
    land_masses_df = land_masses(
        _read_geometry_parts(spark, data_dir, "Polygon", kind="district")
    )
    return land_masses_df.withColumn("keep", col("mass_area") >= MIN_AREA)


def merge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge line fragments from all files into maximal non-branching lines."""
    return merged_lines(_read_geometry_parts(spark, data_dir, "LineString"))


def contained_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inland water polygons fully contained in the contiguous US."""
    water_polygons, mainland = run_concurrently(
        spark,
        lambda: materialize(
            _read_geometry_parts(spark, data_dir, "Polygon", kind="water"), "waters"
        ),
        lambda: Footprints(_read_boundary_shapes(spark, data_dir), ["us48"]).mainland,
    )
    return filter_within(water_polygons, PIECE_KEY, mainland).select(*PIECE_KEY, "name")


def places_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named places within the US footprint, with projected coordinates."""
    return masking.locate_places(
        _read_features(spark, data_dir),
        Footprints(_read_boundary_shapes(spark, data_dir), ["us48"]),
    )


def map_city_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each required city's US map position by name, or null if no place in the footprint matches."""
    places = materialize(
        places_in_region(spark, data_dir).select("name", "x", "y"), "places"
    )
    cities = read_table(spark, data_dir, "map_cities")
    return join_lookup(cities, places, "name", "left").select(
        "city_id", *places.columns
    )


def remote_boundary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip province and border lines for the US map to the segments away from the states, in degrees."""
    lines = spread(read_table(spark, data_dir, "boundary_lines"))
    mainland = Footprints(_read_boundary_shapes(spark, data_dir), ["us48"]).mainland
    return clip_context_lines(lines, mainland).selectExpr(
        "* EXCEPT (path)", "path.x AS xs", "path.y AS ys"
    )


def point_in_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter hourly rows to grid points within the US footprint."""
    hourly_df = read_table(spark, data_dir, HOURLY.table).select(*FIELD_COLUMNS)
    return masking.rows_in_footprint(
        hourly_df, _read_boundary_shapes(spark, data_dir), "us48"
    )


def footprint_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter hourly rows to points within both a European country and the western Europe bounding box."""
    hourly_df = read_table(spark, data_dir, HOURLY.table).select(*FIELD_COLUMNS)
    return masking.rows_in_footprint(
        hourly_df, _read_boundary_shapes(spark, data_dir), "euro"
    )


def footprint_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter grid rows to points on land, excluding lakes."""
    cells = read_table(spark, data_dir, "grid_cells")
    return masking.rows_in_footprint(
        cells, _read_boundary_shapes(spark, data_dir), LAND, "lat", "lon"
    )


def footprint_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grid cells within any contiguous US state or European country."""
    return masking.cells_in_shapes(
        scan_cells_without_time(spark, data_dir),
        build_preset_index(_read_boundary_shapes(spark, data_dir)),
    )


def area_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the best available forecast by state or country and valid time."""
    shapes = _read_boundary_shapes(spark, data_dir)
    forecast_df, spatial_index = run_concurrently(
        spark,
        lambda: forecast_view(spark, data_dir),
        lambda: build_preset_index(shapes),
    )
    return masking.summarise_areas(forecast_df, shapes, spatial_index)


def europe_boundary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outline of Europe and read it back as one row per vertex."""
    output_dir = new_scratch_path(spark, "europe")
    build_europe(_read_boundary_shapes(spark, data_dir), output_dir)
    vertices = _explode_vertices(read_layers(spark, output_dir, ["region"]))
    return vertices.selectExpr("piece_no", "path_no AS ring_no", "vertex_no", "x", "y")


def us_boundary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers of the US map and read them back as one row per vertex."""
    output_dir = new_scratch_path(spark, "us48")
    build_us(
        _read_boundary_shapes(spark, data_dir),
        _read_features(spark, data_dir),
        output_dir,
    )
    return _explode_vertices(read_layers(spark, output_dir))


def _read_boundary_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boundary_shapes")


def _read_feature_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return geojson.parse_collections(
        spread(read_table(spark, data_dir, "feature_files"))
    )


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return geojson.features(_read_feature_collections(spark, data_dir))


def _read_geometry_parts(
    spark: SparkSession, data_dir: str, *shapes: str, kind: str | None = None
) -> DataFrame:
    features = _read_features(spark, data_dir)
    filtered_df = features.filter(col("kind") == kind) if kind else features
    return geojson.pieces(
        filtered_df, ["file_id", "feature_no", "name", "adm0_a3"], *shapes
    )


def _explode_vertices(paths: DataFrame) -> DataFrame:
    vertices = paths.selectExpr(
        "* EXCEPT (xs, ys)", "posexplode(arrays_zip(xs, ys)) AS (vertex_no, vertex)"
    )
    return vertices.selectExpr(
        "layer",
        "piece_no",
        "path_no",
        "vertex_no",
        "name",
        "vertex.xs AS x",
        "vertex.ys AS y",
    )
