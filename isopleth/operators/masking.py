"""Filter and aggregate grid rows and places by the shapes and footprints that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count, explode, lit, struct

from isopleth.functions.coordinates import (
    in_bbox,
    mercator_x,
    mercator_y,
    to_signed_longitude,
    round_to_decimetre,
    has_valid_coordinates,
)
from isopleth.functions.readings import is_finite
from isopleth.geometry.footprints import DEFINITIONS, Footprints, with_covering_shapes
from isopleth.geometry.index import PolygonIndex
from isopleth.joins import join_lookup
from isopleth.operators.cells import HAS_VALID_COORDINATES
from isopleth.scratch import materialize
from isopleth.session import repartition_for_parallelism
from isopleth.sources.geojson import pieces


def select_mappable_rows(forecast: DataFrame) -> DataFrame:
    """Return ``select_forecast`` rows that have a time and valid coordinates, as grid 0 with signed longitudes."""
    valid_rows = forecast.filter(
        col("valid_time").isNotNull() & has_valid_coordinates()
    )
    return valid_rows.withColumns(
        {"grid_id": lit(0).cast("long"), "longitude": to_signed_longitude("longitude")}
    )


def rows_in_footprint(
    df: DataFrame,
    shapes: DataFrame,
    footprint_name: str,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
) -> DataFrame:
    """Return the rows whose point lies within the named footprint, unchanged.

    The same points repeat for every time and ensemble member, so distinct points are tested once and joined back.
    """
    point_cols = [lat_col, lon_col]
    candidates = df.filter(
        has_valid_coordinates(*point_cols)
        & in_bbox(DEFINITIONS[footprint_name][1], *point_cols)
    )
    located = Footprints(shapes, [footprint_name]).locate(
        repartition_for_parallelism(candidates.select(point_cols).distinct()),
        *point_cols,
    )
    mask = materialize(located.filter("size(inside) > 0").drop("inside"), "mask")
    return join_lookup(candidates, mask, point_cols, "left_semi").select(df.columns)


def cells_in_shapes(cells: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return each grid's distinct points covered by any shape, with the count and lowest ID of the covering shapes.

    ``index`` is the output of ``build_preset_index``.
    """
    points = (
        cells.filter(HAS_VALID_COORDINATES)
        .select("grid_id", "latitude", "longitude")
        .distinct()
    )
    covered_points = with_covering_shapes(
        repartition_for_parallelism(points), index
    ).filter("size(shape_ids) > 0")
    return covered_points.selectExpr(
        *points.columns,
        "size(shape_ids) AS shape_count",
        "array_min(shape_ids) AS first_shape_id",
    )


def summarise_areas(
    forecast: DataFrame, shapes: DataFrame, index: PolygonIndex
) -> DataFrame:
    """Compute zonal statistics over forecast cells for each valid time and shape in a ``build_preset_index`` result."""
    by_cell = (
        select_mappable_rows(forecast)
        .filter(is_finite("value"))
        .groupBy("valid_time", "latitude", "longitude")
    )
    cells = by_cell.agg(
        avg("value").alias("value"), bool_and("is_latest").alias("is_latest")
    )
    covered_cells = with_covering_shapes(cells, index).withColumn(
        "shape_id", explode("shape_ids")
    )
    summary = covered_cells.groupBy("shape_id", "valid_time").agg(
        count("*").alias("cell_count"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        bool_and("is_latest").alias("all_latest"),
    )
    summary_with_names = summary.join(shapes.select("shape_id", "name"), "shape_id")
    return summary_with_names.select(
        "shape_id", "valid_time", "name", *summary.columns[2:]
    )


def locate_places(
    features: DataFrame, footprints: Footprints, required_names: Sequence[str] = ()
) -> DataFrame:
    """Return the named points within the footprints in Mercator metres, deduplicated by name, keeping the last.

    If ``required_names`` is given, return only those places and raise ``ValueError`` if any are missing.
    """
    named_points = features.filter(
        "name IS NOT NULL AND get_json_object(geometry, '$.type') = 'Point'"
    )
    if required_names:
        named_points = named_points.filter(col("name").isin(*required_names))
    points = pieces(named_points, ["name", "file_id", "feature_no"]).selectExpr(
        "* EXCEPT (paths)", "inline(paths[0])"
    )
    covered_points = footprints.locate(points, "y", "x", in_degrees=True).filter(
        "size(inside) > 0"
    )
    deduplicated = covered_points.groupBy("name").agg(
        F.max(struct("file_id", "feature_no", "x", "y")).alias("last")
    )
    places = deduplicated.select("name", "last.*").withColumns(
        {
            "x": round_to_decimetre(mercator_x(to_signed_longitude("x"))),
            "y": round_to_decimetre(mercator_y("y")),
        }
    )
    if required_names:
        places = materialize(places, "places")
        if missing := sorted(
            set(required_names)
            - {place.name for place in places.select("name").collect()}
        ):
            raise ValueError(
                f"Places not found in {', '.join(footprints.names)}: {missing}."
            )
    return places
