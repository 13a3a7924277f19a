"""Export a map of the best forecast for the given regions: frames, timelines, scale, mask and initial frame."""

import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from isopleth.functions.coordinates import to_signed_longitude, has_valid_coordinates
from isopleth.geometry.footprints import Footprints
from isopleth.jobs.maps import (
    EXTENT_COLUMNS,
    PIXEL_COLUMNS,
    VIEWPORT_COLUMNS,
    with_time_labels,
)
from isopleth.joins import join_lookup
from isopleth.operators.cells import CELL_KEY, HAS_VALID_COORDINATES, normalize
from isopleth.operators.display import coverage_strips, render_pixels, pixel_coverage
from isopleth.operators.lattice import axis_coordinates, grid_geometry
from isopleth.operators.raster import nearest_index_sql, project_cells
from isopleth.operators.requests import (
    DEFAULT_SIZE,
    GREYS,
    map_request,
    plan_views,
    with_scales,
)
from isopleth.operators.selection import select_forecast
from isopleth.operators.timelines import (
    footprint_coverage,
    find_initial_step,
    build_timelines,
)
from isopleth.operators.validation import GridError, validate
from isopleth.regions import LAND, RegionNames, output_name, resolve_regions
from isopleth.scratch import materialize
from isopleth.session import repartition_for_parallelism, run_concurrently
from isopleth.sources.exports import write_export
from isopleth.sources.frames import LocalFrame, from_local

logger = logging.getLogger(__name__)

# Validation issues and their user-facing messages, in the order they are checked.
VALIDATION_MESSAGES = {
    "mixed_units": "has mixed units",
    "empty": "has no cell with a time and valid coordinates",
    "irregular": "is not regularly spaced on both axes",
    "antimeridian": "crosses the antimeridian; name a region or crop it",
    "polar": "has cell edges beyond the Web Mercator limit",
    "no_land": "has no value in the area that the map shows",
    "too_large": "needs a raster with 2^31 or more rows or columns",
    "bad_scale": "gets scale limits that are not finite and increasing",
}
# Frames can still be built despite these issues, though the map would be misleading.
TOLERABLE_ISSUES = ("mixed_units", "antimeridian", "polar", "no_land", "bad_scale")

_COORDINATE_COLUMNS = ["latitude", "longitude"]


@dataclass(frozen=True)
class MapStyle:
    """Options for mapping values to colours.

    ``colors`` are ordered from low to high; setting them also exports the rendered initial frame. The scale spans the
    displayed values, or is ``symmetric`` about zero, unless ``vmin`` or ``vmax`` override it. ``clip`` limits the map
    to the regions, or to land if none are given; without it the whole grid is shown.
    """

    colors: Sequence[str] | None = None
    vmin: float | None = None
    vmax: float | None = None
    symmetric: bool = False
    clip: bool = True


class ForecastMap:
    """The best forecast for ``regions`` as one materialized grid, which can be exported in any number of styles.

    ``shapes`` is a table of boundary shapes, or the regions' ``Footprints`` to reuse across maps. Duplicate cells and
    rows without a time or valid coordinates are quarantined, or raise an error if ``strict``.
    """

    def __init__(
        self,
        forecasts: DataFrame | LocalFrame,
        shapes: DataFrame | Footprints,
        metric: str = "value",
        regions: RegionNames = None,
        *,
        strict: bool = False,
        **names: str,
    ):
        forecasts, self.regions = from_local(forecasts), resolve_regions(regions)
        self.spark, footprint_names = forecasts.sparkSession, self.regions or (LAND,)

        def select_cells() -> None:
            self.view = select_forecast(
                forecasts, metric, self.regions, strict=strict, **names
            )
            if strict:
                validate(
                    normalize(self.view, "value"), strict=True, budget_mib=math.inf
                )
            self.counted = materialize(_count_copies(self.view), "cells")
            self.geometry, self.steps = run_concurrently(
                self.spark,
                lambda: materialize(
                    grid_geometry(axis_coordinates(self.counted.filter("copies = 1"))),
                    "geometry",
                ),
                lambda: materialize(
                    build_timelines(self.counted.filter("copies = 1")), "steps"
                ),
            )
            self.grid, self._any_row = self.geometry.first(), self.view.first()

        def index_shapes() -> None:
            self.footprints = (
                shapes
                if isinstance(shapes, Footprints)
                else Footprints(shapes, footprint_names)
            )
            if set(self.footprints.names) != set(footprint_names):
                raise ValueError(
                    f"The map needs the footprints of just {', '.join(footprint_names)}."
                )
            self.footprints.build_index()

        run_concurrently(self.spark, select_cells, index_shapes)
        # All time steps share the same points, so test each distinct point against the footprints only once.
        unique_cells = self.counted.filter("copies = 1")
        points = materialize(
            self.footprints.locate(
                repartition_for_parallelism(
                    unique_cells.select(_COORDINATE_COLUMNS).distinct()
                )
            ),
            "points",
        )
        self.cells = join_lookup(unique_cells, points, _COORDINATE_COLUMNS)
        inside_filter = "FILTER (WHERE size(inside) > 0)"
        range_exprs = [
            "min(value)",
            "max(value)",
            f"min(value) {inside_filter}",
            f"max(value) {inside_filter}",
        ]
        self.kept_rows, *self._ranges = self.cells.selectExpr(
            "count(*)", *range_exprs
        ).first()

    def scale(self, style: MapStyle = MapStyle()) -> Row:
        """Return the colour scale's ``low`` and ``high`` limits. Both are null unless finite and increasing."""
        return (
            self._request(style, DEFAULT_SIZE)
            .select("low", "high", "packed_colors")
            .first()
        )

    def findings(self, style: MapStyle = MapStyle()) -> list[str]:
        """Return the keys of all detected issues, in ``VALIDATION_MESSAGES`` order."""
        grid = self.grid
        no_range = self._range(style)[0] is None and None in (style.vmin, style.vmax)
        detected = {
            "mixed_units": self._any_row and self._any_row.units is None,
            "empty": not self.kept_rows,
            "irregular": self.kept_rows and not grid,
            "antimeridian": grid and max(-grid.west, grid.east) > 180,
            "polar": grid
            and not grid.projectable
            and max(-grid.west, grid.east) <= 180,
            "no_land": no_range,
            "too_large": grid
            and max(grid.raster_rows or math.inf, grid.lattice_rows, grid.lattice_cols)
            >= 2**31,
            "bad_scale": not no_range and self.scale(style).low is None,
        }
        return [issue for issue in VALIDATION_MESSAGES if detected[issue]]

    @cached_property
    def set_aside(self) -> DataFrame:
        """Quarantined rows: the selected rows excluded from the grid, each with a ``reason``."""
        duplicates = self.counted.filter("copies > 1")
        duplicates = duplicates.selectExpr(
            "valid_time", "latitude", "longitude AS signed", "copies"
        )
        with_signed_longitude = self.view.withColumn(
            "signed", to_signed_longitude("longitude")
        )
        reason = (
            when(col("valid_time").isNull(), "no valid time")
            .when(~has_valid_coordinates().eqNullSafe(True), "invalid coordinates")
            .when(col("copies") > 1, "repeated cell")
        )
        joined = join_lookup(
            with_signed_longitude, duplicates, duplicates.columns[:3], "left"
        )
        return joined.select(*self.view.columns, reason.alias("reason")).filter(
            "reason IS NOT NULL"
        )

    def export(
        self,
        output_dir: str,
        style: MapStyle = MapStyle(),
        size: tuple[int, int] | None = None,
        tolerate: Collection[str] = (),
    ) -> str:
        """Write the map to a directory named after its regions and return that directory's path.

        ``frames``      the projected pixels that have a value, with ``in_footprint``
        ``extent``      the bounds and size of the raster
        ``timelines``   the labelled steps of the history and latest timelines
        ``coverage``    each footprint's no-data flags on both timelines
        ``opening``     the initial time step
        ``scale``       the colour scale limits shared by all frames, with their unit
        ``quarantine``  the rejected rows, with the reason

        Passing a ``size`` in pixels adds the ``viewport`` and the coverage ``mask`` of the display raster. Setting
        colours adds both, plus ``opening_frame``, which holds every display pixel with its value and packed colour.

        The first issue in ``findings`` raises a ``GridError`` before anything is written, so an earlier export stays
        current. Issues listed in both ``TOLERABLE_ISSUES`` and ``tolerate`` are only logged.
        """
        size = size or (None if style.colors is None else DEFAULT_SIZE)
        low, high, palette = self.scale(style)
        if palette is None or (size and min(size) < 1):
            raise ValueError(
                "A map needs two or more #RRGGBB or #RRGGBBAA colours, and a positive width and height."
            )
        for issue in self.findings(style):
            if issue not in TOLERABLE_ISSUES or issue not in tolerate:
                raise GridError(
                    issue, f"The selected forecast {VALIDATION_MESSAGES[issue]}."
                )
            logger.warning("The selected forecast %s.", VALIDATION_MESSAGES[issue])

        frames = self.steps.filter("timeline = 'history' OR mixed").select(
            "valid_time", "frame", "timeline"
        )
        pixels = join_lookup(
            project_cells(self.cells, self.geometry), frames, "valid_time"
        )
        pixels = pixels.filter("timeline = 'history' OR is_latest")
        coverage = footprint_coverage(self.cells, self.footprints.names)
        initial_step = find_initial_step(
            coverage if style.clip else coverage.withColumn("no_data", lit(False))
        )
        limits = (lit(limit).cast("double") for limit in (low, high))
        parts = {
            "frames": pixels.selectExpr(
                *PIXEL_COLUMNS, "size(inside) > 0 AS in_footprint"
            ),
            "extent": self.geometry.selectExpr(*EXTENT_COLUMNS),
            "timelines": with_time_labels(self.steps.drop("grid_id")),
            "coverage": coverage.drop("grid_id"),
            "opening": initial_step.drop("grid_id"),
            "scale": self.geometry.select(
                *limits, lit(self._any_row.units).cast("string")
            ).toDF("low", "high", "unit"),
            "quarantine": self.set_aside,
        }
        export_dir = f"{output_dir}/{output_name(self.regions)}"
        write_export(
            export_dir,
            parts | (self._display_parts(style, size, initial_step) if size else {}),
        )
        return export_dir

    def _display_parts(
        self, style: MapStyle, size: tuple[int, int], initial_step: DataFrame
    ) -> dict[str, DataFrame]:
        view = plan_views(
            self._request(style, size), self.geometry, self.footprints.bounds()
        )
        if not style.clip:
            # Upsampling only smooths clipped coastlines, so use the grid's native resolution.
            native_size = {
                "display_rows": self.grid.raster_rows,
                "display_cols": self.grid.lattice_cols,
            }
            view = view.withColumns(
                {name: lit(count) for name, count in native_size.items()}
            )
        view = materialize(view, "view")
        strips = materialize(coverage_strips(view, self.footprints), "coverage")
        dims = view.first()
        raster_indices = [
            f"{nearest_index_sql('pixel_row', dims.display_rows, dims.raster_rows)} AS raster_row",
            f"{nearest_index_sql('pixel_col', dims.display_cols, dims.lattice_cols)} AS raster_col",
        ]
        mask = pixel_coverage(strips).selectExpr(
            "pixel_row", "pixel_col", *raster_indices, "coverage"
        )
        parts = {"viewport": view.select(*VIEWPORT_COLUMNS), "mask": mask}
        if style.colors is not None:
            step = self.steps.filter("timeline = 'latest'").join(
                initial_step, ["grid_id", "valid_time"], "left_semi"
            )
            frame = materialize(
                step.select("grid_id", "valid_time", "frame"), "opening"
            )
            cells = join_lookup(
                self.counted.filter("copies = 1 AND is_latest"),
                frame,
                frame.columns[:2],
                "left_semi",
            )
            rendered = render_pixels(
                cells.select(*CELL_KEY, "value"),
                frame,
                view.filter("low IS NOT NULL"),
                strips,
            )
            parts["opening_frame"] = rendered.select(*PIXEL_COLUMNS, "rgba")
        return parts

    def _range(self, style: MapStyle) -> list[float | None]:
        return self._ranges[2:] if style.clip else self._ranges[:2]

    def _request(self, style: MapStyle, size: tuple[int, int]) -> DataFrame:
        colors = GREYS if style.colors is None else style.colors
        palette = "anomaly" if style.symmetric else None
        options = {
            "vmin": style.vmin,
            "vmax": style.vmax,
            "clip": style.clip,
            "size": size,
        }
        request = map_request(
            self.spark, self.regions, palette=palette, colors=colors, **options
        )
        low, high = (lit(limit).cast("double") for limit in self._range(style))
        return with_scales(request.withColumns({"inside_min": low, "inside_max": high}))


def export_forecast_map(
    forecasts: DataFrame | LocalFrame,
    shapes: DataFrame | Footprints,
    output_dir: str,
    metric: str = "value",
    regions: RegionNames = None,
    *,
    style: MapStyle = MapStyle(),
    size: tuple[int, int] | None = None,
    tolerate: Collection[str] = (),
    strict: bool = False,
    **names: str,
) -> str:
    """Build a ``ForecastMap`` and export it once. Without regions, the map fits the whole grid and masks water."""
    forecast_map = ForecastMap(
        forecasts, shapes, metric, regions, strict=strict, **names
    )
    return forecast_map.export(output_dir, style, size, tolerate)


def _count_copies(forecast: DataFrame) -> DataFrame:
    """Count rows per mappable cell. ``value`` and ``is_latest`` are only meaningful for cells without duplicates."""
    cells = normalize(forecast, "value", ["is_latest"]).filter(
        f"valid_time IS NOT NULL AND {HAS_VALID_COORDINATES}"
    )
    return cells.groupBy(*CELL_KEY, "latitude_ok", "longitude_ok").agg(
        F.count("*").alias("copies"),
        F.max("value").alias("value"),
        F.max("is_latest").alias("is_latest"),
    )
