"""Compare the map queries with brute-force references computed per request, sample and probe."""

import math
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime
from itertools import product

import numpy as np
import pandas as pd

from isopleth.plans import maps
from tests.brute import maps as brute
from tests.brute.shapes import (
    MAX_MERCATOR_LATITUDE,
    is_valid,
    project,
    signed,
    unproject,
    load_geography,
)
from tests.support import assert_rows_equal, collect_rows, stated, table


def expected_map_rows(data_dir: str) -> list[dict]:
    return to_map_rows(stated(data_dir, "forecast_view"))


def to_map_rows(rows: list[dict]) -> list[dict]:
    valid_rows = [
        row
        for row in rows
        if row["valid_time"] and is_valid(row["latitude"], row["longitude"])
    ]
    return [
        row | {"point": (row["latitude"], signed(row["longitude"]))}
        for row in valid_rows
    ]


def count_grid_cells(data_dir: str) -> dict[tuple, int]:
    rows = expected_map_rows(data_dir)
    points = defaultdict(set)
    for region in ("us48", "europe"):
        inside = load_geography(data_dir).holding(
            region, [row["point"] for row in rows]
        )
        for row in rows:
            is_finite = row["value"] is not None and math.isfinite(row["value"])
            for timeline in ["history", "latest"][: 1 + row["is_latest"]]:
                points[timeline, row["valid_time"], region] |= (
                    {row["point"]} & inside if is_finite else set()
                )
    return {key: len(cells) for key, cells in points.items()}


def compute_lattice_positions(coordinates: set[float]) -> np.ndarray:
    axis = np.array(sorted(coordinates))
    positions = np.linspace(
        axis[0], axis[-1], round(np.ptp(axis) / np.diff(axis).min()) + 1
    )
    assert (
        abs(axis[:, None] - positions).min(1).max() <= 3.1e-5
    ), "this data set has an irregular axis"
    return positions


def fit_raster_grid(rows: list[dict]) -> dict:
    """Return the rows with a unique time and point, the subset with valid values, and the fitted lattice and raster."""
    key_counts = Counter((row["valid_time"], row["point"]) for row in rows)
    unique_rows = [
        row for row in rows if key_counts[row["valid_time"], row["point"]] == 1
    ]
    latitudes, longitudes = (
        compute_lattice_positions(set(axis))
        for axis in zip(*(row["point"] for row in unique_rows))
    )
    (south, north), (west, east) = (
        (1.5 * a[0] - a[1] / 2, 1.5 * a[-1] - a[-2] / 2)
        for a in (latitudes, longitudes)
    )
    half_step = latitudes[0] - south
    min_abs_lat = abs(latitudes).min()
    bottom = project(0, south)[1]
    top = project(0, north)[1]
    height = math.ceil(
        (top - bottom)
        / (
            project(0, min_abs_lat + half_step)[1]
            - project(0, min_abs_lat - half_step)[1]
        )
    )
    centres = [
        unproject(0, bottom + (row + 0.5) * (top - bottom) / height)[1]
        for row in range(height)
    ]
    return {
        "kept": unique_rows,
        "readings": [
            row
            for row in unique_rows
            if row["value"] is not None and abs(row["value"]) < 3.4e38
        ],
        "latitudes": latitudes,
        "longitudes": longitudes,
        "source_rows": [abs(latitudes - centre).argmin() for centre in centres],
        "raster_rows": height,
        "lattice_cols": len(longitudes),
    } | dict(
        zip(("south", "north", "west", "east"), map(float, (south, north, west, east)))
    )


def test_region_coverage(answer, data_dir):
    expected = [
        (*key, count, count == 0) for key, count in count_grid_cells(data_dir).items()
    ]
    assert_rows_equal(answer, expected)


def test_first_complete_step(answer, data_dir):
    counts = count_grid_cells(data_dir)
    times = sorted({time for timeline, time, _ in counts if timeline == "latest"})
    complete = [
        bool(counts["latest", time, "us48"] and counts["latest", time, "europe"])
        for time in times
    ]
    step = complete.index(max(complete))
    assert_rows_equal(answer, [(step, times[step], complete[step], len(times))])


def test_forecast_map_frames(answer, data_dir):
    key_counts = Counter(
        (row["valid_time"], row["point"]) for row in expected_map_rows(data_dir)
    )
    rows = [
        row
        for row in expected_map_rows(data_dir)
        if key_counts[row["valid_time"], row["point"]] == 1
    ]
    points = {row["point"] for row in rows}
    inside = load_geography(data_dir).holding("us48", points) | load_geography(
        data_dir
    ).holding("europe", points)
    latitudes, longitudes = (
        compute_lattice_positions(set(axis)) for axis in zip(*points)
    )

    half_step = (latitudes[1] - latitudes[0]) / 2
    min_abs_lat = abs(latitudes).min()
    south = project(0, latitudes[0] - half_step)[1]
    north = project(0, latitudes[-1] + half_step)[1]
    height = math.ceil(
        (north - south)
        / (
            project(0, min_abs_lat + half_step)[1]
            - project(0, min_abs_lat - half_step)[1]
        )
    )
    pixel_rows = defaultdict(list)
    for pixel_row in range(height):
        centre = unproject(0, south + (pixel_row + 0.5) * (north - south) / height)[1]
        pixel_rows[abs(latitudes - centre).argmin()].append(pixel_row)

    times = sorted({row["valid_time"] for row in rows})
    latest_flags = {(row["valid_time"], row["is_latest"]) for row in rows}
    mixed_times = [
        time for time in times if {(time, True), (time, False)} <= latest_flags
    ]
    expected = []
    for row in rows:
        time, (latitude, longitude) = row["valid_time"], row["point"]
        if row["value"] is not None and abs(row["value"]) < 3.4e38:
            frames = [times.index(time)]
            if time in mixed_times and row["is_latest"]:
                frames.append(len(times) + mixed_times.index(time))
            pixel_fields = (
                int(abs(longitudes - longitude).argmin()),
                float(np.float32(row["value"])),
                row["point"] in inside,
            )
            for frame, pixel_row in product(
                frames, pixel_rows[abs(latitudes - latitude).argmin()]
            ):
                expected.append((frame, time, pixel_row, *pixel_fields))
    assert expected
    assert_rows_equal(answer, expected)


def test_forecast_map_mask(answer, data_dir):
    mask = answer.sort_by([("pixel_row", "ascending"), ("pixel_col", "ascending")])
    rng = np.random.default_rng(1)
    grid = fit_raster_grid(expected_map_rows(data_dir))
    view = brute.ReferenceMap.__new__(brute.ReferenceMap)
    view.data_dir, view.footprints, view.request = (
        data_dir,
        ["us48", "europe"],
        {"width": 1200, "height": 590},
    )
    view.corners = np.array(
        [project(grid["west"], grid["south"]), project(grid["east"], grid["north"])]
    )
    view.grid = grid
    rows, cols = view.viewport[4:]
    assert_rows_equal(
        mask.group_by(mask.schema.names[5:]).aggregate([]),
        [view.viewport],
        tolerance=1e-6,
    )
    row, col = np.divmod(np.arange(rows * cols), cols)
    raster_indices = (row + 0.5) * grid["raster_rows"] // rows, (col + 0.5) * grid[
        "lattice_cols"
    ] // cols
    assert all(
        (mask.column(index).to_numpy() == expected).all()
        for index, expected in enumerate((row, col, *raster_indices))
    )

    coverage = mask["coverage"].to_numpy()
    sampled_pixels = np.concatenate(
        [rng.choice(rows * cols, 1500), rng.choice(np.flatnonzero(coverage % 255), 300)]
    )
    subpixel_offsets = np.array(list(product(np.arange(0.5, 4) / 4, repeat=2)))
    normalized_coords = (
        (np.stack([col, row], axis=1)[sampled_pixels, None] + subpixel_offsets)
        / [cols, rows]
    ).reshape(-1, 2)
    samples = view.corners[0] + normalized_coords * np.ptp(view.corners, axis=0)
    inside = load_geography(data_dir).holds("us48", samples) | load_geography(
        data_dir
    ).holds("europe", samples)
    assert (
        coverage[sampled_pixels]
        == np.floor(255 * inside.reshape(-1, 16).mean(axis=1) + 0.5)
    ).all()


def test_forecast_map_colors(answer, spark, data_dir):
    def pivot_to_grid(pixels: pd.DataFrame, column: str) -> np.ndarray:
        return pixels.pivot(
            index="pixel_row", columns="pixel_col", values=column
        ).to_numpy()

    grid = fit_raster_grid(expected_map_rows(data_dir))
    mask = maps.forecast_map_mask(spark, data_dir).toArrow().to_pandas()
    cells = [
        row | {"value": float(np.float32(row["value"] - 273.15))}
        for row in grid["readings"]
    ]
    region_points = [
        load_geography(data_dir).holding(region, {row["point"] for row in cells})
        for region in ("us48", "europe")
    ]
    latest_times = sorted(
        {row["valid_time"] for row in grid["kept"] if row["is_latest"]}
    )
    fields = {
        t: {
            c["point"]: c["value"]
            for c in cells
            if c["is_latest"] and c["valid_time"] == t
        }
        for t in latest_times
    }
    initial_time = next(
        (
            time
            for time in latest_times
            if all(points & fields[time].keys() for points in region_points)
        ),
        latest_times[0],
    )
    max_abs_value = max(
        abs(cell["value"])
        for cell in cells
        if any(cell["point"] in points for points in region_points)
    )
    all_values = [cell["value"] for cell in cells]
    scales = {
        "symmetric": (-max_abs_value, max_abs_value),
        "fixed": (-10, 20),
        "unclipped": (min(all_values), max(all_values)),
    }
    palette = np.array([0xFFAC6621, 0xFFCFA967, 0x80F7F7F7, 0xFF628AEF, 0xFF2B18B2])

    pixels_by_style = dict(list(answer.to_pandas().groupby("style")))
    for style, (low, high) in scales.items():
        time, pixels = (
            latest_times[0] if style == "unclipped" else initial_time
        ), pixels_by_style[style]
        value = np.full((len(grid["latitudes"]), grid["lattice_cols"]), np.nan)
        coverage = 255
        for (latitude, longitude), reading in fields[time].items():
            value[
                abs(grid["latitudes"] - latitude).argmin(),
                abs(grid["longitudes"] - longitude).argmin(),
            ] = reading
        value = value[grid["source_rows"]]
        if style != "unclipped":
            value = value[
                pivot_to_grid(mask, "raster_row"), pivot_to_grid(mask, "raster_col")
            ]
            coverage = pivot_to_grid(mask, "coverage")
        class_index = np.clip(
            np.nan_to_num(5 * (value - low) / (high - low)), 0, 4
        ).astype(int)
        alpha, rgb = np.divmod(palette[class_index], 2**24)
        rgba = (rgb + (alpha * coverage + 127) // 255 * 2**24) * (
            ~np.isnan(value) & (coverage > 0)
        )
        assert set(zip(pixels["low"], pixels["high"])) == {(low, high)}
        assert list(pixels["valid_time"].dt.tz_convert(None).unique()) == [time]
        np.testing.assert_array_equal(pivot_to_grid(pixels, "value"), value)
        np.testing.assert_array_equal(pivot_to_grid(pixels, "rgba"), rgba)


def test_fitted_forecast_maps(answer, data_dir):
    def ranking_key(row: dict) -> tuple:
        date = row["datadate"]
        member = row["perturbationnumber"]
        return (
            date is not None,
            date or 0,
            row.get("datatime") or 0,
            member is not None,
            -(member or 0),
        )

    def parse_valid_time(row: dict) -> datetime | None:
        with suppress(TypeError, ValueError):
            (year, month_day), hour_minute = divmod(
                row["validitydate"], 10_000
            ), divmod(row.get("validitytime") or 0, 100)
            return (
                datetime(year, *divmod(month_day, 100), *hour_minute)
                if year >= 1000
                else None
            )

    expected = []
    for dataset in ("hourly", "seasonal"):
        rows_by_region_time, latest_cycle, selected = (
            defaultdict(list),
            defaultdict(tuple),
            [],
        )
        for row in table(data_dir, f"{dataset}_forecasts"):
            region = "forecast" if row["region"] is None else row["region"]
            rows_by_region_time[
                region, row["validitydate"], row.get("validitytime") or 0
            ].append(row)
            latest_cycle[region] = max(latest_cycle[region], ranking_key(row)[:3])
        for (region, *_), rows in rows_by_region_time.items():
            best_key = max(map(ranking_key, rows))
            derived_fields = {
                "valid_time": parse_valid_time(rows[0]),
                "is_latest": best_key[:3] == latest_cycle[region],
            }
            selected += [
                row | derived_fields for row in rows if ranking_key(row) == best_key
            ]

        grid = fit_raster_grid(to_map_rows(selected))
        land_points = load_geography(data_dir).holding(
            "land", {row["point"] for row in grid["readings"]}
        )
        land_values = [
            float(np.float32(row["value"]))
            for row in grid["readings"]
            if row["point"] in land_points
        ]
        checks = {
            "mixed_units": lambda: len(
                {(row["units"] or "").strip() for row in selected} - {""}
            )
            > 1,
            "antimeridian": lambda: max(-grid["west"], grid["east"]) > 180,
            "polar": lambda: max(-grid["south"], grid["north"]) > MAX_MERCATOR_LATITUDE,
        }
        status = next(
            (error_code for error_code, predicate in checks.items() if predicate()),
            "ok",
        )
        frame_count = len(
            {(row["valid_time"], row["is_latest"]) for row in grid["kept"]}
        )
        geometry = (
            grid[key]
            for key in ("raster_rows", "lattice_cols", "south", "north", "west", "east")
        )
        derived_fields = (
            (frame_count, *geometry, min(land_values), max(land_values))
            if status == "ok"
            else [None] * 9
        )
        expected.append(
            (
                dataset,
                status,
                len(selected) - len(grid["kept"]),
                len(grid["kept"]),
                *derived_fields,
            )
        )
    assert_rows_equal(answer, expected)


def test_value_range(answer, data_dir):
    def get_min_max(values: list[float]) -> tuple:
        return min(values, default=None), max(values, default=None)

    expected = [
        (
            ref.grid_id,
            *get_min_max([row["value"] for row in ref.readings]),
            len(ref.inside),
            *get_min_max(ref.inside),
        )
        for ref in brute.maps(data_dir)
        if ref.footprints
    ]
    assert_rows_equal(answer, expected)


def test_scale_bounds(answer, data_dir):
    expected = [
        (ref.grid_id, *ref.scale, ref.symmetric)
        for ref in brute.maps(data_dir)
        if ref.footprints
    ]
    assert_rows_equal(answer, expected)


def test_classify_values(answer, data_dir):
    expected = [
        (
            ref.grid_id,
            row["valid_time"],
            row["lat"],
            row["lon"],
            *ref.color(row["value"]),
        )
        for ref in brute.maps(data_dir)
        if ref.footprints and ref.palette and None not in ref.scale
        for row in ref.rows
    ]
    assert_rows_equal(answer, expected)


def test_map_viewport(answer, data_dir):
    expected = [
        (ref.grid_id, *ref.viewport) for ref in brute.maps(data_dir) if ref.has_view
    ]
    assert_rows_equal(answer, expected, tolerance=1e-6)


def test_grid_map_export(answer, data_dir):
    def summarize(ref: brute.ReferenceMap) -> tuple:
        return (
            ref.grid["frames"],
            ref.grid["raster_rows"],
            ref.grid["lattice_cols"],
            *ref.scale,
        )

    reference_maps = brute.maps(data_dir)
    expected = [
        (
            ref.grid_id,
            ref.status,
            *(summarize(ref) if ref.status == "ok" else [None] * 5),
        )
        for ref in reference_maps
    ]
    assert_rows_equal(answer, expected)


def test_coverage_fraction(answer, data_dir):
    coverage = collect_rows(answer)
    bounds = brute.coverages(data_dir)
    pixels = [
        (grid_id, *pixel)
        for grid_id, (lower, _) in bounds.items()
        for pixel in np.ndindex(lower.shape)
    ]
    assert sorted(row[:3] for row in coverage) == sorted(pixels)
    for grid_id, row, col, actual in coverage:
        assert bounds[grid_id][0][row, col] <= actual <= bounds[grid_id][1][row, col], (
            grid_id,
            row,
            col,
        )


def test_raster_upsample(answer, spark, data_dir):
    masks = {
        row[:3]: row.coverage
        for row in maps.coverage_fraction(spark, data_dir).collect()
    }
    expected = []
    for ref in (ref for ref in brute.maps(data_dir) if ref.status == "ok"):
        raster = {
            (p["frame"], p["pixel_row"], p["pixel_col"]): p["value"]
            for p in ref.facts("mercator_resample")
        }
        rows, cols = ref.viewport[4:]
        for frame, row, col in np.ndindex(ref.grid["frames"], rows, cols):
            raster_row = int((row + 0.5) * ref.grid["raster_rows"] / rows)
            raster_col = int((col + 0.5) * ref.grid["lattice_cols"] / cols)
            value = raster[frame, raster_row, raster_col]
            mask = masks[ref.grid_id, row, col]
            alpha, rgb = divmod(ref.color(value)[1], 2**24)
            rgba = rgb + (alpha * mask + 127) // 255 * 2**24 if mask else 0
            expected.append(
                (ref.grid_id, frame, row, col, raster_row, raster_col, value, rgba)
            )
    assert_rows_equal(answer, expected)


def test_point_lookup(answer, data_dir):
    probes = table(data_dir, "point_probes")
    inside = {
        name: load_geography(data_dir).holds(name, [(p["x"], p["y"]) for p in probes])
        for name in brute.FOOTPRINTS
    }
    valid_maps = {
        ref.grid_id: ref for ref in brute.maps(data_dir) if ref.sound and ref.footprints
    }
    dense_grid = stated(data_dir, "dense_grid")
    cells = {
        (c["grid_id"], c["valid_time"], c["lattice_row"], c["lattice_col"]): c["value"]
        for c in dense_grid
    }

    def lookup_reading(
        index: int, probe: dict, latitude: float, longitude: float
    ) -> tuple:
        ref = valid_maps.get(probe["grid_id"])
        if not (
            ref
            and probe["valid_at"]
            and any(inside[name][index] for name in ref.footprints)
        ):
            return None, None
        grid = ref.grid
        unit = ref.facts("resolve_units")[0]["unit"]
        row = math.floor(
            (latitude - grid["south"])
            / (grid["north"] - grid["south"])
            * grid["lattice_rows"]
        )
        col = math.floor(
            (longitude - grid["west"])
            / (grid["east"] - grid["west"])
            * grid["lattice_cols"]
        )
        value = cells.get(
            (ref.grid_id, probe["valid_at"].replace(tzinfo=None), row, col)
        )
        source_unit = brute.parse_temperature_unit(unit)
        target_unit = brute.parse_temperature_unit(probe["wanted_unit"])
        if value is None:
            return None, None
        if source_unit and target_unit:
            return (
                brute.convert(value, source_unit, target_unit, ref.anomaly),
                target_unit,
            )
        return value, unit or ""

    expected = []
    for index, probe in enumerate(probes):
        longitude, latitude = (
            probe["x"] and unproject(probe["x"], 0)[0],
            probe["y"] and unproject(0, probe["y"])[1],
        )
        expected.append(
            (
                probe["probe_id"],
                latitude,
                longitude,
                *lookup_reading(index, probe, latitude, longitude),
            )
        )

    actual = collect_rows(answer)
    assert_rows_equal([row[:-1] for row in actual], expected)
    for row in actual:
        if row.reading is None:
            assert row.label == "No data"
        else:
            digits, _, unit = row.label.partition(" ")
            assert (unit, digits[-2]) == (row.unit, ".") and abs(
                float(digits) - row.reading
            ) <= 0.05 + 1e-9
