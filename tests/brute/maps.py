"""Reference maps, computed one request at a time. Grid metadata comes from the SQL statements."""

import math
import re
from collections import defaultdict
from functools import cache, cached_property

import numpy as np

from tests.brute.shapes import (
    points_in_polygons,
    edges,
    is_valid,
    meetings,
    project,
    load_geography,
)
from tests.support import stated, table

FOOTPRINTS = ("us48", "europe", "euro", "land")
UNITS = {
    "f": "°F",
    "fahrenheit": "°F",
    "c": "°C",
    "celsius": "°C",
    "k": "K",
    "kelvin": "K",
}


def parse_reading(reading: str | None) -> float | None:
    text = (reading or "").strip(" \t\r\n")
    is_decimal = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.I | re.A)
    return (
        float(np.float32(float(text)))
        if is_decimal and abs(float(text)) <= 3.4028234664e38
        else None
    )


def parse_temperature_unit(label: str | None) -> str | None:
    return UNITS.get((label or "").strip().lstrip("°º").strip().lower())


def convert(value: float, from_unit: str, to_unit: str, difference: bool) -> float:
    offsets = (
        dict.fromkeys(UNITS.values(), 0)
        if difference
        else {"°F": 32, "°C": 0, "K": 273.15}
    )
    return (value - offsets[from_unit]) / (1.8 if from_unit == "°F" else 1) * (
        1.8 if to_unit == "°F" else 1
    ) + offsets[to_unit]


@cache
def by_grid(data_dir: str, name: str) -> dict[int, list[dict]]:
    grouped = defaultdict(list)
    for row in (
        table(data_dir, name) if name == "grid_cells" else stated(data_dir, name)
    ):
        grouped[row["grid_id"]].append(row)
    return grouped


@cache
def points_in(data_dir: str, name: str) -> set:
    return load_geography(data_dir).holding(
        name, [(row["lat"], row["lon"]) for row in table(data_dir, "grid_cells")]
    )


@cache
def extreme_points(data_dir: str, name: str) -> np.ndarray:
    """Return a footprint's vertices, clip window intersections and covered window corners, in metres."""
    polygons, _, (south, north, west, east) = load_geography(data_dir).parts(name)
    corners = np.array(
        [
            project(*corner)
            for corner in ((west, south), (east, south), (east, north), (west, north))
        ]
    )
    segments = edges(
        [[project(*vertex) for vertex in ring] for rings in polygons for ring in rings]
    )
    points = [
        *segments[
            ((segments[:, :2] >= corners[0]) & (segments[:, :2] <= corners[2])).all(1),
            :2,
        ]
    ]
    for window_edge in edges([[*corners, corners[0]]]):
        points += [
            window_edge[:2] + t * (window_edge[2:] - window_edge[:2])
            for t in meetings(window_edge, segments)
        ]
    return np.array([*points, *corners[points_in_polygons(polygons, corners)]]).reshape(
        -1, 2
    )


class ReferenceMap:
    def __init__(self, data_dir: str, request: dict):
        self.data_dir = data_dir
        self.request = request
        self.grid_id = request["grid_id"]
        self.footprints = self.facts("resolve_regions")[0]["footprints"]
        self.rows = [
            row | {"value": parse_reading(row["reading"])}
            for row in self.facts("grid_cells")
        ]
        self.anomaly = (request["palette"] or "").lower() == "anomaly"
        self.symmetric = (
            self.anomaly and request["vmin"] is None and request["vmax"] is None
        )
        self.sound = [row["status"] for row in self.facts("grid_validation")] == ["ok"]
        self.has_view = (
            self.sound
            and self.footprints
            and min(request["width"], request["height"]) > 0
        )

    def facts(self, name: str) -> list[dict]:
        return by_grid(self.data_dir, name)[self.grid_id]

    @cached_property
    def readings(self) -> list[dict]:
        return [
            row
            for row in self.rows
            if row["value"] is not None and is_valid(row["lat"], row["lon"])
        ]

    @cached_property
    def inside(self) -> list[float]:
        masks = [points_in(self.data_dir, name) for name in self.footprints]
        return [
            row["value"]
            for row in self.readings
            if any((row["lat"], row["lon"]) in mask for mask in masks)
        ]

    @cached_property
    def scale(self) -> tuple:
        vmin = self.request["vmin"]
        vmax = self.request["vmax"]
        low = min(self.inside, default=math.nan)
        high = max(self.inside, default=math.nan)
        if self.symmetric:
            low, high = -max(abs(low), abs(high)), max(abs(low), abs(high))
        low = low if vmin is None else vmin
        high = high if vmax is None else vmax
        if low == high:
            padding = max(0.01 * abs(low), 1e-6)
            low = low - padding * (vmin is None)
            high = high + padding * (vmax is None)
        return (low, high) if -math.inf < low < high < math.inf else (None, None)

    @cached_property
    def palette(self) -> list[int] | None:
        colors = self.request["colors"] or []
        if len(colors) > 1 and all(
            re.fullmatch("#([0-9a-f]{2}){3,4}", color or "", re.I) for color in colors
        ):
            return [
                int.from_bytes(bytes.fromhex(f"{color[1:]}ff")[:4], "little")
                for color in colors
            ]
        return None

    def color(self, value: float | None) -> tuple[int | None, int]:
        if value is None:
            return None, 0
        (low, high), num_classes = self.scale, len(self.palette)
        class_no = max(
            0,
            min(
                num_classes - 1, math.floor(num_classes * (value - low) / (high - low))
            ),
        )
        return class_no, self.palette[class_no]

    @cached_property
    def status(self) -> str:
        request = self.request
        has_gaps = any(
            row["dense_index"] != row["lattice_index"]
            for row in self.facts("axis_lattice")
        )
        checks = {
            "bad_region": lambda: not self.footprints,
            "bad_size": lambda: min(request["width"], request["height"]) < 1,
            "bad_colors": lambda: not self.palette,
            "empty": lambda: not self.rows,
            "bad_grid": lambda: not self.sound,
            "gaps": lambda: has_gaps
            and not request["allow_gaps"]
            and len(self.footprints) < 2,
            "outside": lambda: None in (request["vmin"], request["vmax"])
            and not self.inside,
            "bad_scale": lambda: None in self.scale,
        }
        return next((name for name, fails in checks.items() if fails()), "ok")

    @cached_property
    def grid(self) -> dict:
        return self.facts("grid_extent")[0] | self.facts("raster_shape")[0]

    @cached_property
    def corners(self) -> np.ndarray:
        return np.array(
            [
                [self.grid["x_west"], self.grid["y_south"]],
                [self.grid["x_east"], self.grid["y_north"]],
            ]
        )

    @cached_property
    def viewport(self) -> tuple:
        extent_points = [
            point
            for name in self.footprints
            if name != "land"
            for point in extreme_points(self.data_dir, name)
        ]
        extent_points = np.array(extent_points) if extent_points else self.corners
        pixels = np.array([self.request["width"], self.request["height"]])
        size = pixels * (1.12 * np.ptp(extent_points, axis=0) / pixels).max()
        centre = (extent_points.min(0) + extent_points.max(0)) / 2
        (x_min, y_min), (x_max, y_max) = (centre - size / 2).tolist(), (
            centre + size / 2
        ).tolist()
        cols, rows = (
            np.ceil(
                np.minimum(pixels * np.ptp(self.corners, axis=0) / size, [1600, 960])
            )
            .astype(int)
            .tolist()
        )
        return (
            x_min,
            x_max,
            y_min,
            y_max,
            max(rows, self.grid["raster_rows"]),
            max(cols, self.grid["lattice_cols"]),
        )

    def samples(self) -> np.ndarray:
        rows, cols = (
            np.arange(0.5, 4 * count) / (4 * count) for count in self.viewport[4:]
        )
        return self.corners[0] + np.dstack(np.meshgrid(cols, rows)).reshape(
            -1, 2
        ) * np.ptp(self.corners, axis=0)


@cache
def maps(data_dir: str) -> list[ReferenceMap]:
    return [
        ReferenceMap(data_dir, request) for request in table(data_dir, "map_requests")
    ]


@cache
def coverages(data_dir: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return each map's lower and upper coverage bounds per pixel, from a point-in-polygon test of every sample.

    The bounds differ only where a sample lies within a millimetre of the boundary, and so may count either way.
    """
    viewable_maps = [ref_map for ref_map in maps(data_dir) if ref_map.has_view]
    masks = defaultdict(bool)
    for name in FOOTPRINTS:
        samples = {
            ref_map.grid_id: ref_map.samples()
            for ref_map in viewable_maps
            if name in ref_map.footprints
        }
        points = np.concatenate([np.empty((0, 2)), *samples.values()])
        inside = np.stack(
            [
                load_geography(data_dir).holds(name, points + offset)
                for offset in (-0.0007, 0.0007)
            ],
            axis=1,
        )
        for grid_id, grid_mask in zip(
            samples,
            np.split(
                inside,
                np.cumsum([len(grid_samples) for grid_samples in samples.values()]),
            ),
        ):
            masks[grid_id] |= grid_mask

    def compute_coverage(ref_map: ReferenceMap, inside: np.ndarray) -> np.ndarray:
        return np.floor(
            255 * inside.reshape(ref_map.viewport[4], 4, -1, 4).sum((1, 3)) / 16 + 0.5
        ).astype(int)

    return {
        m.grid_id: (
            compute_coverage(m, masks[m.grid_id].all(1)),
            compute_coverage(m, masks[m.grid_id].any(1)),
        )
        for m in viewable_maps
    }
