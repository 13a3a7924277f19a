"""Brute-force reference geometry that tests every point against every edge."""

import json
import math
import re
from collections.abc import Iterator
from functools import cache

import numpy as np

from tests.brute.lake import REGION_BOUNDS
from tests.support import table

EARTH_RADIUS = 6378137
MAX_MERCATOR_LATITUDE = 85.0511287798066


def project(x: float, y: float) -> tuple[float, float]:
    return EARTH_RADIUS * math.radians(x), EARTH_RADIUS * math.asinh(
        math.tan(
            math.radians(max(-MAX_MERCATOR_LATITUDE, min(MAX_MERCATOR_LATITUDE, y)))
        )
    )


def unproject(x: float, y: float) -> tuple[float, float]:
    return math.degrees(x / EARTH_RADIUS), math.degrees(
        math.atan(np.sinh(np.clip(y / EARTH_RADIUS, -700, 700)))
    )


def signed(longitude: float) -> float:
    return longitude - 360 if longitude >= 180 else longitude


def is_valid(latitude: float | None, longitude: float | None) -> bool:
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= MAX_MERCATOR_LATITUDE
        and -180 <= longitude < 360
    )


def iter_geometry_parts(geometry) -> Iterator[tuple[str, list]]:
    geom_type = geometry.get("type") if isinstance(geometry, dict) else None
    if geom_type == "GeometryCollection":
        for member in geometry["geometries"]:
            yield from iter_geometry_parts(member)
    elif geom_type in ("MultiPoint", "MultiLineString", "MultiPolygon"):
        for part in geometry["coordinates"]:
            yield from iter_geometry_parts({"type": geom_type[5:], "coordinates": part})
    elif geom_type in ("Point", "LineString", "Polygon") and (
        coordinates := geometry["coordinates"]
    ):
        paths = {
            "Point": [[coordinates]],
            "LineString": [coordinates],
            "Polygon": coordinates,
        }[geom_type]
        yield geom_type, [
            [(float(vertex[0]), float(vertex[1])) for vertex in path] for path in paths
        ]


@cache
def features(data_dir: str) -> list[dict]:
    rows = []
    for file in table(data_dir, "feature_files"):
        try:
            raw_features = json.loads(file["body"])["features"]
        except (TypeError, ValueError, KeyError):
            continue
        for feature_no, feature in enumerate(
            raw_features if isinstance(raw_features, list) else ()
        ):
            properties = {
                name.lower(): (feature.get("properties") or {}).get(name)
                for name in ("name", "kind", "ADM0_A3")
            }
            rows.append(
                {
                    "file_id": file["file_id"],
                    "feature_no": feature_no,
                    **properties,
                    "geometry": feature.get("geometry"),
                }
            )
    return rows


def pieces(data_dir: str, *geom_types: str, kind: str | None = None) -> list[dict]:
    return [
        feature
        | {
            "key": (feature["file_id"], feature["feature_no"], part_no),
            "shape": geom_type,
            "paths": paths,
        }
        for feature in features(data_dir)
        for part_no, (geom_type, paths) in enumerate(
            iter_geometry_parts(feature["geometry"])
        )
        if geom_type in geom_types and kind in (None, feature["kind"])
    ]


def area(rings: list) -> float:
    ring_areas = [
        abs(math.fsum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))) / 2
        for ring in rings
    ]
    return ring_areas[0] - sum(ring_areas[1:])


def edges(paths: list) -> np.ndarray:
    return np.array(
        [(*a, *b) for path in paths for a, b in zip(path, path[1:])]
    ).reshape(-1, 4)


def position(rings: list, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: points covered by the polygon (boundary included), and points strictly inside it."""
    segments = edges(rings)
    on_boundary, odd_crossings = np.zeros((2, len(points)), bool)
    (candidates,) = np.nonzero(
        ((points >= segments[:, :2].min(0)) & (points <= segments[:, :2].max(0))).all(1)
    )
    x, y = points[candidates].T
    for x1, y1, x2, y2 in segments if len(candidates) else ():
        cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        on_boundary[candidates] |= (
            (cross == 0)
            & (min(x1, x2) <= x)
            & (x <= max(x1, x2))
            & (min(y1, y2) <= y)
            & (y <= max(y1, y2))
        )
        odd_crossings[candidates] ^= ((y1 > y) != (y2 > y)) & ((cross > 0) == (y2 > y1))
    return on_boundary | odd_crossings, odd_crossings & ~on_boundary


def meetings(edge: np.ndarray, others: np.ndarray, margin: float = 1e-9) -> np.ndarray:
    """Return the fractions along ``edge`` where ``others`` intersect it, extending each edge by ``margin`` of its length."""
    (dx, dy), (ox, oy), (ex, ey) = (
        edge[2:] - edge[:2],
        (others[:, :2] - edge[:2]).T,
        (others[:, 2:] - others[:, :2]).T,
    )
    with np.errstate(all="ignore"):
        t_edge, t_other = np.array([ox * ey - oy * ex, ox * dy - oy * dx]) / (
            dx * ey - dy * ex
        )
    return t_edge[
        (abs(t_edge - 0.5) <= 0.5 + margin) & (abs(t_other - 0.5) <= 0.5 + margin)
    ]


def nearest_edge_distances(points: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Return the distance from each point to the nearest segment."""
    start = segments[:, :2]
    direction = segments[:, 2:] - segments[:, :2]
    squared_lengths = np.maximum((direction**2).sum(1), 1e-300)

    def get_min_distance(point: np.ndarray) -> float:
        t = np.clip(((point - start) * direction).sum(1) / squared_lengths, 0, 1)
        return np.hypot(*(start + t[:, None] * direction - point).T).min()

    return np.array([get_min_distance(point) for point in points])


def lies_within(rings: list, union: list[np.ndarray]) -> bool:
    """Check whether the polygon lies within ``union``.

    Splits the polygon into horizontal slabs with no edge intersections and compares spans along each slab's midline.
    """

    def get_scanline_spans(segments: np.ndarray, y: float) -> np.ndarray:
        x1, y1, x2, y2 = segments[(segments[:, 1] > y) != (segments[:, 3] > y)].T
        return np.sort(x1 + (y - y1) * (x2 - x1) / (y2 - y1)).reshape(-1, 2)

    def overlaps_bbox(segments: np.ndarray) -> np.ndarray:
        endpoints = segments.reshape(-1, 2, 2)
        return ((endpoints.max(1) >= bbox_min) & (endpoints.min(1) <= bbox_max)).all(1)

    polygon_edges = edges(rings)
    bbox_min = polygon_edges[:, :2].min(0)
    bbox_max = polygon_edges[:, :2].max(0)
    union = [
        segments
        for segments in union
        if (segments[:, :2].max(0) >= bbox_min).all()
        and (segments[:, :2].min(0) <= bbox_max).all()
    ]
    nearby_edges = np.concatenate(
        [polygon_edges, *(segments[overlaps_bbox(segments)] for segments in union)]
    )
    slab_bounds = np.unique(
        [
            *nearby_edges[:, 1::2].flat,
            *(
                e[1] + t * (e[3] - e[1])
                for e in nearby_edges
                for t in meetings(e, nearby_edges)
            ),
        ]
    )
    for y in ((slab_bounds[1:] + slab_bounds[:-1]) / 2)[np.diff(slab_bounds) > 1e-9]:
        union_spans = sorted(
            tuple(span)
            for segments in union
            for span in get_scanline_spans(segments, y)
        )
        for covered_to, span_end in get_scanline_spans(polygon_edges, y):
            for west, east in union_spans:
                covered_to = (
                    max(covered_to, east) if west <= covered_to + 1e-9 else covered_to
                )
            if covered_to < span_end - 1e-9:
                return False
    return True


class ReferenceGeography:
    """Reference model of a dataset's boundary shapes and footprints."""

    def __init__(self, data_dir: str):
        self.groups = {"us48": {}, "europe": {}, "land": {}, "lake": {}}
        for shape in table(data_dir, "boundary_shapes"):
            parts = iter_geometry_parts(json.loads(shape["geometry"] or "null"))
            if (group := self._group(shape)) in self.groups:
                self.groups[group][shape["shape_id"]] = [
                    rings for geom_type, rings in parts if geom_type == "Polygon"
                ]
        self.state_edges = [edges(rings) for rings in self.polygons("us48")]
        self.inland_lakes = [
            rings
            for rings in self.polygons("lake")
            if lies_within(rings, self.state_edges)
        ]

    def polygons(self, group: str) -> list:
        return sum(self.groups[group].values(), [])

    def parts(self, name: str) -> tuple[list, list, tuple]:
        """Return a footprint's polygons, lakes and clip window."""
        if name in ("europe", "euro"):
            return self.polygons("europe"), [], REGION_BOUNDS[name]
        lakes = self.inland_lakes if name == "us48" else self.polygons("lake")
        return (
            self.polygons(name),
            lakes,
            (-MAX_MERCATOR_LATITUDE, MAX_MERCATOR_LATITUDE, -180, 180),
        )

    def holds(self, name: str, points, projection=project) -> np.ndarray:
        """Return a mask of the points a footprint covers. ``projection`` is applied to shapes; points must already use it."""
        points = np.array(points, float).reshape(-1, 2)
        polygons, lakes, (south, north, west, east) = self.parts(name)
        inside = points_in_polygons(polygons, points, projection) & ~points_in_polygons(
            lakes, points, projection, strictly=True
        )
        return inside & (
            (points >= projection(west, south)) & (points <= projection(east, north))
        ).all(1)

    def holding(self, name: str, coordinates) -> set[tuple[float, float]]:
        """Return the stored (latitude, longitude) pairs that a footprint covers, tested in projected metres."""
        valid_points = list({point for point in coordinates if is_valid(*point)})
        inside = self.holds(
            name,
            [
                project(signed(longitude), latitude)
                for latitude, longitude in valid_points
            ],
        )
        return {point for point, is_inside in zip(valid_points, inside) if is_inside}

    def outline(self, name: str) -> np.ndarray:
        """Return the exact outline of a footprint, as edges in degrees."""
        polygons, lakes, (south, north, west, east) = self.parts(name)
        window = [
            (west, south),
            (east, south),
            (east, north),
            (west, north),
            (west, south),
        ]
        segments = edges(
            [window, *(ring for rings in polygons + lakes for ring in rings)]
        )
        segments = segments[(segments[:, :2] != segments[:, 2:]).any(1)]
        split_edges = []
        for segment in segments:
            fractions = np.unique(
                np.round([0, 1, *np.clip(meetings(segment, segments), 0, 1)], 12)
            )
            split_edges.append(
                [
                    tuple(segment[:2] + t * (segment[2:] - segment[:2]))
                    for t in fractions
                ]
            )
        split_edges = edges(split_edges)
        midpoint = (split_edges[:, :2] + split_edges[:, 2:]) / 2
        direction = split_edges[:, 2:] - split_edges[:, :2]
        normal = direction[:, ::-1] * [-1e-7, 1e-7] / np.hypot(*direction.T)[:, None]
        return split_edges[
            self.holds(name, midpoint + normal, as_is)
            != self.holds(name, midpoint - normal, as_is)
        ]

    @staticmethod
    def _group(shape: dict) -> str:
        if shape["layer"] == "state" and re.fullmatch("[0-9]+", shape["statefp"] or ""):
            return (
                "us48"
                if int(shape["statefp"]) <= 56 and shape["stusps"] not in ("AK", "HI")
                else "other"
            )
        is_european = shape["continent"] == "Europe" or shape["adm0_a3"] in (
            "TUR",
            "CYP",
            "CYN",
            "ESB",
            "WSB",
        )
        return (
            "europe" if shape["layer"] == "country" and is_european else shape["layer"]
        )


load_geography = cache(ReferenceGeography)


def as_is(x: float, y: float) -> tuple[float, float]:
    return x, y


def points_in_polygons(
    polygons: list, points: np.ndarray, projection=project, strictly: bool = False
) -> np.ndarray:
    inside = np.zeros(len(points), bool)
    for rings in polygons:
        inside |= position(
            [[projection(*vertex) for vertex in ring] for ring in rings], points
        )[strictly]
    return inside


def components(nodes, links) -> list[list]:
    """Return the connected components of the graph, each as a sorted list of nodes."""
    component_by_node = {node: [node] for node in nodes}
    for a, b in links:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] + component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        sorted(members)
        for node, members in component_by_node.items()
        if node == members[0]
    ]


def douglas_peucker(path: np.ndarray, tolerance: float) -> list[int]:
    if len(path) < 3:
        return list(range(len(path)))
    distances = nearest_edge_distances(path[1:-1], np.array([[*path[0], *path[-1]]]))
    if distances.max() <= tolerance:
        return [0, len(path) - 1]
    split_index = 1 + int(distances.argmax())
    right = douglas_peucker(path[split_index:], tolerance)
    return douglas_peucker(path[: split_index + 1], tolerance)[:-1] + [
        split_index + index for index in right
    ]
