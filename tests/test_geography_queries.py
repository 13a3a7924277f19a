"""Tests comparing GeoJSON and spatial queries with a brute-force reference that checks every point and edge."""

import json
import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np

from isopleth.plans import geography
from isopleth.plans.forecasts import FIELD_COLUMNS
from tests.brute import shapes as brute
from tests.brute.shapes import as_is, project, load_geography
from tests.support import (
    assert_rows_equal,
    collect_records,
    collect_rows,
    stated,
    table,
)


def project_vertex(vertex: tuple[float, float]) -> tuple[float, float]:
    return tuple(round(metres, 1) + 0.0 for metres in project(*vertex))


def get_unique_edges(paths: list) -> set[tuple]:
    return {
        (*min(a, b), *max(a, b))
        for path in paths
        for a, b in zip(path, path[1:])
        if a != b
    }


def find_covering_areas(data_dir: str, coordinates: set) -> dict[tuple, list[int]]:
    """Map each (latitude, signed longitude) pair to the IDs of the states and countries that cover it."""
    coordinates, covering_areas = list(coordinates), defaultdict(list)
    points = np.array(
        [project(longitude, latitude) for latitude, longitude in coordinates]
    )
    for shape_id, polygons in (
        load_geography(data_dir).groups["us48"]
        | load_geography(data_dir).groups["europe"]
    ).items():
        for index in np.flatnonzero(brute.points_in_polygons(polygons, points)):
            covering_areas[coordinates[index]].append(shape_id)
    return covering_areas


def assemble_geometry_parts(
    vertices: list[dict], path_column: str = "path_no"
) -> list[list]:
    """Group vertex rows by geometry part and path, asserting that all indices are zero-based and contiguous."""
    parts = []
    for row in sorted(
        vertices, key=lambda row: (row["piece_no"], row[path_column], row["vertex_no"])
    ):
        if row["vertex_no"] == 0:
            parts += [[]] if row[path_column] == 0 else []
            parts[-1].append([])
        assert (row["piece_no"], row[path_column]) == (
            len(parts) - 1,
            len(parts[-1]) - 1,
        )
        assert row["vertex_no"] == len(parts[-1][-1])
        parts[-1][-1].append((row["x"], row["y"]))
    return parts


def sample_edge_points(edges: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            edges[:, :2] + fraction * (edges[:, 2:] - edges[:, :2])
            for fraction in (0, 0.5)
        ]
    )


def assert_simplified_outline(
    polygons: list[list], exact_edges_deg: np.ndarray
) -> None:
    rings = [ring for polygon in polygons for ring in polygon]
    edges = brute.edges(rings)
    exact_edges = np.array(
        [(*project(*edge[:2]), *project(*edge[2:])) for edge in exact_edges_deg]
    )
    assert all(
        ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3 for ring in rings
    )
    assert (
        brute.nearest_edge_distances(sample_edge_points(edges), exact_edges).max()
        <= 450.1
    )
    assert (
        brute.nearest_edge_distances(sample_edge_points(exact_edges), edges).max()
        <= 450.1
    )
    assert not any(len(brute.meetings(edge, edges, margin=-1e-9)) for edge in edges)

    # A point just inside an edge must be in that edge's polygon only; a point just outside must be in no polygon.
    polygon_ids = np.array(
        [
            polygon_id
            for polygon_id, polygon in enumerate(polygons)
            for _ in brute.edges(polygon)
        ]
    )
    midpoints = (edges[:, :2] + edges[:, 2:]) / 2
    directions = edges[:, 2:] - edges[:, :2]
    left_offsets = (
        directions[:, ::-1] * [-0.01, 0.01] / np.hypot(*directions.T)[:, None]
    )
    for polygon_id, polygon in enumerate(polygons):
        assert (
            brute.position(polygon, midpoints + left_offsets)[0]
            == (polygon_ids == polygon_id)
        ).all()
        assert not brute.position(polygon, midpoints - left_offsets)[0].any()


def test_geojson_scan(answer, data_dir):
    def to_canonical_json(geometry) -> str:
        return json.dumps(
            json.loads(json.dumps(geometry), parse_int=float), sort_keys=True
        )

    expected = []
    for *attributes, geometry in (
        feature.values() for feature in brute.features(data_dir)
    ):
        vertex_count = sum(
            len(path)
            for _, paths in brute.iter_geometry_parts(geometry)
            for path in paths
        )
        expected.append(
            (
                *attributes,
                geometry and geometry["type"],
                vertex_count,
                geometry and to_canonical_json(geometry),
            )
        )
    actual = collect_rows(answer)
    assert_rows_equal(
        [
            (*row[:-1], row.geometry and to_canonical_json(json.loads(row.geometry)))
            for row in actual
        ],
        expected,
    )


def test_boundary_io(answer, data_dir):
    layers = {"Polygon": "polygons", "LineString": "lines", "Point": "places"}
    expected = [
        (
            *part["key"],
            path_no,
            layers[part["shape"]],
            part["name"],
            *map(list, zip(*path)),
        )
        for part in brute.pieces(data_dir, *layers)
        for path_no, path in enumerate(part["paths"])
    ]
    assert sorted(map(tuple, collect_rows(answer))) == sorted(expected)


def test_explode_geometry(answer, data_dir):
    expected = [
        (*part["key"], ring_no, edge_no, *a, *b)
        for part in brute.pieces(data_dir, "Polygon")
        for ring_no, ring in enumerate(part["paths"])
        for edge_no, (a, b) in enumerate(zip(ring, ring[1:]))
    ]
    assert_rows_equal(answer, expected)


def test_project_rings(answer, data_dir):
    expected = [
        (*part["key"], path_no, vertex_no, *project_vertex(vertex))
        for part in brute.pieces(data_dir, "Polygon", "LineString")
        for path_no, path in enumerate(part["paths"])
        for vertex_no, vertex in enumerate(path)
    ]
    assert_rows_equal(answer, expected)


def test_simplify_lines(answer, data_dir):
    expected = [
        (*part["key"], index, *project_vertex(part["paths"][0][index]))
        for part in brute.pieces(data_dir, "LineString")
        for index in brute.douglas_peucker(
            np.array([project(*vertex) for vertex in part["paths"][0]]), 450
        )
    ]
    assert_rows_equal(answer, expected)


def test_polygon_area_filter(answer, data_dir):
    polygon_stats = [
        (*p["key"], brute.area(p["paths"]), len(p["paths"]) - 1)
        for p in brute.pieces(data_dir, "Polygon")
    ]
    assert_rows_equal(answer, [row for row in polygon_stats if row[3] >= 0.0125])


def test_parts_outside_box(answer, data_dir):
    box = [[(-126, 23), (-65, 23), (-65, 50), (-126, 50), (-126, 23)]]

    def intersects_box(rings: list) -> bool:
        has_vertex_in_box = brute.position(box, brute.edges(rings)[:, :2])[0].any()
        covers_corner = brute.position(rings, np.array(box[0]))[0].any()
        return (
            has_vertex_in_box
            or covers_corner
            or any(
                len(brute.meetings(edge, brute.edges(rings), 0))
                for edge in brute.edges(box)
            )
        )

    expected_parts = [
        p
        for p in brute.pieces(data_dir, "Polygon")
        if p["adm0_a3"] != "USA" or not intersects_box(p["paths"])
    ]
    assert_rows_equal(
        answer, [(*part["key"], part["adm0_a3"]) for part in expected_parts]
    )


def test_shared_borders(answer, data_dir):
    districts = [
        part["paths"] for part in brute.pieces(data_dir, "Polygon", kind="district")
    ]
    layers = {"state": load_geography(data_dir).polygons("us48"), "district": districts}
    counts = Counter(
        (layer, *edge)
        for layer, polygons in layers.items()
        for rings in polygons
        for edge in get_unique_edges(rings)
    )
    expected = [
        (*edge, count, "outline" if count == 1 else "interior")
        for edge, count in counts.items()
    ]
    assert_rows_equal(answer, expected)


def test_dissolve_polygons(answer, data_dir):
    rings = {
        part["key"]: part["paths"]
        for part in brute.pieces(data_dir, "Polygon", kind="district")
    }
    first_key_by_edge, expected = {}, []
    links = [
        (key, first_key_by_edge.setdefault(edge, key))
        for key in rings
        for edge in get_unique_edges(rings[key])
    ]
    for component in brute.components(rings, links):
        area = sum(
            {repr(rings[key]): brute.area(rings[key]) for key in component}.values()
        )
        expected += [
            (*key, *component[0], len(component), area, area >= 0.0125)
            for key in component
        ]
    assert_rows_equal(answer, expected)


def test_merge_lines(answer, data_dir):
    lines = {
        part["key"]: part["paths"][0] for part in brute.pieces(data_dir, "LineString")
    }
    keys_by_endpoint, expected = defaultdict(list), []
    for key, path in lines.items():
        keys_by_endpoint[path[0]].append(key)
        keys_by_endpoint[path[-1]].append(key)
    for chain in brute.components(
        lines, [keys for keys in keys_by_endpoint.values() if len(keys) == 2]
    ):
        length = math.fsum(
            math.dist(a, b) for key in chain for a, b in zip(lines[key], lines[key][1:])
        )
        is_loop = all(
            len(keys_by_endpoint[lines[key][end]]) == 2
            for key in chain
            for end in (0, -1)
        )
        expected.append((*chain[0], len(chain), length, is_loop))
    assert_rows_equal(answer, expected)


def test_contained_polygons(answer, data_dir):
    water_parts = brute.pieces(data_dir, "Polygon", kind="water")
    inland_parts = [
        part
        for part in water_parts
        if brute.lies_within(part["paths"], load_geography(data_dir).state_edges)
    ]
    assert_rows_equal(answer, [(*part["key"], part["name"]) for part in inland_parts])


def test_places_in_region(answer, data_dir):
    places = [
        p
        for p in brute.pieces(data_dir, "Point")
        if p["geometry"]["type"] == "Point" and p["name"] is not None
    ]
    places.sort(key=lambda place: place["key"])
    region_mask = load_geography(data_dir).holds(
        "us48", [place["paths"][0][0] for place in places], as_is
    )
    last_by_name = {
        p["name"]: (p["name"], *p["key"][:2], *project_vertex(p["paths"][0][0]))
        for p, in_region in zip(places, region_mask)
        if in_region
    }
    assert_rows_equal(answer, last_by_name.values())


def get_region_forecast_rows(data_dir: str, region: str) -> list[dict]:
    rows = table(data_dir, "hourly_forecasts")
    covered_points = load_geography(data_dir).holding(
        region, [(row["latitude"], row["longitude"]) for row in rows]
    )
    return [
        {c: row[c] for c in FIELD_COLUMNS}
        for row in rows
        if (row["latitude"], row["longitude"]) in covered_points
    ]


def test_point_in_footprint(answer, data_dir):
    assert_rows_equal(answer, get_region_forecast_rows(data_dir, "us48"))


def test_footprint_clip(answer, data_dir):
    assert_rows_equal(answer, get_region_forecast_rows(data_dir, "euro"))


def test_footprint_difference(answer, data_dir):
    rows = table(data_dir, "grid_cells")
    covered_points = load_geography(data_dir).holding(
        "land", [(row["lat"], row["lon"]) for row in rows]
    )
    assert_rows_equal(
        answer, [r for r in rows if (r["lat"], r["lon"]) in covered_points]
    )


def test_footprint_union(answer, data_dir):
    valid_rows = [
        row
        for row in table(data_dir, "grid_cells")
        if brute.is_valid(row["lat"], row["lon"])
    ]
    cells = {
        (row["grid_id"], row["lat"], brute.signed(row["lon"])) for row in valid_rows
    }
    covering_areas = find_covering_areas(data_dir, {cell[1:] for cell in cells})
    expected = [
        (*cell, len(covering_areas[cell[1:]]), min(covering_areas[cell[1:]]))
        for cell in cells
        if covering_areas[cell[1:]]
    ]
    assert_rows_equal(answer, expected)


def test_area_temperatures(answer, data_dir):
    rows_by_cell = defaultdict(list)
    stats_by_area = defaultdict(list)
    for row in stated(data_dir, "forecast_view"):
        has_valid_reading = (
            row["valid_time"]
            and row["value"] is not None
            and math.isfinite(row["value"])
        )
        if has_valid_reading and brute.is_valid(row["latitude"], row["longitude"]):
            rows_by_cell[
                row["valid_time"], row["latitude"], brute.signed(row["longitude"])
            ].append(row)
    covering_areas = find_covering_areas(data_dir, {cell[1:] for cell in rows_by_cell})
    for cell, rows in rows_by_cell.items():
        for shape_id in covering_areas[cell[1:]]:
            stats_by_area[shape_id, cell[0]].append(
                (fmean(r["value"] for r in rows), all(r["is_latest"] for r in rows))
            )

    names = {
        shape["shape_id"]: shape["name"] for shape in table(data_dir, "boundary_shapes")
    }
    expected = []
    for (shape_id, valid_time), cell_stats in stats_by_area.items():
        means, latest_flags = zip(*cell_stats)
        summary = (len(means), fmean(means), min(means), max(means), all(latest_flags))
        expected.append((shape_id, valid_time, names[shape_id], *summary))
    assert_rows_equal(answer, expected)


def test_europe_boundary_build(answer, data_dir):
    polygons = assemble_geometry_parts(collect_records(answer), "ring_no")
    assert_simplified_outline(polygons, load_geography(data_dir).outline("europe"))


def test_map_city_positions(answer, spark, data_dir):
    places = {
        row.name: (row.x, row.y)
        for row in geography.places_in_region(spark, data_dir).collect()
    }
    cities = table(data_dir, "map_cities")
    assert_rows_equal(
        answer,
        [(*city.values(), *places.get(city["name"], (None, None))) for city in cities],
    )


def test_remote_boundary_lines(answer, data_dir):
    states = load_geography(data_dir).polygons("us48")
    state_edges = np.concatenate(load_geography(data_dir).state_edges)
    clipped_paths = defaultdict(list)
    for row in collect_records(answer):
        clipped_paths[row["layer"], row["line_id"], row["piece_no"]].append(
            list(zip(row["xs"], row["ys"]))
        )

    for row in table(data_dir, "boundary_lines"):
        try:
            parts = list(brute.iter_geometry_parts(json.loads(row["geometry"])))
        except (TypeError, ValueError):
            continue
        for piece_no, (geometry_type, paths) in enumerate(parts):
            if (
                geometry_type == "LineString"
                and row["layer"] in ("province", "border")
                and len(set(paths[0])) > 1
            ):
                edges, clipped_edges = brute.edges(paths), brute.edges(
                    clipped_paths.pop((row["layer"], row["line_id"], piece_no), [])
                )
                points = np.concatenate(
                    [
                        edges[:, :2] + t * (edges[:, 2:] - edges[:, :2])
                        for t in (0.02, 0.4, 0.97)
                    ]
                )
                distances = np.where(
                    brute.points_in_polygons(states, points, as_is),
                    0,
                    brute.nearest_edge_distances(points, state_edges),
                )
                is_retained = (
                    brute.nearest_edge_distances(points, clipped_edges) < 1e-9
                    if len(clipped_edges)
                    else np.zeros(len(points), bool)
                )
                assert (
                    is_retained[distances > 0.091].all()
                    and not is_retained[distances < 0.089].any()
                )
    assert answer.num_rows and not clipped_paths


def test_us_boundary_build(answer, spark, data_dir):
    rows_by_layer = defaultdict(list)
    for row in collect_records(answer):
        rows_by_layer[row["layer"]].append(row)
    layers = defaultdict(
        list,
        {
            layer: assemble_geometry_parts(vertices)
            for layer, vertices in rows_by_layer.items()
        },
    )
    assert {"region", "states", "land", "coast", "cities"} <= layers.keys()
    assert_simplified_outline(
        layers["region"], load_geography(data_dir).outline("us48")
    )

    def unproject_layer(layer: str) -> np.ndarray:
        return np.array(
            [brute.unproject(row["x"], row["y"]) for row in rows_by_layer[layer]]
        ).reshape(-1, 2)

    states = load_geography(data_dir).polygons("us48")
    state_edges = np.concatenate(load_geography(data_dir).state_edges)

    def compute_distances_to_states(points: np.ndarray) -> np.ndarray:
        return np.where(
            brute.points_in_polygons(states, points, as_is),
            0,
            brute.nearest_edge_distances(points, state_edges),
        )

    assert (
        brute.nearest_edge_distances(unproject_layer("states"), state_edges).max()
        < 1e-5
    )
    assert all(
        (compute_distances_to_states(unproject_layer(layer)) > 0.09 - 1e-5).all()
        for layer in ("coast", "borders")
    )

    lines = [
        part["paths"][0] for part in brute.pieces(data_dir, "LineString", kind="border")
    ]
    vertices = np.array(
        [vertex for path in lines if len(set(path)) > 1 for vertex in path]
    ).reshape(-1, 2)
    vertices_outside_buffer = {
        project_vertex(vertex)
        for vertex in vertices[compute_distances_to_states(vertices) > 0.0901]
    }
    assert vertices_outside_buffer <= {
        (row["x"], row["y"]) for row in rows_by_layer["borders"]
    }

    places_df = geography.places_in_region(spark, data_dir).select("name", "x", "y")
    assert_rows_equal(
        places_df,
        [(row["name"], row["x"], row["y"]) for row in rows_by_layer["cities"]],
    )
