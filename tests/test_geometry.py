"""Tests for geometry primitives on random and degenerate input, and for boundary layer I/O."""

import gzip
import json
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, desc, raise_error, sort_array

from isopleth.geometry.adjacency import land_masses, merged_lines
from isopleth.geometry.components import connected_components
from isopleth.geometry.footprints import Footprints
from isopleth.geometry.index import Mesh, PolygonIndex
from isopleth.geometry.overlay import Overlay, outline, trace_polygons
from isopleth.geometry.relations import clip_outside_buffer, filter_within
from isopleth.geometry.simplify import simplify_rings
from isopleth.jobs.boundaries import build_europe, build_us
from isopleth.operators.masking import locate_places
from isopleth.regions import BoundingBox
from isopleth.sources import geojson
from isopleth.sources.layers import list_layers, read_layers, write_layers
from isopleth.sources.tables import SCHEMAS, read_table
from tests.brute import shapes as brute
from tests.odd_tables import (
    make_box,
    make_feature_collection,
    feature,
    make_point,
    make_ring,
)
from tests.support import assert_rows_equal, collect_records, values

PATH_TYPE = "array<struct<x: double, y: double>>"


def vertices(path: list) -> list[tuple]:
    return [(float(x), float(y)) for x, y in path]


def create_polygon_df(spark, polygons: list[list], roles: list[str] | None = None):
    roles = roles or ["add"] * len(polygons)
    rows = [
        (roles[shape_id], shape_id, 0, list(map(vertices, rings)))
        for shape_id, rings in enumerate(polygons)
    ]
    return spark.createDataFrame(
        rows, f"role string, shape_id bigint, piece_no int, paths array<{PATH_TYPE}>"
    )


def generate_random_triangles(
    rng: random.Random, count: int, max_offset: int
) -> list[list]:
    """Generate triangles with integer coordinates so that many share vertices, touch or have overlapping edges."""
    triangles = []
    while len(triangles) < count:
        x, y = rng.randint(-6, 6), rng.randint(-6, 6)
        rings = [
            make_ring(
                *(
                    (
                        x + rng.randint(-max_offset, max_offset),
                        y + rng.randint(-max_offset, max_offset),
                    )
                    for _ in range(3)
                )
            )
        ]
        triangles += [rings] if brute.area(rings) else []
    return triangles


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    return geojson.features(
        geojson.parse_collections(read_table(spark, odd_dir, "feature_files"))
    )


@pytest.mark.parametrize("size", [0.7, 2.0, 50.0])
def test_polygon_index_matches_ray_casting_at_any_cell_size(spark, size):
    rng = random.Random(size)
    polygons = [
        [make_ring(*((rng.randint(-8, 8), rng.randint(-8, 8)) for _ in range(9)))]
        for _ in range(12)
    ]
    points = np.array(list(product(np.arange(-9, 9, 0.5), repeat=2)))
    expected = [
        (*point, shape_id, bool(is_interior))
        for shape_id, rings in enumerate(polygons)
        for point, is_covered, is_interior in zip(
            points.tolist(), *brute.position(rings, points)
        )
        if is_covered
    ]
    index = PolygonIndex(create_polygon_df(spark, polygons), ["shape_id"], Mesh(size))
    points_df = spark.createDataFrame(
        [*points.tolist(), [None, 0.0], [float("nan"), 0.0]], "x double, y double"
    )
    hits_df = index.locate(points_df, col("x"), col("y")).selectExpr(
        "x", "y", "inline(hits)"
    )
    assert_rows_equal(hits_df.selectExpr("x", "y", "shape_id", "place = 1"), expected)


@pytest.mark.parametrize("seed", range(3))
def test_overlay_applies_union_difference_and_clip(spark, seed):
    parts = generate_random_triangles(random.Random(seed), 40, 4)
    overlay = Overlay(
        create_polygon_df(spark, parts, ["add"] * 32 + ["cut"] * 8),
        clip=BoundingBox(-5, 6, -7, 4),
    )
    polygons = {}
    for row in (
        trace_polygons(outline(overlay.segments())).orderBy(desc("area")).collect()
    ):
        polygons.setdefault(row.polygon_id, []).append(vertices(row.path))

    points = np.random.default_rng(seed).uniform(-9, 9, (20_000, 2))
    expected = brute.points_in_polygons(
        parts[:32], points, brute.as_is
    ) & ~brute.points_in_polygons(parts[32:], points, brute.as_is)
    expected &= brute.position([make_box(-7, -5, 4, 6)], points)[0]
    assert (
        sum(brute.position(rings, points)[0].astype(int) for rings in polygons.values())
        == expected
    ).all()


def test_containment_in_a_union_of_overlapping_polygons(spark):
    rng = random.Random(5)
    union = generate_random_triangles(rng, 30, 6)
    candidates = generate_random_triangles(rng, 600, 2)
    edges = [brute.edges(rings).astype(float) for rings in union]
    expected = [
        n
        for n, rings in enumerate(candidates)
        if brute.lies_within([vertices(rings[0])], edges)
    ]
    contained_df = filter_within(
        create_polygon_df(spark, candidates),
        ["shape_id"],
        Overlay(create_polygon_df(spark, union)),
    )
    assert (
        sorted(values(contained_df.select("shape_id"))) == expected
        and 50 < len(expected) < 550
    )


def test_lines_are_clipped_at_buffer_distance(spark):
    overlay = Overlay(create_polygon_df(spark, [[make_box(0, 0, 4, 4)]]))
    lines = [
        [(-3, 2), (-2, 2), (6, 2), (6, 5)],
        [(-2, 4.3), (2, 4.3)],
        [(1, 1), (3, 3)],
        [(9, 9), (9, 9), (8, 8)],
    ]
    paths_df = spark.createDataFrame(
        list(enumerate(map(vertices, lines))), f"id int, path {PATH_TYPE}"
    )
    clipped_df = clip_outside_buffer(
        paths_df, ["id"], overlay, outline(overlay.segments()), 0.5
    )
    assert_rows_equal(
        clipped_df.selectExpr("id", "part_no", "path.x"),
        [
            (0, 0, [-3.0, -2.0, -0.5]),
            (0, 1, [4.5, 6.0, 6.0]),
            (1, 0, [-2.0, -0.4]),
            (3, 0, [9.0, 8.0]),
        ],
    )


def test_simplify_rings_preserves_small_islands_and_surrounding_bays(spark):
    coast = make_ring(
        (0, 0), (5, 0.2), (10, 0), (10, 10), (6, 10), (5, 9.2), (4, 10), (0, 10)
    )
    island = make_box(4.9, 9.6, 5.1, 9.8)
    rings_df = spark.createDataFrame(
        [(0, vertices(coast)), (1, vertices(island))],
        f"ring_id bigint, path {PATH_TYPE}",
    )
    actual = {
        row.ring_id: vertices(row.path)
        for row in simplify_rings(rings_df, 1.0, Mesh(4.0)).collect()
    }
    assert actual == {0: vertices(coast[:1] + coast[2:]), 1: vertices(island)}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(3000), 3000)
    links = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(5001, 6500))]
    links += [tuple(rng.sample(range(7000, 9000), 2)) for _ in range(800)]
    labels_df = connected_components(
        spark.createDataFrame(links, "a bigint, b bigint"), links_per_task=300
    )
    actual = values(
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert sorted(actual) == sorted(
        brute.components({node for link in links for node in link}, links)
    )


@pytest.mark.parametrize(
    ("merge", "shape"), [(land_masses, "Polygon"), (merged_lines, "LineString")]
)
def test_fully_distributed_merge_matches_default(features, merge, shape):
    parts_df = geojson.pieces(features, ["file_id", "feature_no"], shape)
    assert_rows_equal(
        merge(parts_df, links_per_task=0), collect_records(merge(parts_df))
    )


def test_builds_raise_on_missing_places_states_and_countries(
    shapes, features, tmp_path
):
    with pytest.raises(ValueError, match="Atlantis"):
        locate_places(features, Footprints(shapes, ["land"]), ["Town 1", "Atlantis"])
    with pytest.raises(ValueError, match="49"):
        build_us(shapes, features, tmp_path, strict=True)
    with pytest.raises(ValueError, match="empty"):
        build_europe(shapes.filter("layer != 'country'"), tmp_path)
    assert not any(tmp_path.iterdir())


def create_single_path_df(spark, *layers: str):
    rows = [(layer, 0, 0, [(0.1, 1e-300)]) for layer in layers]
    return spark.createDataFrame(
        rows, f"layer string, piece_no int, path_no int, path {PATH_TYPE}"
    )


def test_write_layers_overwrites_atomically(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_layers(spark, tmp_path)
    write_layers(tmp_path, create_single_path_df(spark, "coast", "cities"))
    failing_df = create_single_path_df(spark, "land").withColumn(
        "name", raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_layers(tmp_path, failing_df)
    assert list_layers(spark, tmp_path) == ["cities", "coast"]
    write_layers(tmp_path, create_single_path_df(spark, "land"))
    assert_rows_equal(
        read_layers(spark, tmp_path).select("layer", "xs", "ys"),
        [("land", [0.1], [1e-300])],
        tolerance=0,
    )
    with pytest.raises(FileNotFoundError, match="coast"):
        read_layers(spark, tmp_path, ["coast"])


@pytest.mark.parametrize(
    "lost", ["layer=coast", "layer=*", "layer=cities/*.gz", "_contents.json"]
)
def test_unfiltered_read_raises_on_missing_layer_or_file(spark, tmp_path, lost):
    write_layers(tmp_path, create_single_path_df(spark, "coast", "cities"))
    for path in list(tmp_path.rglob(lost)):
        path.rename(path.with_name(f".{path.name}"))
    with pytest.raises(FileNotFoundError, match="lack the files"):
        read_layers(spark, tmp_path)


# The malformed payloads are synthetic test data.
def test_malformed_geojson_yields_no_features_or_parts(spark):
    injected_payload = (
        make_feature_collection(feature(make_point(1, 2))) + ',{"_sentinel":true}] junk'
    )
    geometries = [
        json.dumps(make_point(1, 2)),
        {"type": "Point", "coordinates": "[1, 2]"},
        make_point(3, 4),
    ]
    rows = [
        (1, "forged", injected_payload),
        (2, "quoted", make_feature_collection(*map(feature, geometries))),
    ]
    features_df = geojson.features(
        geojson.parse_collections(spark.createDataFrame(rows, SCHEMAS["feature_files"]))
    )
    assert_rows_equal(
        features_df.select("file_id", "feature_no"), [(2, 0), (2, 1), (2, 2)]
    )
    assert values(geojson.pieces(features_df, ["feature_no"])) == [2]


def test_build_us_accepts_boundary_lines_table(
    spark, shapes, features, odd_dir, tmp_path
):
    build_us(
        shapes, features, tmp_path, lines=read_table(spark, odd_dir, "boundary_lines")
    )
    counts = dict(
        read_layers(spark, tmp_path, ["borders", "provinces"])
        .groupBy("layer")
        .count()
        .collect()
    )
    assert counts["provinces"] == 2 <= counts["borders"]


# The corrupt file contents are synthetic test data.
@pytest.mark.parametrize(
    "text",
    ["", '{"piece_no": 0, "xs": [1', '{"piece_no":0,"path_no":0,"xs":[1,2],"ys":[1]}'],
)
def test_read_layers_raises_on_corrupt_file(spark, tmp_path, text):
    write_layers(tmp_path, create_single_path_df(spark, "coast"))
    corrupt_partition = next(tmp_path.rglob("layer=coast")).with_name("layer=damaged")
    corrupt_partition.mkdir()
    (corrupt_partition / "part-0.json.gz").write_bytes(gzip.compress(text.encode()))
    with pytest.raises(Exception, match="(?i)empty|malformed"):
        read_layers(spark, tmp_path).collect()
