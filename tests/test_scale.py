"""Tests for query plan properties that affect scalability, such as join strategy, shuffles, pushdown and skew."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from isopleth import scratch
from isopleth.geometry.index import DEGREE_MESH
from isopleth.geometry.relations import join_boundary_segments
from isopleth.joins import salted_join
from isopleth.operators.lookup import with_temperature_units
from isopleth.operators.requests import with_colors
from isopleth.operators.selection import select_best_rows
from isopleth.plans.registry import all_queries
from isopleth.session import run_concurrently
from isopleth.sources.tables import read_table
from tests.odd_tables import TABLE_SCHEMAS, write_table
from tests.support import (
    assert_rows_equal,
    to_local_path,
    get_executed_plan,
    collect_records,
    values,
)

QUERIES = all_queries()
LOOKUP_JOIN_QUERIES = [
    "forecast_view",
    "footprint_clip",
    "mercator_resample",
    "point_lookup",
    "dissolve_polygons",
]


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset(scratch.BROADCAST_SETTING)


def test_queries_handle_empty_tables_and_use_only_equi_joins(spark, tmp_path, writes):
    def run_query(name: str) -> int:
        result_df = QUERIES[name](spark, str(tmp_path))
        writes.append((name, get_executed_plan(result_df)))
        return len(result_df.collect())

    for table in TABLE_SCHEMAS:
        write_table(tmp_path, table, [])
    names = [name for name in QUERIES if not name.endswith("_boundary_build")]
    row_counts = dict(
        zip(
            names,
            run_concurrently(spark, *(partial(run_query, name) for name in names)),
        )
    )
    assert {name: count for name, count in row_counts.items() if count} == {
        "list_drop_tables": 3,
        "fitted_forecast_maps": 2,
    }
    assert not [
        plan
        for _, plan in writes
        if re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    ]


@pytest.mark.parametrize(
    "name",
    ["newest_per_valid_time", "lowest_member", "footprint_clip", "classify_values"],
)
def test_small_lookup_is_broadcast_without_shuffling_grid_rows(
    spark, sample_dir, no_automatic_broadcast, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange", plan)
    assert "source_uri" not in plan


@pytest.mark.parametrize("name", [*LOOKUP_JOIN_QUERIES, "hourly_incremental_load"])
def test_results_match_with_broadcast_disabled(
    spark, odd_dir, no_automatic_broadcast, writes, name
):
    expected = collect_records(QUERIES[name](spark, odd_dir))
    spark.conf.set(scratch.BROADCAST_SETTING, -1)
    writes.clear()
    result_df = QUERIES[name](spark, odd_dir)
    assert not [
        plan
        for _, plan in [*writes, (name, get_executed_plan(result_df))]
        if "Broadcast" in plan
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    "name", ["window_filter", "multi_window_crop", "footprint_clip"]
)
def test_spatial_window_filters_are_pushed_down(spark, sample_dir, name):
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(lat",
        get_executed_plan(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize("work", ["colors", "units", "selection"])
def test_skewed_key_is_spread_across_partitions(
    spark, no_automatic_broadcast, request, work
):
    spark.conf.set(scratch.BROADCAST_SETTING, -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    request.addfinalizer(lambda: spark.conf.set("spark.sql.adaptive.enabled", True))
    # The hot key's rows are exact duplicates, which compress too well for size-based skew detection.
    skewed_df = spark.range(0, 30_000, 1, 40).selectExpr(
        "if(id % 3 = 0, 0, id) AS grid_id", "1f AS value", "'K' AS units"
    )
    grids_df = spark.range(30_000).selectExpr(
        "id AS grid_id", "0d AS low", "2d AS high", "array(1L, 2L) AS packed_colors"
    )
    joined_df = {
        "colors": lambda: with_colors(skewed_df, scratch.materialize(grids_df, "test")),
        "units": lambda: with_temperature_units(
            skewed_df,
            grids_df.selectExpr("grid_id", "'t' AS metric", "'' AS palette"),
            "value",
        ),
        "selection": lambda: select_best_rows(
            skewed_df.selectExpr("*", "int(grid_id) AS validitydate")
        ),
    }[work]()
    hot_key_counts = values(
        joined_df.groupBy(spark_partition_id().alias("task"))
        .agg(expr("count_if(grid_id = 0)"))
        .drop("task")
    )
    assert sum(hot_key_counts) == 10_000 and max(hot_key_counts) < 5_000


def test_boundary_join_spreads_skewed_cell_across_partitions(
    spark, no_automatic_broadcast, request
):
    spark.conf.set(scratch.BROADCAST_SETTING, -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    request.addfinalizer(lambda: spark.conf.set("spark.sql.adaptive.enabled", True))
    vertices_sql = ", ".join(
        f"struct(cell + 0.{x}d AS x, 0.{y}d AS y)"
        for x, y in ((2, 2), (8, 2), (5, 8), (2, 2))
    )
    skewed_df = spark.range(600).selectExpr(
        "string(id) AS name", "if(id % 3 = 0, 0, id % 200 + 1) AS cell"
    )
    segments_df = spark.range(201).selectExpr(
        "int(id) AS cell_x", "0 AS cell_y", "id AS x1"
    )
    polygons_df = skewed_df.selectExpr("name", f"array(array({vertices_sql})) AS paths")
    joined_df = join_boundary_segments(
        polygons_df, ["name"], scratch.materialize(segments_df, "test")
    )
    hot_key_counts = values(
        joined_df.groupBy(spark_partition_id().alias("task"))
        .agg(expr("count_if(cell_x = 0)"))
        .drop("task")
    )
    assert sum(hot_key_counts) == 200 and max(hot_key_counts) < 100


@pytest.mark.parametrize("how", ["inner", "left"])
def test_neighbour_join_spreads_skewed_cell_across_partitions(
    spark, no_automatic_broadcast, request, how
):
    spark.conf.set(scratch.BROADCAST_SETTING, -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    request.addfinalizer(lambda: spark.conf.set("spark.sql.adaptive.enabled", True))
    endpoint_exprs = ["cell + 0.2d AS x1", "y AS y1", "cell + 0.8d AS x2", "y AS y2"]
    edges_df = spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 200 + 1) AS cell", "0.5d AS y"
    )
    candidates_df = spark.range(200).selectExpr(
        "id div 2 AS cell", "if(id % 2 = 0, 0.55d, 0.8d) AS y"
    )
    joined_df = DEGREE_MESH.neighbours(
        edges_df.selectExpr("id", *endpoint_exprs),
        candidates_df.selectExpr(*endpoint_exprs),
        0.1,
        how,
    )
    rows = joined_df.selectExpr(
        "id", "other.y1 AS y", "spark_partition_id() AS task"
    ).collect()
    matched_ids = [n for n in range(600) if n % 3 == 0 or n % 200 < 99]
    assert sorted((row.id, row.y) for row in rows if row.y) == [
        (n, 0.55) for n in matched_ids
    ]
    assert {row.id for row in rows} == set(range(600) if how == "left" else matched_ids)
    assert (
        max(Counter(row.task for row in rows if row.id % 3 == 0 and row.y).values())
        < 100
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id", "map(1, id) AS m"
    )
    lookup_df = spark.range(400).selectExpr("id div 2 AS key", "id AS other")
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, ["key"], how),
        collect_records(skewed_df.join(lookup_df, "key", how)),
    )


def test_broadcast_check_uses_decoded_size_of_compressed_table(spark, tmp_path):
    palettes_df = spark.range(20_000).selectExpr(
        "id", "array_repeat(7L, 256) AS colors"
    )
    palettes_df.write.parquet(str(tmp_path / "palettes"))
    for stored_df in (
        scratch.materialize(palettes_df, "test"),
        spark.read.parquet(str(tmp_path / "palettes")),
    ):
        assert scratch.get_file_bytes(
            stored_df
        ) < 2**20 and not scratch.is_broadcastable(stored_df)
    nested_df = spark.range(2).selectExpr(
        "array(struct('abc' AS `a b`, map('k', X'0102') AS m), NULL) AS items"
    )
    assert scratch.estimate_decoded_bytes(
        scratch.materialize(nested_df, "test")
    ) == 2 * (32 + 8 + (8 + 11 + 17 + 18) + 32)


@pytest.mark.parametrize(
    "name",
    [
        "grid_validation",
        "coverage_fraction",
        "mercator_resample",
        "point_lookup",
        "raster_upsample",
    ],
)
def test_raw_grid_cells_are_scanned_once(spark, odd_dir, writes, name):
    result_df = QUERIES[name](spark, odd_dir)
    plans = "".join([*(plan for _, plan in writes), get_executed_plan(result_df)])
    assert (
        len(
            re.findall(
                r"ReadSchema: .*?\b(?:valid_time:string|lat:|lon:|reading:)", plans
            )
        )
        == 1
    )


@pytest.mark.parametrize("name", ["grid_validation", "raster_shape"])
def test_grid_profile_materializes_only_marginal_aggregates(
    spark, sample_dir, writes, name
):
    QUERIES[name](spark, sample_dir)
    [(path, _)] = writes
    assert (
        spark.read.parquet(path).count()
        < read_table(spark, sample_dir, "grid_cells").count() / 4
    )


def test_intermediate_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    with scratch.materialized(spark.range(3), "test") as stored_df:
        paths = [to_local_path(path) for path in stored_df.inputFiles()]
        assert paths and all(
            path.exists() and path.is_relative_to(checkpoint_dir) for path in paths
        )
    assert not any(path.exists() for path in paths)
