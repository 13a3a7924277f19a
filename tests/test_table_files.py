"""Tests for file pruning and copy-on-write edits, which read and rewrite only the affected data files."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, input_file_name

from isopleth.scratch import materialize
from isopleth.session import CONCURRENT_WRITERS_SETTING
from isopleth.sources import table_files
from isopleth.sources import warehouse as module
from isopleth.sources.table_files import (
    DataFile,
    compute_key_ranges,
    find_overlapping_files,
)
from isopleth.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    to_local_path,
    get_executed_plan,
    collect_records,
    values,
)

DAYS, BUCKETS, POINTS = 3, 8, 5


def path(day: int, bucket: int) -> str:
    return f"s3://b{bucket}/param=2t/region=us48/date={20260301 + day}/f.grib2"


def create_forecast_df(spark) -> DataFrame:
    day_bucket_pairs = [
        (day, bucket)
        for _ in range(POINTS)
        for bucket in range(BUCKETS)
        for day in range(DAYS)
    ]
    rows = [
        (n, 20260301 + day, path(day, bucket))
        for n, (day, bucket) in enumerate(day_bucket_pairs)
    ]
    return spark.createDataFrame(rows, "n int, datadate int, db_path string")


def keys(spark, *db_paths: str | None) -> DataFrame:
    return spark.createDataFrame([(db_path,) for db_path in db_paths], "db_path string")


@pytest.fixture
def tables(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path / "the tables", rows_per_file=2 * POINTS)
    warehouse.replace("t", create_forecast_df(spark))
    return warehouse


def test_key_range_pruning_keeps_overlapping_files_and_files_without_stats():
    file_bounds = {
        "ac": (b"a", b"c"),
        "df": (b"d", b"f"),
        "keyless": (b"\xff", b""),
        "unknown": (None, None),
    }
    data_files = [
        DataFile(name, "loose", low=low, high=high)
        for name, (low, high) in file_bounds.items()
    ]

    def find_paths(*key_ranges: bytes) -> list[str]:
        return [
            file.path
            for file in find_overlapping_files(
                data_files, [tuple(key_range.split(b"-")) for key_range in key_ranges]
            )
        ]

    assert (find_paths(), find_paths(b"cc-cc", b"g-z")) == ([], ["unknown"])
    assert (find_paths(b"0-0", b"c-c"), find_paths(b"cc-d")) == (
        ["ac", "unknown"],
        ["df", "unknown"],
    )
    assert find_paths(b"0-z") == ["ac", "df", "unknown"]


def test_rows_are_clustered_by_key_regardless_of_input_order(tables):
    key_files_df = tables.read("t").select("db_path", input_file_name()).distinct()
    assert key_files_df.count() == DAYS * BUCKETS == 2 * len(tables.live_files("t"))


def test_single_row_edit_rewrites_one_file_without_shuffle(spark, tables, writes):
    for edit in (
        lambda: tables.update_where("t", {"n": -1}, "n = 7"),
        lambda: tables.delete_where("t", "n = 50"),
    ):
        files_before = tables.live_files("t")
        assert edit() == 1
        assert (
            len(files_before - tables.live_files("t"))
            == len(tables.live_files("t") - files_before)
            == 1
        )
    assert not [plan for _, plan in writes if "Exchange" in plan]
    assert sorted(values(tables.read("t"))) == [
        -1,
        *(n for n in range(120) if n not in (7, 50)),
    ]


def test_edit_without_matching_rows_is_noop(spark, tables):
    version = tables.version("t")
    assert (
        tables.delete_where("t", "n < 0")
        == tables.update_where("t", {"n": 0}, "db_path IS NULL")
        == 0
    )
    tables.merge("t", removed=keys(spark, path(1, 2) + "x", None))
    assert tables.version("t") == version


def test_updating_key_or_partition_column_relocates_rows(spark, tables):
    files_before = tables.live_files("t")
    tables.update_where("t", {"db_path": path(2, 7)}, "n = 0")
    tables.update_where("t", {"datadate": None}, "n = 24")
    assert (
        len(files_before - tables.live_files("t")) == 1
        and len(tables.live_files("t") - files_before) == 3
    )
    assert values(tables.read("t").filter("datadate IS NULL")) == [24]
    tables.merge("t", removed=keys(spark, path(2, 7), path(0, 0)))
    assert_rows_equal(
        tables.read("t"),
        collect_records(
            create_forecast_df(spark).filter(
                ~col("db_path").isin(path(2, 7), path(0, 0))
            )
        ),
    )


def test_nondeterministic_update_does_not_lose_or_duplicate_rows(tables):
    tables.update_where("t", {"db_path": None}, "rand() < 0.5")
    assert sorted(values(tables.read("t"))) == list(range(120))


def test_merge_with_large_key_set_deletes_matching_rows(spark, tables, monkeypatch):
    removed_keys = [path(1, 1), path(1, 3), path(1, 6)]
    files_before = tables.live_files("t")
    monkeypatch.setattr(module, "FEW_KEYS", 2)
    tables.merge("t", removed=keys(spark, *removed_keys))
    assert_rows_equal(
        tables.read("t"),
        collect_records(
            create_forecast_df(spark).filter(~col("db_path").isin(removed_keys))
        ),
    )
    assert len(files_before - tables.live_files("t")) == 3


@pytest.mark.parametrize("few_keys", [2, 100])
def test_sparse_key_lookup_reads_only_matching_files(
    spark, tables, monkeypatch, few_keys
):
    lookup_keys = [path(0, 0), path(1, 4), path(2, 6), path(2, 7)]
    monkeypatch.setattr(module, "FEW_KEYS", few_keys)
    matched_df = tables.rows_with(
        "t",
        materialize(
            keys(spark, *lookup_keys, lookup_keys[0], path(9, 0), None), "keys"
        ),
    )
    assert_rows_equal(
        matched_df,
        collect_records(
            create_forecast_df(spark).filter(col("db_path").isin(lookup_keys))
        ),
    )
    assert sum("/datadate=" in uri for uri in matched_df.inputFiles()) == 3
    assert tables.rows_with("t", materialize(keys(spark), "keys")).isEmpty()


@pytest.mark.parametrize(("most", "length"), [(1000, 256), (5, 256), (1000, 1)])
def test_key_ranges_cover_all_matching_files_and_are_exact_unless_bounds_are_dropped(
    spark, monkeypatch, most, length
):
    monkeypatch.setattr(table_files, "_MOST_LIMITS", most)
    monkeypatch.setattr(table_files, "_LIMIT_BYTES", length)
    data_files = [
        DataFile(str(n), "loose", low=b"%03d" % n, high=b"%03d" % (n + n % 20))
        for n in range(0, 900, 7)
    ]
    lookup_keys = sorted(b"%03d" % (n * n % 997) for n in range(60))
    key_ranges = compute_key_ranges(
        data_files,
        spark.createDataFrame([(key,) for key in (*lookup_keys, None)], "key binary"),
    )
    candidate_files, required_files = (
        set(find_overlapping_files(data_files, ranges))
        for ranges in (key_ranges, [(key, key) for key in lookup_keys])
    )
    assert (
        len(key_ranges) <= most + 1
        and candidate_files >= required_files
        and (candidate_files == required_files) == ((most, length) == (1000, 256))
    )


def test_attached_files_are_pruned_by_key_range_after_first_scan(
    spark, tables, tmp_path
):
    create_forecast_df(spark).coalesce(1).write.partitionBy("datadate").parquet(
        str(tmp_path / "source")
    )
    tables.attach("copy", tmp_path / "source")
    tables.merge("copy", removed=keys(spark, path(0, 0)))
    (last_day_file,) = tmp_path.glob("source/datadate=20260303/*.parquet")
    content = last_day_file.read_bytes()
    # Corrupt the file so that any attempt to scan it fails.
    last_day_file.write_bytes(bytes(len(content)))
    tables.merge("copy", removed=keys(spark, path(1, 0)))
    last_day_file.write_bytes(content)
    assert tables.read("copy").count() == 120 - 2 * POINTS


def test_skewed_key_is_written_by_multiple_tasks(spark, warehouse):
    skewed_df = spark.range(0, 4000, 1, 8).selectExpr(
        "id", "20260301 AS datadate", "string(NULL) AS db_path"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        warehouse.replace("t", skewed_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(warehouse.live_files("t")) >= 4


def test_compaction_merges_small_files_and_obsolete_files_are_reclaimable(
    spark, tables
):
    large_file_warehouse = Warehouse(spark, tables.location)
    assert [
        warehouse.compact("t")
        for warehouse in (tables, large_file_warehouse, large_file_warehouse)
    ] == [0, DAYS * BUCKETS // 2, 0]
    assert len(tables.live_files("t")) == DAYS
    for uri in tables.reclaimable_files("t"):
        to_local_path(uri).unlink()
    assert_rows_equal(tables.read("t"), collect_records(create_forecast_df(spark)))
    live_files = tables.live_files("t")
    tables.drop_tables(["t"])
    assert live_files < tables.reclaimable_files("t")


def test_merge_skips_sort_for_presorted_and_rewritten_rows(spark, tables, writes):
    spark.conf.unset(CONCURRENT_WRITERS_SETTING)
    added_df = create_forecast_df(spark).filter(col("db_path") == path(1, 1))
    tables.merge(
        "t", removed=keys(spark, path(1, 1)), added=added_df, in_key_order=True
    )
    assert writes and not [plan for _, plan in writes if "Sort" in plan]
    assert int(spark.conf.get(CONCURRENT_WRITERS_SETTING)) > DAYS
    assert_rows_equal(tables.read("t"), collect_records(create_forecast_df(spark)))


def test_key_range_stats_use_hash_aggregate_on_distinct_keys(
    spark, warehouse, tmp_path, monkeypatch
):
    forecast_df = create_forecast_df(spark)
    forecast_df.coalesce(1).write.parquet(str(tmp_path / "source"))
    warehouse.attach("t", tmp_path / "source")
    plans = []
    original_collect = type(forecast_df).collect
    monkeypatch.setattr(
        type(forecast_df),
        "collect",
        lambda df: plans.append(get_executed_plan(df)) or original_collect(df),
    )
    warehouse.merge("t", removed=keys(spark, path(9, 0)), added=forecast_df.limit(1))
    (stats_plan,) = (plan for plan in plans if "min(" in plan)
    assert re.search(r"HashAggregate\(keys=\[_file#\d+, db_path#\d+\]", stats_plan)


def test_merge_scans_only_the_rewritten_file(spark, tables, monkeypatch):
    def spy_on(method_name: str) -> set[str]:
        opened_files = set()
        original_method = getattr(table_files.TableFiles, method_name)

        def record_call(store, data_files, *args):
            opened_files.update(map(store.uri, data_files))
            return original_method(store, data_files, *args)

        monkeypatch.setattr(table_files.TableFiles, method_name, record_call)
        return opened_files

    files_before = tables.live_files("t")
    scanned_files = spy_on("scan")
    searched_files = spy_on("values_in")
    added_df = create_forecast_df(spark).withColumn(
        "db_path", expr("db_path || '.new'")
    )
    tables.merge("t", removed=keys(spark, path(0, 0), path(1, 2) + "x"), added=added_df)
    assert (
        len(scanned_files) == 1
        and scanned_files == files_before - tables.live_files("t")
        and len(files_before & searched_files) == 2
    )
    assert_rows_equal(
        tables.read("t"),
        collect_records(
            create_forecast_df(spark)
            .filter(col("db_path") != path(0, 0))
            .union(added_df)
        ),
    )


def test_merge_handles_null_keys_and_files_missing_key_column(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "100%25 odd", rows_per_file=2)
    warehouse.replace("t", spark.range(1))
    warehouse.ensure_table("t", {"DB_Path": "string"})
    rows = list(enumerate([None, None, None, "", "é", "é", "z"], 1))
    warehouse.append("t", spark.createDataFrame(rows, "id long, db_path string"))
    warehouse.merge("t", removed=keys(spark, "", "é", None))
    assert sorted(values(warehouse.read("t"))) == [0, 1, 2, 3, 7]


def test_merge_with_many_unmatched_keys_does_not_shuffle_existing_rows(
    spark, tables, monkeypatch, writes
):
    monkeypatch.setattr(module, "FEW_KEYS", 2)
    files_before = tables.live_files("t")
    tables.merge(
        "t",
        removed=keys(
            spark,
            path(1, 1),
            None,
            *(path(1, bucket) + "x" for bucket in range(BUCKETS)),
        ),
    )
    (rewrite_plan,) = (
        plan for output_dir, plan in writes if output_dir.startswith(tables.location)
    )
    assert (
        not re.search(r"\bExchange", rewrite_plan)
        and len(files_before - tables.live_files("t")) == 1
    )
    assert_rows_equal(
        tables.read("t"),
        collect_records(create_forecast_df(spark).filter(col("db_path") != path(1, 1))),
    )


def test_merge_with_large_key_set_deletes_row_updated_to_removed_key(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(module, "FEW_KEYS", 2)
    update = module.Update({"db_path": path(9, 0)}, expr("n = 0"))
    tables.merge(
        "t",
        updates=[update],
        removed=keys(spark, path(9, 0), path(9, 1), path(1, 0) + "x"),
    )
    assert sorted(values(tables.read("t"))) == list(range(1, 120))
