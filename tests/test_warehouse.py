"""Tests for editing, querying and dropping warehouse tables, and converting to and from local DataFrames."""

import math
import re
import sys
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from isopleth.datasets import FORECAST_COLUMNS
from isopleth.sources import files
from isopleth.sources.frames import from_local, to_local
from isopleth.sources.warehouse import ConcurrentEditError, UnknownTableError, Warehouse
from tests.support import assert_rows_equal, get_executed_plan, collect_records, values

ONE, TWO = (f"s3://wx/param=2t/date=2026030{day}/f.grib" for day in (1, 2))
SAMPLE_ROWS = [
    (1.0, "us48", ONE),
    (2.0, "europe", ONE),
    (3.0, "europe", TWO),
    (4.0, None, None),
]


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    warehouse.ensure_table("t", FORECAST_COLUMNS)
    dated_rows = [
        (*row, {ONE: 20260301, TWO: 20260302}.get(row[2])) for row in SAMPLE_ROWS
    ]
    warehouse.append(
        "t",
        spark.createDataFrame(dated_rows, ["VALUE", "region", "db_path", "datadate"]),
    )
    return warehouse


def kept(warehouse: Warehouse):
    return warehouse.read("t").select("value", "region", "db_path")


def test_append_resolves_columns_by_name(stocked):
    original_df = stocked.read("t")
    stocked.append("t", original_df.select(original_df.columns[::-1]).drop("db_path"))
    assert_rows_equal(
        stocked.read("t"),
        collect_records(original_df)
        + [row | {"db_path": None} for row in collect_records(original_df)],
    )


def test_query_returns_table_columns_and_prunes_date_partitions(stocked):
    day_df = stocked.query(
        "SELECT * FROM T WHERE region = ? AND datadate = ?", ["europe", 20260302]
    )
    assert day_df.columns == list(FORECAST_COLUMNS)
    assert re.search(
        r"PartitionFilters: \[[^\]]*datadate#\d+ = 20260302", get_executed_plan(day_df)
    )
    stocked.append("t", day_df)
    assert_rows_equal(kept(stocked), [*SAMPLE_ROWS, SAMPLE_ROWS[2]])


def test_append_rejects_unknown_column_without_writing(stocked):
    with pytest.raises(ValueError, match="colour"):
        stocked.append("t", pd.DataFrame({"value": [5.0], "colour": ["red"]}))
    assert_rows_equal(kept(stocked), SAMPLE_ROWS)


def test_delete_preserves_null_predicate_rows_and_unaffected_files(stocked):
    files_before = stocked.live_files("t")
    snapshot_rdd = kept(stocked).rdd
    stocked.delete_where(
        "t",
        "region = :region AND value < :limit -- note",
        {"region": "europe", "limit": 3},
    )
    assert_rows_equal(kept(stocked), SAMPLE_ROWS[:1] + SAMPLE_ROWS[2:])
    assert len(files_before & stocked.live_files("t")) == 2
    assert snapshot_rdd.count() == len(SAMPLE_ROWS)

    stocked.delete_where("t", "region IS NOT NULL")
    stocked.append("t", pd.DataFrame({"value": [5.0], "db_path": [TWO]}))
    assert_rows_equal(kept(stocked), [SAMPLE_ROWS[3], (5.0, None, TWO)])


def test_update_matches_on_original_values_and_can_change_key(stocked):
    stocked.update_where("t", {"Region": "x", "value": 0}, "region = ?", ["europe"])
    stocked.update_where("t", {"db_path": TWO, "region": None}, "value = 1")
    assert_rows_equal(
        kept(stocked),
        [(1.0, None, TWO), (0.0, "x", ONE), (0.0, "x", TWO), SAMPLE_ROWS[3]],
    )


@pytest.mark.parametrize("assignments", [{}, {"colour": "red"}])
def test_update_rejects_invalid_assignments(stocked, assignments):
    with pytest.raises(ValueError):
        stocked.update_where("t", assignments, "true")


@pytest.mark.parametrize("column", ["units", "db_path"])
@pytest.mark.parametrize(
    "step",
    [(DataFrameWriter, "parquet"), (files, "list_folder"), (files, "replace_file")],
)
def test_interrupted_update_leaves_table_unchanged(
    spark, stocked, monkeypatch, column, step
):
    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, interrupt)
        stocked.update_where("t", {column: ONE}, lit(True))
    reopened = Warehouse(spark, stocked.location)
    assert (
        reopened.tables() == ["t"]
        and reopened.read("t").where("units IS NOT NULL").isEmpty()
    )
    assert_rows_equal(kept(reopened), SAMPLE_ROWS)


def test_edit_fails_on_concurrent_write_conflict(spark, stocked, monkeypatch):
    def write_after_concurrent_append(writer: DataFrameWriter, path: str) -> None:
        monkeypatch.undo()
        Warehouse(spark, stocked.location).append("t", pd.DataFrame({"value": [5.0]}))
        writer.parquet(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_append)
    with pytest.raises(ConcurrentEditError):
        stocked.delete_where("t", "value = 4")
    assert_rows_equal(kept(stocked), [*SAMPLE_ROWS, (5.0, None, None)])


def test_first_edit_of_attached_table_rewrites_only_matching_files(
    spark, stocked, tmp_path, writes
):
    source_dir = tmp_path / "a [source] 50%+"
    for day in (20260301, 20260302, None):
        stocked.read("t").where(col("datadate").eqNullSafe(day)).coalesce(1).write.mode(
            "append"
        ).parquet(str(source_dir))
    stocked.attach("copy", source_dir)
    attached_files = stocked.live_files("copy")
    writes.clear()
    assert stocked.delete_where("copy", "value = 1") == 1
    assert (
        len(attached_files) == 3
        and len(attached_files & stocked.live_files("copy")) == 2
    )
    assert [plan for _, plan in writes if "Exchange" not in plan] == [writes[0][1]]

    files_before = stocked.live_files("copy")
    stocked.delete_where("copy", "value IN (SELECT max(value) - 1 FROM t)")
    assert (
        len(stocked.live_files("copy")) == 2
        and stocked.live_files("copy") < files_before
    )
    assert sorted(values(stocked.read("copy").select("value"))) == [2, 4]


def test_added_columns_can_change_partitioning(spark, warehouse):
    warehouse.replace("t", spark.createDataFrame([(20260301,)], "datadate int"))
    warehouse.ensure_table("t", {"db_path": "string"})
    warehouse.append(
        "t", spark.createDataFrame([(20260302, TWO)], "datadate int, db_path string")
    )
    assert_rows_equal(warehouse.read("t"), [(20260301, None), (20260302, TWO)])


def test_reopened_warehouse_discovers_tables_from_storage(spark, stocked):
    stocked.delete_where("t", "value = 2")
    stocked.update_where("t", {"region": "x"}, "value = 1")
    stocked.append(
        "t", pd.DataFrame({"value": [5.0, 6.0], "db_path": [ONE, "elsewhere"]})
    )
    stocked.ensure_table("t", {"note": "string"})
    for table_name, row_count in (
        ("small", 1),
        ("small", 2),
        ("small", 3),
        ("dropped", 1),
    ):
        stocked.replace(table_name, spark.range(row_count))
    stocked.drop_tables(["dropped"])

    reopened = Warehouse(spark, stocked.location)
    assert_rows_equal(reopened.listing(), [("small", 0, 3), ("t", 1, 5)])
    assert_rows_equal(reopened.read("t"), collect_records(stocked.read("t")))


def test_attached_files_are_never_modified(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "source"))
    paths_before = sorted(tmp_path.rglob("*"))
    for table_name in ("grown", "shrunk"):
        warehouse.attach(table_name, tmp_path / "source")
    for _ in range(2):
        warehouse.append("grown", spark.range(1))
    warehouse.delete_where("shrunk", "id > 0")
    assert_rows_equal(warehouse.listing(), [("grown", 0, 5), ("shrunk", 1, 1)])
    warehouse.drop_tables(["grown", "shrunk"])
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_attach_discovers_source_partitions(spark, warehouse, tmp_path):
    spark.range(4).selectExpr("id", "id % 2 AS half").write.partitionBy("half").parquet(
        str(tmp_path / "source")
    )
    warehouse.attach("t", tmp_path / "source")
    warehouse.delete_where("t", "id = 0")
    assert_rows_equal(warehouse.read("t"), [(1, 1), (2, 0), (3, 1)])


def test_schema_evolution_is_idempotent_and_new_columns_default_to_null(
    spark, warehouse
):
    warehouse.replace("t", spark.createDataFrame([(20260301,)], "dataDate int"))
    for _ in range(2):
        warehouse.ensure_table("t", {"datadate": "int", "datatime": "int"})
    assert_rows_equal(warehouse.read("t"), [{"dataDate": 20260301, "datatime": None}])


def test_query_parameters_prevent_sql_injection(spark, stocked):
    assert values(stocked.query("SELECT value FROM t WHERE region = ?", ["us48"])) == [
        1
    ]
    assert values(
        stocked.query("SELECT value FROM t WHERE region = :r", {"r": "us48"})
    ) == [1]
    assert stocked.query(
        "SELECT value FROM t WHERE region = ?", ["us48' OR '1'='1"]
    ).isEmpty()
    assert not spark.catalog.tableExists("t")


def test_drop_tables_is_all_or_nothing(spark, stocked):
    stocked.replace("other", spark.range(1))
    with pytest.raises(UnknownTableError):
        stocked.drop_tables(["t", "absent"])
    assert stocked.drop_tables() == ["other", "t"]
    assert stocked.drop_tables(["t", "t"]) == stocked.tables() == ["other"]


def test_query_preserves_session_temp_views_and_existing_data_files(spark, warehouse):
    warehouse.replace("shared_name", spark.range(2))
    spark.range(5).createTempView("shared_name")
    assert (
        warehouse.query("SELECT * FROM shared_name").count(),
        spark.table("shared_name").count(),
    ) == (2, 5)
    spark.catalog.dropTempView("shared_name")
    snapshot_df = warehouse.read("shared_name")
    warehouse.query("INSERT OVERWRITE shared_name VALUES (7)")
    assert (sorted(values(snapshot_df)), values(warehouse.read("shared_name"))) == (
        [0, 1],
        [7],
    )


def test_polars_conversion_uses_arrow(spark, monkeypatch):
    monkeypatch.setitem(sys.modules, "polars", None)
    with pytest.raises(ImportError, match="polars package"):
        to_local(spark.range(2), "polars")
    # Stub polars, since it is an optional dependency.
    polars_stub = SimpleNamespace(
        from_arrow=lambda table: SimpleNamespace(to_arrow=lambda: table)
    )
    monkeypatch.setitem(sys.modules, "polars", polars_stub)
    assert values(from_local(to_local(spark.range(2), "polars"))) == [0, 1]


@pytest.mark.parametrize("frame_format", ["pandas", "arrow"])
def test_local_round_trip_preserves_types_nulls_and_nan(spark, frame_format):
    rows = [(1, 2**62 + 1, math.nan, "a"), (None, None, None, None)]
    df = spark.createDataFrame(
        rows, "small int, large bigint, real double, text string"
    )
    round_trip_df = from_local(to_local(df, frame_format))
    assert round_trip_df.dtypes == df.dtypes
    assert_rows_equal(round_trip_df, rows)


def test_local_conversion_rejects_oversized_or_unsupported_input(spark):
    with pytest.raises(ValueError, match="more than 2 rows"):
        to_local(spark.range(3), max_rows=2)
    with pytest.raises(ValueError, match="Unknown frame format"):
        to_local(spark.range(3), "excel")
    with pytest.raises(TypeError):
        from_local([1, 2])
