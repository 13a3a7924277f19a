"""Tests for unloading deleted source objects and expiring superseded forecast cycles."""

import pytest

from isopleth.cli import main
from isopleth.datasets import HOURLY, SEASONAL
from isopleth.jobs.load import append_rows, load_dataset
from isopleth.jobs.retention import expire_cycles, unload_objects
from isopleth.operators.selection import select_best_rows
from isopleth.plans.inputs import build_warehouse
from isopleth.scratch import BROADCAST_SETTING
from tests.grib_files import hourly_key, encode_message, seasonal_key
from tests.support import assert_rows_equal, put, collect_records, values

FIRST = hourly_key(20260301)
SECOND = hourly_key(20260302)
FORECAST_ISSUE_SCHEMA = "n int, region string, datadate int, datatime int, validitydate int, validitytime int"


def objects(spark, *keys: str | None):
    return spark.createDataFrame(
        [("wx", key) for key in keys], "bucket string, object_key string"
    )


def stored(warehouse) -> tuple[list[float], int]:
    return (
        sorted(values(warehouse.read(HOURLY.table).select("value"))),
        warehouse.read(HOURLY.ledger).count(),
    )


@pytest.fixture
def loaded(lake, warehouse):
    put(
        lake,
        {FIRST: encode_message([[0]], base=1), SECOND: encode_message([[0]], base=2)},
    )
    load_dataset(lake, warehouse, "hourly", "us48")
    return warehouse


def test_deleted_object_is_unloaded_and_reloaded_when_restored(
    spark, lake, loaded, capsys
):
    warehouse_args = ["--warehouse", loaded.location]
    put(lake, {FIRST: None, SECOND: encode_message([[0]], base=9.5)})
    main(["unload", "hourly", "--lake", lake.root, *warehouse_args], spark)
    assert stored(loaded) == ([2], 1)
    main(["preview", "hourly", "--lake", lake.root, *warehouse_args], spark)
    assert "|7.5 " in capsys.readouterr().out
    put(lake, {FIRST: encode_message([[0]], base=1)})
    assert (load_dataset(lake, loaded, "hourly", "us48"), stored(loaded)) == (
        2,
        ([1, 9.5], 2),
    )


def test_interrupted_unload_completes_on_retry(spark, loaded, monkeypatch):
    deleted_df = objects(spark, FIRST, FIRST, "unknown", None)
    original_merge = loaded.merge

    def interrupt_data_table_merge(name: str, **kwargs) -> None:
        if name == HOURLY.table:
            raise InterruptedError
        original_merge(name, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loaded, "merge", interrupt_data_table_merge)
        unload_objects(loaded, "hourly", deleted_df)
    unload_objects(loaded, "hourly", deleted_df, "europe")
    assert stored(loaded) == ([1, 2], 1)
    unload_objects(loaded, "hourly", deleted_df)
    assert stored(loaded) == ([2], 1)


def test_unloads_legacy_rows_without_region(spark, warehouse):
    uri = f"s3://wx/{seasonal_key()}"
    append_rows(
        warehouse,
        "seasonal",
        spark.createDataFrame([(uri,), (None,)], "source_uri string"),
        "us48",
    )
    warehouse.replace(
        SEASONAL.ledger,
        spark.createDataFrame([(uri, "abc")], ["source_uri", "checksum"]),
    )
    unload_objects(warehouse, "seasonal", objects(spark, seasonal_key()))
    assert values(warehouse.read(SEASONAL.table).select("source_uri")) == [None]
    assert warehouse.read(SEASONAL.ledger).isEmpty()


@pytest.mark.parametrize(
    ("before", "keep", "gone"),
    [(9, 1, {0, 1, 2, 3}), (2, 1, {0, 1, 2}), (9, 3, {0, 1})],
)
def test_only_old_and_superseded_cycles_expire(
    spark, warehouse, capsys, before, keep, gone
):
    overlapping_issues = [
        (1, None, 10, 0),
        (1, 0, 10, None),
        (1, 1200, 10, 0),
        (2, 0, 10, 0),
        (3, 0, 10, 0),
        (3, 0, 10, 0),
    ]
    other_issues = [(1, 0, 10, 600), (None, 0, 10, 0), (1, 0, None, 0), (3, 0, None, 0)]
    rows = [("us48", *issue) for issue in (*overlapping_issues, *other_issues)] + [
        ("europe", 1, 0, 10, 0)
    ]
    rows += [(region, day, 0, 10, 0) for region in ("conus", None) for day in (1, 3)]
    warehouse.replace(
        "t",
        spark.createDataFrame(
            [(n, *row) for n, row in enumerate(rows)], FORECAST_ISSUE_SCHEMA
        ),
    )
    main(
        [
            "expire",
            "t",
            "--warehouse",
            warehouse.location,
            "--before",
            str(before),
            "--keep",
            str(keep),
        ],
        spark,
    )
    assert capsys.readouterr().out.strip() == f"rows deleted: {len(gone)}"
    assert_rows_equal(
        warehouse.read("t"), [(n, *row) for n, row in enumerate(rows) if n not in gone]
    )
    assert expire_cycles(warehouse, "t", before, keep) == 0


def test_expiry_preserves_unaffected_files_without_time_columns_or_broadcast(
    spark, warehouse
):
    rows = [
        ("us48", day, 10 + lead + day, f"/date=2026030{day}/")
        for day in range(4)
        for lead in (0, 1)
    ]
    warehouse.replace(
        "t",
        spark.createDataFrame(
            rows, "region string, datadate int, validitydate int, db_path string"
        ),
    )
    files_before = warehouse.live_files("t")
    spark.conf.set(BROADCAST_SETTING, 0)
    try:
        assert expire_cycles(warehouse, "t", before=1) == 1
    finally:
        spark.conf.unset(BROADCAST_SETTING)
    assert len(files_before - warehouse.live_files("t")) == 1
    assert_rows_equal(warehouse.read("t"), [rows[0], *rows[2:]])


def test_expiry_preserves_best_forecasts(spark, data_dir):
    warehouse = build_warehouse(spark, data_dir, HOURLY.table)
    original_df = warehouse.read(HOURLY.table)
    assert expire_cycles(warehouse, HOURLY.table, before=99991231) > 0
    for regions in (None, ["euro", "us48"]):
        assert_rows_equal(
            select_best_rows(warehouse.read(HOURLY.table), regions),
            collect_records(select_best_rows(original_df, regions)),
        )


def test_expiry_rejects_zero_keep_and_incompatible_schema(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="At least one"):
        expire_cycles(warehouse, "t", 9, keep=0)
    with pytest.raises(ValueError, match="datadate"):
        expire_cycles(warehouse, "t", 9)
