"""Tests for data lake storage and landing jobs. Corrupt files and error pages are synthetic test data."""

import os
from datetime import UTC, datetime
from itertools import product

import pytest

from isopleth.jobs.landing import land_hourly, land_seasonal, publish_writes
from isopleth.sources import files
from isopleth.sources.exports import read_export
from isopleth.sources.lake import Lake
from isopleth.sources.tables import SCHEMAS
from tests.grib_files import hourly_key, encode_message, seasonal_key
from tests.support import read_lake_contents, to_local_path, put, values

NOW = datetime(2026, 3, 20, 22, tzinfo=UTC)
GOOD = encode_message()
OTHER = encode_message(base=250)


@pytest.fixture
def staging(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "staging")


def create_ingest_run_df(spark, job: str):
    return spark.createDataFrame(
        [(1, job, "wx", NOW, None, NOW)], SCHEMAS["ingest_runs"]
    )


def build_hourly_objects(date: int, content: bytes = GOOD) -> dict[str, bytes]:
    return {
        hourly_key(date, cycle, forecast_type): content
        for cycle, forecast_type in product((0, 12), ("pf", "cf"))
    }


def test_publish_writes_overwrites_deletes_and_restores_objects(spark, lake):
    def publish(*writes) -> dict:
        rows = [
            (write_id, "wx", key, NOW, content)
            for write_id, (key, content) in enumerate(writes)
        ]
        publish_writes(lake, spark.createDataFrame(rows, SCHEMAS["lake_writes"]))
        return read_lake_contents(lake)

    assert publish(("a.txt", b"1"), ("b.txt", b"2"), ("never.txt", None)) == {
        "a.txt": b"1",
        "b.txt": b"2",
    }
    assert publish(("a.txt", b"3"), ("a.txt", b""), ("b.txt", None)) == {"a.txt": b""}
    assert values(lake.objects(deleted=True).select("object_key")) == ["b.txt"]
    assert publish(("b.txt", b"4")) == {"a.txt": b"", "b.txt": b"4"}


def test_deleted_staging_object_is_visible_after_redownload(staging):
    put(staging, {"a.grib": GOOD})
    put(staging, {"a.grib": None})
    assert read_lake_contents(staging) == {}
    to_local_path(f"{staging.root}/wx/a.grib").write_bytes(OTHER)
    assert read_lake_contents(staging) == {"a.grib": OTHER}


def test_mtime_update_restores_cleared_but_not_deleted_objects(lake):
    put(lake, {"deleted.grib": GOOD, "cleared.grib": GOOD})
    put(lake, {"deleted.grib": None})
    lake.clear(lake.objects())
    assert read_lake_contents(lake) == {}
    for path in to_local_path(f"{lake.root}/wx").glob("*.grib"):
        os.utime(path, (2**31, 2**31))
    assert read_lake_contents(lake) == {"cleared.grib": GOOD}


def test_object_paths_are_remapped_only_when_conflicting_or_too_long(lake):
    objects = {
        "notes/README": b"1",
        "v1.x/a": b"2",
        "a/b": b"3",
        "c/d/e": b"4",
        f"{'x' * 300}/{'.é%' * 90}": b"5",
    }
    conflicting_objects = {"a/b/c": b"6", "c/d": b"7"} | {
        f"race{n}" + "/x" * depth: b"8" for n in range(9) for depth in range(3)
    }
    put(lake, objects)
    put(lake, conflicting_objects)
    assert read_lake_contents(lake) == objects | conflicting_objects
    assert all(
        to_local_path(f"{lake.root}/wx/{key}").is_file() for key in list(objects)[:4]
    )
    assert values(lake.objects("a/b").select("object_key")) == ["a/b/c"]
    put(lake, dict.fromkeys(objects) | {"a/b/c": b"9"})
    assert read_lake_contents(lake) == conflicting_objects | {"a/b/c": b"9"}


def test_regular_keys_map_to_plain_paths_and_path_traversal_is_prevented(
    lake, tmp_path
):
    put(lake, {hourly_key(): GOOD, "../../escape.txt": b"x"})
    assert (tmp_path / "the lake" / "wx" / hourly_key()).read_bytes() == GOOD
    assert all(
        path.is_relative_to(tmp_path / "the lake" / "wx")
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_interrupted_write_preserves_existing_object(lake):
    def failing_blocks():
        yield b"half"
        raise OSError("connection lost")

    put(lake, {"a.txt": b"old"})
    with pytest.raises(OSError):
        files.replace_file(f"{lake.root}/wx/a.txt", failing_blocks())
    assert read_lake_contents(lake) == {"a.txt": b"old"}


def test_listing_finds_files_recursively_across_many_directories(lake):
    objects = {f"p/day={day}/deep/f.txt": b"x" for day in range(40)} | {
        "top.txt": b"x",
        "p/mid.txt": b"x",
    }
    put(lake, objects | {"p2/look-alike.txt": b"x"})
    assert set(values(lake.objects("p").select("object_key"))) == objects.keys() - {
        "top.txt"
    }
    assert lake.objects().count() == len(objects) + 1
    assert lake.objects(bucket="other").isEmpty()


def test_listing_rejects_empty_prefix_and_unknown_dataset(lake):
    with pytest.raises(ValueError, match="prefix"):
        lake.objects("/")
    with pytest.raises(ValueError, match="Unknown dataset"):
        lake.inventory("weekly")


def test_hourly_landing_requires_complete_batch_and_clears_only_landed_objects(
    spark, lake, staging
):
    incomplete_batch = build_hourly_objects(20260319) | {
        hourly_key(20260319): b"<html>busy</html>"
    }
    put(staging, build_hourly_objects(20260320) | incomplete_batch)
    put(lake, {hourly_key(20260320): OTHER})

    assert values(
        land_hourly(
            create_ingest_run_df(spark, "hourly"), staging, lake, "20260319"
        ).select("status")
    ) == ["incomplete"]
    assert read_lake_contents(lake) == {hourly_key(20260320): OTHER}
    assert values(
        land_hourly(create_ingest_run_df(spark, "hourly"), staging, lake).select(
            "status"
        )
    ) == ["landed"]
    assert (read_lake_contents(lake), read_lake_contents(staging)) == (
        build_hourly_objects(20260320),
        incomplete_batch,
    )


def test_rerun_completes_interrupted_staging_cleanup(spark, lake, staging, monkeypatch):
    def clear_one_then_raise(objects_df):
        Lake.clear(staging, objects_df.limit(1))
        raise InterruptedError

    put(staging, build_hourly_objects(20260320))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(staging, "clear", clear_one_then_raise)
        land_hourly(create_ingest_run_df(spark, "hourly"), staging, lake)
    assert len(read_lake_contents(staging)) == 3
    for _ in range(2):
        assert land_hourly(
            create_ingest_run_df(spark, "hourly"), staging, lake
        ).first()[3:] == ("landed", 4, 4 * len(GOOD))
    assert (read_lake_contents(lake), read_lake_contents(staging)) == (
        build_hourly_objects(20260320),
        {},
    )
    put(lake, {hourly_key(20260320): OTHER})
    assert land_hourly(create_ingest_run_df(spark, "hourly"), staging, lake).first()[
        3:
    ] == ("incomplete", 3, 0)


def test_staging_is_preserved_when_copy_fails(spark, lake, staging, monkeypatch):
    def fail(_):
        raise OSError("the lake is unreachable")

    put(staging, build_hourly_objects(20260320))
    monkeypatch.setattr(lake, "copy_in", fail)
    with pytest.raises(OSError):
        land_hourly(create_ingest_run_df(spark, "hourly"), staging, lake)
    assert read_lake_contents(staging) == build_hourly_objects(20260320)


def test_seasonal_landing_repairs_lake_and_exports_pending_downloads(
    spark, lake, staging, tmp_path
):
    def run_landing() -> list[str]:
        plan_df = land_seasonal(
            create_ingest_run_df(spark, "seasonal"), staging, lake, tmp_path / "todo"
        )
        return values(plan_df.orderBy("fcmonth").select("action"))

    key_by_lead = {lead: seasonal_key(lead=lead) for lead in range(1, 7)}
    put(lake, {key_by_lead[1]: GOOD, key_by_lead[2]: GOOD[:-1]})
    put(
        staging,
        {
            key_by_lead[1]: OTHER,
            key_by_lead[2]: OTHER,
            key_by_lead[3]: OTHER,
            key_by_lead[4]: OTHER[:-1],
        },
    )
    intact_path = to_local_path(f"{lake.root}/wx/{key_by_lead[1]}")
    original_mtime_ns = intact_path.stat().st_mtime_ns

    assert run_landing() == ["skip", "reuse", "reuse", "fetch", "fetch", "fetch"]
    assert read_lake_contents(lake) == {
        key_by_lead[1]: GOOD,
        key_by_lead[2]: OTHER,
        key_by_lead[3]: OTHER,
    }
    assert read_lake_contents(staging) == {key_by_lead[4]: OTHER[:-1]}
    assert intact_path.stat().st_mtime_ns == original_mtime_ns
    assert run_landing() == ["skip"] * 3 + ["fetch"] * 3
    assert sorted(
        values(read_export(spark, tmp_path / "todo", "to_fetch").select("fcmonth"))
    ) == [4, 5, 6]
