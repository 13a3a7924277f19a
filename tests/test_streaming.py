"""Tests for streaming jobs: restarts, late-arriving data and micro-batch retries."""

import re
import time
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from isopleth.datasets import HOURLY
from isopleth.jobs.load import load_dataset
from isopleth.sources.tables import SCHEMAS
from isopleth.streaming.ingest import start_ingest, watch_lake
from isopleth.streaming.monitors import (
    ARRIVAL_TABLE,
    BEST_FORECAST_TABLE,
    start_arrival_status,
    start_best_forecasts,
)
from isopleth.streaming.runner import replay_as_stream, start_upserts
from tests.grib_files import hourly_key, encode_message
from tests.support import assert_rows_equal, backdate_files, put, corrupt_files, values

FORECAST_ROW_SCHEMA = "region string, datadate int, validitydate int, perturbationnumber int, value double"


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Append rows to the stream's source directory and run the job until all input is processed.

    With ``crash_after``, the first attempt fails right after writing that table, forcing a micro-batch retry.
    """

    def append_and_run(
        job, schema: str, rows: list[tuple], crash_after: str | None = None
    ) -> None:
        def write_and_crash(name: str, *args, **kwargs) -> None:
            type(warehouse)._write(warehouse, name, *args, **kwargs)
            if name == crash_after:
                raise RuntimeError("made-up crash")

        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))
        if crash_after:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(warehouse, "_write", write_and_crash)
                job(warehouse, stream_df, tmp_path / "progress").awaitTermination()
        job(warehouse, stream_df, tmp_path / "progress").awaitTermination()

    return append_and_run


def write(write_id: int, hour: int, key: str, content: bytes | None) -> tuple:
    return write_id, "wx", key, datetime(2026, 3, 1, hour, tzinfo=UTC), content


def test_ingest_keeps_latest_valid_version(warehouse, deliver):
    def ingest(*events, **kwargs) -> list[float]:
        deliver(start_ingest, SCHEMAS["lake_writes"], list(events), **kwargs)
        return values(warehouse.read(HOURLY.table).select("value"))

    def make_version(write_id: int, hour: int, base: float) -> tuple:
        return write(write_id, hour, hourly_key(), encode_message([[0]], base=base))

    assert ingest(make_version(1, 5, 50), crash_after="hourly_versions") == [50]
    assert ingest(
        make_version(2, 4, 40),
        write(3, 6, hourly_key(), None),
        write(4, 7, hourly_key(), b"GRIB"),
    ) == [50]
    assert warehouse.read(HOURLY.quarantine).count() == 1
    assert ingest(
        make_version(5, 5, 51), make_version(5, 5, 51), crash_after=HOURLY.ledger
    ) == [51]
    assert ingest(make_version(6, 9, 51)) == ingest(make_version(7, 8, 80)) == [51]
    assert warehouse.read(HOURLY.ledger).count() == 2


def test_watch_lake_is_consistent_with_batch_load(lake, warehouse, tmp_path):
    for key in (hourly_key(), hourly_key(20260302).replace("forecast", "_a+b c%")):
        put(lake, {key: encode_message()})
        watch_lake(lake, warehouse, tmp_path / "progress").awaitTermination()
    assert warehouse.read(HOURLY.table).count() == 8
    assert load_dataset(lake, warehouse, "hourly", ["us48", "europe"]) == 0


def test_watch_lake_skips_deleted_objects_and_does_not_shuffle_content(
    lake, warehouse, tmp_path, writes
):
    put(
        lake,
        {
            hourly_key(): encode_message(),
            hourly_key(20260302): encode_message([[0]], base=7),
        },
    )
    put(lake, {hourly_key(): None})
    watch_lake(lake, warehouse, tmp_path / "progress").awaitTermination()
    assert values(warehouse.read(HOURLY.table).select("value")) == [7]
    assert not [
        plan
        for _, plan in writes
        if re.search(r"\bcontent#", plan) and "Exchange" in plan
    ]


def test_arrivals_emits_only_new_or_modified_files(lake, tmp_path):
    def poll() -> list[str]:
        batches = []
        keys_df = lake.arrivals("hourly").select("object_key")
        start_upserts(
            keys_df,
            lambda batch_df: batches.append(values(batch_df)),
            tmp_path / "progress",
        ).awaitTermination()
        return sorted(sum(batches, []))

    first_key = hourly_key()
    second_key = hourly_key(20260302)
    assert poll() == []
    put(
        lake,
        {
            first_key: encode_message(),
            second_key: b"",
            f"{first_key}.index": b"no forecast",
        },
    )
    backdate_files(lake)
    assert (poll(), poll()) == ([first_key, second_key], [])
    for content in (b"longer", b""):
        put(lake, {second_key: content})
        backdate_files(lake)
        assert poll() == [second_key]
    backdate_files(lake, 5)
    assert (poll(), poll()) == ([first_key, second_key], [])


def test_watch_lake_reads_only_overwritten_files_after_restart(
    lake, warehouse, tmp_path, monkeypatch
):
    def run_watch() -> list[float]:
        watch_lake(
            lake, warehouse, tmp_path / "progress", regions="us48"
        ).awaitTermination()
        return sorted(values(warehouse.read(HOURLY.table).select("value")))

    def crash(*_) -> None:
        raise RuntimeError("made-up crash")

    put(
        lake,
        {
            hourly_key(20260301 + day): encode_message([[0]], base=day)
            for day in range(3)
        },
    )
    backdate_files(lake)
    assert run_watch() == [0, 1, 2]
    corrupt_files(lake)
    put(lake, {hourly_key(20260302): encode_message([[0]], base=7)})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(warehouse, "append", crash)
        run_watch()
    put(
        lake,
        {
            hourly_key(20260302): encode_message([[0]], base=8),
            hourly_key(20260303): b"GRIB",
        },
    )
    assert run_watch() == [0, 2, 8]
    assert (
        warehouse.read(HOURLY.ledger).count(),
        warehouse.read(HOURLY.quarantine).count(),
    ) == (3, 1)


def test_watch_lake_backfills_after_new_region_dropped_table_or_deleted_checksum(
    lake, warehouse, tmp_path
):
    def poll_and_read_values(*regions: str) -> list[float]:
        watch_lake(
            lake, warehouse, tmp_path / "progress", regions=regions
        ).awaitTermination()
        return sorted(values(warehouse.read(HOURLY.table).select("value")))

    europe_message = encode_message([[0]], base=2, latitude=50, longitude=10)
    put(
        lake,
        {
            hourly_key(20260301): encode_message([[0]], base=1),
            hourly_key(20260302): europe_message,
        },
    )
    backdate_files(lake)
    assert (poll_and_read_values("us48"), poll_and_read_values("us48", "europe")) == (
        [1],
        [1, 2],
    )
    warehouse.drop_tables([HOURLY.table])
    assert poll_and_read_values("us48", "europe") == [1, 2]
    for table_name in (HOURLY.ledger, HOURLY.table):
        assert (
            warehouse.delete_where(
                table_name, "db_path LIKE '%=europe/date=20260302/%'"
            )
            == 1
        )
    assert poll_and_read_values("us48", "europe") == [1, 2]
    lake.dataset_files = lambda *_: pytest.fail(
        "A poll with nothing to catch up on compared all files."
    )
    assert poll_and_read_values("europe", "us48") == [1, 2]


def test_watch_lake_loads_overwritten_file_while_running(lake, warehouse, tmp_path):
    query = watch_lake(
        lake, warehouse, tmp_path / "progress", regions="us48", every="500 milliseconds"
    )
    try:
        for base in (1, 2):
            put(lake, {hourly_key(): encode_message([[0]], base=base)})
            deadline = time.monotonic() + 120
            while values(warehouse.read(HOURLY.table).select("value")) != [base]:
                assert not query.awaitTermination(0.5) and time.monotonic() < deadline
    finally:
        query.stop()


def test_stream_uses_session_shuffle_partitions(spark, warehouse, deliver, tmp_path):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    expected_partitions = spark.sparkContext.defaultParallelism + 3
    spark.conf.set("spark.sql.shuffle.partitions", expected_partitions)
    try:
        deliver(
            start_arrival_status,
            SCHEMAS["lake_writes"],
            [write(1, 5, hourly_key(), encode_message())],
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == expected_partitions


def test_best_forecasts_batch_retry_is_idempotent(warehouse, deliver):
    deliver(
        start_best_forecasts,
        FORECAST_ROW_SCHEMA,
        [("us48", 2, 10, 3, 1.0), ("us48", 2, 11, 3, 1.0)],
    )
    late_rows = [
        ("us48", 2, 10, 3, 5.0),
        ("us48", 1, 10, 0, 9.0),
        ("us48", 1, 9, 0, None),
        ("us48", 3, 11, None, 7.0),
    ]
    deliver(
        start_best_forecasts,
        FORECAST_ROW_SCHEMA,
        late_rows,
        crash_after=BEST_FORECAST_TABLE,
    )
    assert_rows_equal(
        warehouse.read(BEST_FORECAST_TABLE).drop("region", "validitytime", "datatime"),
        [
            (9, 1, 0, 1, None, None, False),
            (10, 2, 3, 2, 1.0, 5.0, False),
            (11, 3, None, 1, 7.0, 7.0, True),
        ],
    )


def test_best_forecasts_preserves_table_edits_between_batches(warehouse, deliver):
    deliver(
        start_best_forecasts,
        FORECAST_ROW_SCHEMA,
        [("us48", 2, validity_date, 0, 1.0) for validity_date in (10, 11, 12)],
    )
    warehouse.delete_where(BEST_FORECAST_TABLE, "validitydate = 10")
    warehouse.query(
        f"UPDATE {BEST_FORECAST_TABLE} SET max_value = 3 WHERE validitydate = 12"
    )
    deliver(start_best_forecasts, FORECAST_ROW_SCHEMA, [("us48", 1, 11, 0, 9.0)])
    best_forecasts_df = warehouse.read(BEST_FORECAST_TABLE).select(
        "validitydate", "datadate", "max_value"
    )
    assert_rows_equal(best_forecasts_df, [(11, 2, 1.0), (12, 2, 3.0)])


def test_best_forecasts_rejects_table_and_checkpoint_mismatch(
    spark, warehouse, deliver, tmp_path
):
    def run_with_other_checkpoint() -> None:
        stream_df = spark.readStream.schema(FORECAST_ROW_SCHEMA).parquet(
            str(tmp_path / "inbox")
        )
        start_best_forecasts(
            warehouse, stream_df, tmp_path / "other"
        ).awaitTermination()

    deliver(start_best_forecasts, FORECAST_ROW_SCHEMA, [("us48", 2, 10, 0, 1.0)])
    version = warehouse.version(BEST_FORECAST_TABLE)
    with pytest.raises(StreamingQueryException, match="was not filled by"):
        run_with_other_checkpoint()
    assert warehouse.version(BEST_FORECAST_TABLE) == version
    warehouse.drop_tables([BEST_FORECAST_TABLE])
    with pytest.raises(StreamingQueryException, match="was not filled by"):
        deliver(start_best_forecasts, FORECAST_ROW_SCHEMA, [("us48", 2, 10, 0, 1.0)])
    run_with_other_checkpoint()
    assert values(warehouse.read(BEST_FORECAST_TABLE).select("row_count")) == [2]


def test_arrival_status_applies_deletes_unless_out_of_order(warehouse, deliver):
    def deliver_and_get_status(*events, **kwargs) -> tuple:
        deliver(start_arrival_status, SCHEMAS["lake_writes"], list(events), **kwargs)
        (row,) = (
            warehouse.read(ARRIVAL_TABLE)
            .select("write_count", "intact_objects", "complete")
            .collect()
        )
        return tuple(row)

    keys = [
        hourly_key(cycle=cycle, kind=kind) for cycle in (0, 12) for kind in ("pf", "cf")
    ]
    assert deliver_and_get_status(
        *(
            write(write_id, 5, key, encode_message())
            for write_id, key in enumerate(keys)
        )
    ) == (4, 4, True)
    assert deliver_and_get_status(
        write(4, 1, keys[0], None), crash_after=ARRIVAL_TABLE
    ) == (5, 4, True)
    assert deliver_and_get_status(
        write(5, 6, keys[0], None), write(6, 6, hourly_key(cycle=6), encode_message())
    ) == (6, 3, False)


def test_replay_delivers_each_row_exactly_once_across_batches(spark):
    batches = []
    replay_as_stream(
        spark.range(300),
        lambda stream_df, checkpoint_dir: start_upserts(
            stream_df, lambda batch_df: batches.append(values(batch_df)), checkpoint_dir
        ),
    )
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == list(range(300))
