"""Tests comparing decoding and loading queries with a reference loader that processes objects sequentially."""

import math
from collections import Counter, defaultdict
from datetime import datetime

from tests.brute import lake
from tests.support import assert_rows_equal, table

REGIONS = ["us48", "europe"]


def hourly_ledger(data_dir: str) -> dict:
    return {
        entry["db_path"]: entry["checksum"]
        for entry in table(data_dir, "hourly_ledger")
    }


def decode_lake_objects(
    data_dir: str, prefix: str = "", limit: int | None = None
) -> list[dict]:
    return [
        {"bucket": bucket, "object_key": key} | point
        for (bucket, key), content in lake.objects(data_dir).items()
        if lake.is_file(key, prefix)
        for point in lake.decode(content, limit) or ()
    ]


def test_grid_decode(answer, data_dir):
    assert_rows_equal(answer, decode_lake_objects(data_dir), tolerance=0)


def test_first_messages(answer, data_dir):
    assert_rows_equal(answer, decode_lake_objects(data_dir, lake.HOURLY, 1))


def test_unloadable_files(answer, data_dir):
    expected = [
        (
            dataset,
            bucket,
            key,
            len(content),
            lake.get_rejection_reason(key, content, prefix),
        )
        for (bucket, key), content in lake.objects(data_dir).items()
        for dataset, prefix in (("hourly", lake.HOURLY), ("seasonal", lake.SEASONAL))
        if lake.is_file(key, prefix) and not lake.is_loadable(key, content, prefix)
    ]
    assert expected
    assert_rows_equal(answer, expected)


def test_registered_dataset_load(answer, data_dir):
    max_temp_prefix = lake.HOURLY.replace("param=2t", "param=2t_max")
    expected = []
    for dataset, prefix in (("control", lake.CONTROL), ("maximum", max_temp_prefix)):
        for row in lake.load(lake.objects(data_dir), [], {}, prefix, REGIONS)[0]:
            max_temp_fields = {
                "t2m_max": row["value"],
                "member": row["perturbationnumber"],
                "units": "kelvin",
            }
            row |= {"dataset": dataset} | (
                {"t2m": row["value"]} if dataset == "control" else max_temp_fields
            )
            expected.append([row.get(column) for column in answer.schema.names])
    assert expected
    assert_rows_equal(answer, expected)


def test_reload_preview(answer, data_dir):
    ledger = hourly_ledger(data_dir)
    new_rows, updated_ledger = lake.load(
        lake.objects(data_dir), [], ledger, lake.HOURLY, REGIONS
    )
    key_columns = (
        "datadate",
        "datatime",
        "validitydate",
        "validitytime",
        "perturbationnumber",
        "latitude",
        "longitude",
    )
    versions = defaultdict(lambda: ({}, {}))
    expected = []
    for version, rows in enumerate((table(data_dir, "hourly_forecasts"), new_rows)):
        for row in rows:
            versions[row["db_path"]][version].setdefault(
                tuple(map(row.get, key_columns)), []
            ).append(row["value"])

    def get_finite_bounds(values: list) -> list[float]:
        finite_values = [
            value for value in values if value is not None and math.isfinite(value)
        ]
        return finite_values and [min(finite_values), max(finite_values)]

    for path, (old, new) in versions.items():
        if old and updated_ledger.get(path) != ledger.get(path):
            matched_bounds = [
                (get_finite_bounds(old[key]), get_finite_bounds(new[key]))
                for key in old.keys() & new.keys()
            ]
            row_counts = [sum(map(len, cells.values())) for cells in (old, new)]
            change_counts = (
                len(new) - len(matched_bounds),
                len(old) - len(matched_bounds),
                sum(a != b for a, b in matched_bounds),
            )
            max_abs_diff = max(
                (abs(a - b) for pair in matched_bounds for a, b in zip(*pair)),
                default=None,
            )
            expected.append((path, *row_counts, *change_counts, max_abs_diff))
    assert expected
    assert_rows_equal(answer, expected)


def test_hourly_incremental_load(answer, data_dir):
    existing_rows = table(data_dir, "hourly_forecasts")
    rows, _ = lake.load(
        lake.objects(data_dir),
        existing_rows,
        hourly_ledger(data_dir),
        lake.HOURLY,
        REGIONS,
    )
    assert_rows_equal(answer, rows)


def test_seasonal_incremental_load(answer, data_dir):
    ledger = {
        lake.add_region_partition(e["source_uri"], "us48"): e["checksum"]
        for e in table(data_dir, "seasonal_ledger")
    }
    migrated_rows = [
        lake.make_stored_row(**row) for row in table(data_dir, "seasonal_forecasts")
    ]
    for row in migrated_rows:
        if row["source_uri"] is not None and row["db_path"] is None:
            row.update(
                region="us48",
                db_path=lake.add_region_partition(row["source_uri"], "us48"),
            )
        leads = (
            row["fcmonth"],
            lake.parse_lead_month(row["source_uri"]),
            lake.parse_lead_month(row["db_path"]),
        )
        row["fcmonth"] = next((lead for lead in leads if lead is not None), None)
    rows, _ = lake.load(
        lake.objects(data_dir), migrated_rows, ledger, lake.SEASONAL, ["us48"]
    )
    assert_rows_equal(answer, rows)


def test_load_resume_after_stop(answer, data_dir):
    initial_ledger = hourly_ledger(data_dir)
    existing_rows = table(data_dir, "hourly_forecasts")
    rows, updated_ledger = lake.load(
        lake.objects(data_dir), existing_rows, initial_ledger, lake.HOURLY, ["europe"]
    )
    row_counts = Counter(row["db_path"] for row in rows)
    expected = [
        (path, checksum, row_counts[path], initial_ledger.get(path) != checksum)
        for path, checksum in updated_ledger.items()
    ]
    assert_rows_equal(answer, expected)


def test_reload_dropped_table(answer, data_dir):
    rows, ledger = lake.load(lake.objects(data_dir), [], {}, lake.HOURLY, ["us48"])
    values_by_path = defaultdict(list)
    for row in rows:
        values_by_path[row["db_path"]].append(row["value"])
    expected = []
    for path, checksum in ledger.items():
        non_null_values = [value for value in values_by_path[path] if value is not None]
        counts = (len(values_by_path[path]), values_by_path[path].count(None))
        expected.append(
            (
                path,
                checksum,
                *counts,
                min(non_null_values, default=None),
                max(non_null_values, default=None),
            )
        )
    assert_rows_equal(answer, expected)


def test_region_append(answer, data_dir):
    appended_rows = [
        lake.make_stored_row(**point, region="europe")
        for (_, key), content in lake.objects(data_dir).items()
        if key.startswith(lake.CONTROL)
        for point in lake.decode_region_points(content, "europe")
    ]
    assert_rows_equal(answer, table(data_dir, "hourly_forecasts") + appended_rows)


def test_stream_ingest(answer, data_dir):
    loadable_objects = lake.objects(
        data_dir,
        lambda write: lake.is_loadable(
            write["object_key"], write["content"], lake.HOURLY
        ),
    )
    assert_rows_equal(
        answer, lake.load(loadable_objects, [], {}, lake.HOURLY, REGIONS)[0]
    )


def test_stream_lake_reload(answer, data_dir):
    write_log = sorted(
        table(data_dir, "lake_writes"),
        key=lambda write: (write["written_at"], write["write_id"]),
    )
    first_write_ids = {
        (write["bucket"], write["object_key"]): write["write_id"]
        for write in reversed(write_log)
    }
    initial_objects = lake.objects(
        data_dir, lambda write: write["write_id"] in first_write_ids.values()
    )
    rows, initial_ledger = lake.load(initial_objects, [], {}, lake.HOURLY, REGIONS)
    rows, updated_ledger = lake.load(
        lake.objects(data_dir), rows, initial_ledger, lake.HOURLY, REGIONS
    )
    values_by_path, expected = defaultdict(list), []
    for row in rows:
        values_by_path[row["db_path"]].append(row["value"])
    for path, checksum in updated_ledger.items():
        finite_values = [
            value
            for value in values_by_path[path]
            if value is not None and math.isfinite(value)
        ]
        bounds = min(finite_values, default=None), max(finite_values, default=None)
        expected.append(
            (
                path,
                checksum,
                initial_ledger.get(path, checksum) != checksum,
                len(values_by_path[path]),
                *bounds,
            )
        )
    assert_rows_equal(answer, expected)


def test_lake_to_latest_forecast(answer, data_dir):
    def to_datetime(date_code: int, time_code: int) -> datetime:
        return datetime.strptime(f"{date_code}{time_code:04d}", "%Y%m%d%H%M")

    fields = defaultdict(lambda: defaultdict(list))
    latest_cycles = defaultdict(lambda: datetime.min)
    for row in lake.load(lake.objects(data_dir), [], {}, lake.HOURLY, REGIONS)[0]:
        cycle = to_datetime(row["datadate"], row["datatime"])
        valid_time = to_datetime(row["validitydate"], row["validitytime"])
        fields[row["region"], valid_time][cycle, row["perturbationnumber"]].append(row)
        latest_cycles[row["region"]] = max(latest_cycles[row["region"]], cycle)

    expected = []
    for (region, valid_time), messages in fields.items():
        cycle, member = max(
            messages, key=lambda key: (key[0], key[1] is not None, -(key[1] or 0))
        )
        for row in messages[cycle, member]:
            point = (
                row["latitude"],
                row["longitude"] - 360 * (row["longitude"] >= 180),
            )
            celsius = None if row["value"] is None else row["value"] - 273.15
            expected.append(
                (
                    region,
                    valid_time,
                    cycle,
                    member,
                    *point,
                    celsius,
                    cycle == latest_cycles[region],
                    row["source_uri"],
                )
            )
    assert_rows_equal(answer, expected)
