"""End-to-end CLI tests, from staged downloads to an exported map."""

from itertools import product
from pathlib import Path

import pytest

from isopleth.cli import main
from isopleth.datasets import CONTROL_PREFIX
from isopleth.plans.registry import all_queries
from isopleth.sources.exports import read_export
from isopleth.sources.lake import Lake
from tests.grib_files import hourly_key, encode_message
from tests.support import put, values


@pytest.fixture
def run(spark, capsys):
    def invoke(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.strip()

    return invoke


def test_pipeline_from_staging_to_map_export(spark, run, warehouse, odd_dir, tmp_path):
    keys = [
        hourly_key(cycle=cycle, kind=kind)
        for cycle, kind in product((0, 12), ("pf", "cf"))
    ]
    put(
        Lake(spark, tmp_path / "staging"),
        {key: encode_message(member=member) for member, key in enumerate(keys)},
    )
    lake_args = ["--lake", tmp_path / "lake"]
    warehouse_args = ["--warehouse", warehouse.location]

    report = run(
        "land-hourly",
        "--staging",
        tmp_path / "staging",
        *lake_args,
        "--bucket",
        "wx",
        "--date",
        20260301,
    )
    assert "|landed|" in report
    assert run("reclaimable", "--lake", tmp_path / "staging").count("|wx ") == 4
    assert run("list", "hourly", *lake_args).count("forecast.grib2") == 2
    assert (
        run("load", "hourly", *lake_args, *warehouse_args, "--region", "us48")
        == "objects loaded: 2"
    )
    run(
        "update",
        "hourly_forecasts",
        "value = ?",
        "--param",
        283,
        "--set",
        "value=290.5",
        *warehouse_args,
    )
    run(
        "delete",
        "hourly_forecasts",
        "perturbationnumber > :most",
        "--named",
        "most=0",
        *warehouse_args,
    )
    run(
        "sql",
        "SELECT value FROM hourly_forecasts",
        *warehouse_args,
        "--output",
        tmp_path / "answer",
    )
    assert sorted(values(spark.read.parquet(str(tmp_path / "answer")))) == [
        280,
        281,
        282,
        290.5,
    ]
    assert "290.5" in run(
        "select", "hourly_forecasts", *warehouse_args, "--region", "CONUS"
    )

    shapes_args = ["--shapes", f"{odd_dir}/boundary_shapes.parquet"]
    export_dir = run(
        "map",
        "hourly_forecasts",
        *warehouse_args,
        *shapes_args,
        "--export-dir",
        tmp_path / "maps",
    )
    assert tuple(read_export(spark, export_dir, "scale").first()) == (280, 290.5, "K")
    assert run("tables", *warehouse_args, "--drop", "hourly_quarantine").split() == [
        "hourly_forecasts",
        "hourly_ledger",
    ]

    run(
        "register",
        "control",
        *warehouse_args,
        "--prefix",
        CONTROL_PREFIX,
        "--column",
        "latitude",
        "--rename",
        "value=t2m",
    )
    assert (
        run("load", "control", *lake_args, *warehouse_args, "--region", "us48")
        == "objects loaded: 2"
    )
    assert "283.0" in run(
        "sql", "SELECT max(t2m) FROM control_forecasts", *warehouse_args
    )

    run("sql", "DROP TABLE control_forecasts", *warehouse_args)
    run(
        "watch",
        "control",
        *lake_args,
        *warehouse_args,
        "--checkpoint-dir",
        tmp_path / "progress",
    )
    assert run("compact", "control_forecasts", *warehouse_args) == "files replaced: 2"
    assert (
        run("delete", "control_forecasts", "t2m = 283", *warehouse_args)
        == "rows deleted: 2"
    )


def test_runs_registered_query(run, odd_dir):
    assert "preset_count" in run("query", "feature_filter", "--data-dir", odd_dir)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in all_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs


def test_validation_failure_prints_error_and_exits_nonzero(spark, odd_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "validate",
                "--input",
                f"{odd_dir}/grid_cells.parquet",
                "--metric",
                "reading",
                "--strict",
            ],
            spark,
        )
    assert exc_info.value.code == 1 and "invalid timestamps" in capsys.readouterr().err
