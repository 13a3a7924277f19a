"""Command-line interface with one subcommand per job, for use from a scheduler or a shell."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from isopleth.datasets import DATASETS, FORECAST_COLUMNS, Dataset
from isopleth.jobs import boundaries, forecast_map, landing, load, maps, retention
from isopleth.operators.cells import normalize, materialize_cells
from isopleth.operators.selection import select_forecast
from isopleth.operators.validation import validate
from isopleth.plans.registry import all_queries
from isopleth.regions import STORED_REGIONS
from isopleth.session import build_session
from isopleth.sources import geojson
from isopleth.sources.lake import Lake
from isopleth.sources.tables import SCHEMAS, to_ddl
from isopleth.sources.warehouse import Parameters, Warehouse
from isopleth.streaming import ingest, monitors

Command = Callable[[SparkSession, Namespace], DataFrame | str | None]

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _value(text: str) -> Any:
    """Parse ``text`` as JSON (e.g. a number, true, false or null), falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _parse_named_value(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    return name, _value(value)


_ARGUMENTS = {
    "dataset": {"help": f"{', '.join(DATASETS)}, or the name of a registered dataset"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of those in docs/queries.md",
    },
    "outline": {"choices": STORED_REGIONS},
    "stream": {"choices": ["ingest", "arrivals", "best"]},
    "statement": {"help": "SQL text with ? or :name markers"},
    "table": {"help": "a table of the warehouse"},
    "condition": {"help": "a SQL condition with ? or :name markers"},
    "--lake": {"required": True, "help": "the folder that holds <bucket>/<key>"},
    "--staging": {
        "required": True,
        "help": "the folder of downloads, laid out like the lake",
    },
    "--warehouse": {"required": True, "help": "the folder for the tables' files"},
    "--prefix": {"required": True, "help": "the key prefix of the dataset's files"},
    "--unit": {
        "default": "K",
        "help": "the unit of the dataset's values (default: %(default)s)",
    },
    "--column": {
        "action": "append",
        "help": "a decoded column to keep; repeat for several (default: all)",
    },
    "--rename": {
        "action": "append",
        "default": [],
        "type": _parse_named_value,
        "help": "decoded=stored column name",
    },
    "--data-dir": {"required": True, "help": "the folder of input tables"},
    "--input": {"required": True, "help": "the Parquet input"},
    "--requests": {"required": True, "help": "Parquet map requests"},
    "--shapes": {"required": True, "help": "Parquet boundary shapes"},
    "--features": {
        "help": "a folder of GeoJSON files with places and borders; needed for us48"
    },
    "--lines": {"help": "Parquet province and border lines to draw around us48"},
    "--export-dir": {"required": True, "help": "the folder to publish to"},
    "--checkpoint-dir": {
        "required": True,
        "help": "where the stream saves its progress",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--runs": {"help": "Parquet download runs (default: one run, now, for --bucket)"},
    "--bucket": {"help": "just this bucket"},
    "--key": {"help": "just this object"},
    "--verify": {
        "action": "store_true",
        "help": "hash every file, even if its size and time are unchanged",
    },
    "--before": {
        "required": True,
        "type": int,
        "help": "only cycles before this date, as YYYYMMDD",
    },
    "--keep": {
        "default": 1,
        "type": int,
        "help": "how many cycles stay for each valid time (default: %(default)s)",
    },
    "--date": {
        "help": "the forecast date as YYYYMMDD (default: from the time of the run)"
    },
    "--region": {
        "action": "append",
        "default": [],
        "help": "a region name; repeat for several",
    },
    "--metric": {
        "default": "value",
        "help": "the measured column (default: %(default)s)",
    },
    "--size": {
        "type": int,
        "nargs": 2,
        "metavar": ("WIDTH", "HEIGHT"),
        "help": "also export a viewport and mask",
    },
    "--color": {
        "action": "append",
        "help": "a #RRGGBB[AA] colour, from low to high; adds the coloured opening frame",
    },
    "--vmin": {
        "type": float,
        "help": "the low end of the scale (default: the least value shown)",
    },
    "--vmax": {
        "type": float,
        "help": "the high end of the scale (default: the greatest value shown)",
    },
    "--symmetric": {"action": "store_true", "help": "centre the scale on zero"},
    "--no-clip": {
        "action": "store_true",
        "help": "show the whole grid, not just the regions or the land",
    },
    "--tolerate": {
        "action": "append",
        "default": [],
        "choices": forecast_map.TOLERABLE_ISSUES,
        "help": "only log a finding",
    },
    "--city": {
        "action": "append",
        "default": [],
        "help": "a place that must be on the map; repeat for several",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop when caught up)"
    },
    "--param": {
        "action": "append",
        "default": [],
        "type": _value,
        "help": "the value of the next ? marker",
    },
    "--named": {
        "action": "append",
        "default": [],
        "type": _parse_named_value,
        "help": "name=value for a :name marker",
    },
    "--set": {
        "action": "append",
        "default": [],
        "type": _parse_named_value,
        "help": "column=value",
    },
    "--drop": {
        "action": "append",
        "default": [],
        "help": "a table to drop; repeat for several",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on the first problem with the data instead of reporting it",
    },
}
_STYLE_OPTIONS = (
    "--size",
    "--color",
    "--vmin",
    "--vmax",
    "--symmetric",
    "--no-clip",
    "--tolerate",
)
_PARAMETER_OPTIONS = ("--param", "--named")
_LANDING_OPTIONS = ("--staging", "--lake", "--runs", "--bucket", "--date", "--output")


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, arguments
        return command

    return register


@_register_command("publish", "--input", "--lake")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Apply a log of uploads and deletions to the lake."""
    landing.publish_writes(Lake(spark, args.lake), spark.read.parquet(args.input))


@_register_command("land-hourly", *_LANDING_OPTIONS)
def _land_hourly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move each day's four staged files to the lake, if all four are there."""
    stores = Lake(spark, args.staging), Lake(spark, args.lake)
    return landing.land_hourly(
        _create_runs_df(spark, args, "hourly"), *stores, args.date
    )


@_register_command("land-seasonal", *_LANDING_OPTIONS, "--export-dir")
def _land_seasonal(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store each released month's staged files, and export the keys that are still to fetch."""
    stores = Lake(spark, args.staging), Lake(spark, args.lake)
    return landing.land_seasonal(
        _create_runs_df(spark, args, "seasonal"), *stores, args.export_dir, args.date
    )


@_register_command("list", "dataset", "--lake", "--bucket", "--output")
def _list(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a preset dataset's objects."""
    return Lake(spark, args.lake).inventory(args.dataset, bucket=args.bucket)


@_register_command("reclaimable", "--lake", "--bucket", "--output")
def _list_reclaimable(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the deleted objects of the lake, or the cleared downloads of staging, whose bytes are still stored."""
    return (
        Lake(spark, args.lake).objects(bucket=args.bucket, deleted=True).drop("stamp")
    )


@_register_command(
    "register", "dataset", "--warehouse", "--prefix", "--unit", "--column", "--rename"
)
def _register(spark: SparkSession, args: Namespace) -> None:
    """Define a further dataset, which can then be loaded by its name."""
    dataset = Dataset(
        args.dataset,
        args.prefix,
        unit=args.unit,
        columns=args.column,
        renames=dict(args.rename),
    )
    load.register_dataset(_get_warehouse(spark, args), dataset)


@_register_command(
    "load",
    "dataset",
    "--lake",
    "--warehouse",
    "--region",
    "--bucket",
    "--key",
    "--verify",
)
def _load(spark: SparkSession, args: Namespace) -> str:
    """Load a dataset's new and changed files, for all stored regions unless some are named."""
    stores = (Lake(spark, args.lake), _get_warehouse(spark, args))
    regions = args.region or STORED_REGIONS
    num_loaded = load.load_dataset(
        *stores,
        args.dataset,
        regions,
        bucket=args.bucket,
        key=args.key,
        verify=args.verify,
    )
    return f"objects loaded: {num_loaded}"


@_register_command(
    "preview", "dataset", "--lake", "--warehouse", "--region", "--bucket", "--output"
)
def _preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how a load would change the objects that are already stored, without loading."""
    stores = (Lake(spark, args.lake), _get_warehouse(spark, args))
    regions = args.region or STORED_REGIONS
    return load.preview_reload(*stores, args.dataset, regions, args.bucket)


@_register_command("unload", "dataset", "--lake", "--warehouse", "--region", "--bucket")
def _unload(spark: SparkSession, args: Namespace) -> None:
    """Drop the rows and checksums of a dataset's objects that have a delete marker in the lake."""
    warehouse = _get_warehouse(spark, args)
    dataset = load.resolve_dataset(warehouse, args.dataset)
    deleted_df = Lake(spark, args.lake).objects(
        dataset.prefix, bucket=args.bucket, deleted=True
    )
    retention.unload_objects(
        warehouse, dataset, deleted_df, args.region or STORED_REGIONS
    )


@_register_command("expire", "table", "--warehouse", "--before", "--keep")
def _expire(spark: SparkSession, args: Namespace) -> str:
    """Delete old forecasts for the valid times that newer cycles cover."""
    return f"rows deleted: {retention.expire_cycles(_get_warehouse(spark, args), args.table, args.before, args.keep)}"


@_register_command(
    "watch",
    "dataset",
    "--lake",
    "--warehouse",
    "--checkpoint-dir",
    "--region",
    "--every",
)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Follow the lake folder, loading a dataset's new and overwritten files."""
    stores = (Lake(spark, args.lake), _get_warehouse(spark, args))
    regions = args.region or STORED_REGIONS
    ingest.watch_lake(
        *stores, args.checkpoint_dir, args.dataset, regions, args.every
    ).awaitTermination()


@_register_command(
    "stream", "stream", "--input", "--checkpoint-dir", "--warehouse", "--every"
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Follow a folder of lake writes (ingest, arrivals) or of forecast rows (best)."""
    start_query, schema = {
        "ingest": (ingest.start_ingest, SCHEMAS["lake_writes"]),
        "arrivals": (monitors.start_arrival_status, SCHEMAS["lake_writes"]),
        "best": (monitors.start_best_forecasts, to_ddl(FORECAST_COLUMNS)),
    }[args.stream]
    stream_df = spark.readStream.schema(schema).parquet(args.input)
    start_query(
        _get_warehouse(spark, args), stream_df, args.checkpoint_dir, every=args.every
    ).awaitTermination()


@_register_command("sql", "statement", "--warehouse", *_PARAMETER_OPTIONS, "--output")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement that reads or changes the tables."""
    return _get_warehouse(spark, args).query(args.statement, _get_parameters(args))


@_register_command("delete", "table", "condition", "--warehouse", *_PARAMETER_OPTIONS)
def _delete(spark: SparkSession, args: Namespace) -> str:
    """Delete the rows that match a condition."""
    return f"rows deleted: {_get_warehouse(spark, args).delete_where(args.table, args.condition, _get_parameters(args))}"


@_register_command(
    "update", "table", "condition", "--set", "--warehouse", *_PARAMETER_OPTIONS
)
def _update(spark: SparkSession, args: Namespace) -> str:
    """Set columns on the rows that match a condition."""
    num_updated = _get_warehouse(spark, args).update_where(
        args.table, dict(args.set), args.condition, _get_parameters(args)
    )
    return f"rows updated: {num_updated}"


@_register_command("compact", "table", "--warehouse")
def _compact(spark: SparkSession, args: Namespace) -> str:
    """Rewrite a table's small and unordered files by run date and object."""
    return f"files replaced: {_get_warehouse(spark, args).compact(args.table)}"


@_register_command("tables", "--warehouse", "--drop")
def _list_tables(spark: SparkSession, args: Namespace) -> str:
    """List the tables, after dropping any that are named."""
    return "\n".join(_get_warehouse(spark, args).drop_tables(args.drop))


@_register_command(
    "select", "table", "--warehouse", "--metric", "--region", "--strict", "--output"
)
def _select(spark: SparkSession, args: Namespace) -> DataFrame:
    """Select the best forecast per region and valid time."""
    return select_forecast(
        _get_warehouse(spark, args).read(args.table),
        args.metric,
        args.region,
        strict=args.strict,
    )


@_register_command(
    "map",
    "table",
    "--warehouse",
    "--shapes",
    "--export-dir",
    "--metric",
    "--region",
    *_STYLE_OPTIONS,
    "--strict",
)
def _map(spark: SparkSession, args: Namespace) -> str:
    """Export the map of a forecast table, and print its folder."""
    inputs = _get_warehouse(spark, args).read(args.table), spark.read.parquet(
        args.shapes
    )
    style = forecast_map.MapStyle(
        args.color, args.vmin, args.vmax, args.symmetric, clip=not args.no_clip
    )
    options = {
        "style": style,
        "size": args.size,
        "tolerate": args.tolerate,
        "strict": args.strict,
    }
    return forecast_map.export_forecast_map(
        *inputs, args.export_dir, args.metric, args.region, **options
    )


@_register_command("validate", "--input", "--metric", "--strict", "--output")
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check preselected grids against the rules for mapping."""
    return validate(
        normalize(spark.read.parquet(args.input), args.metric), strict=args.strict
    )


@_register_command(
    "map-grids",
    "--input",
    "--requests",
    "--shapes",
    "--export-dir",
    "--metric",
    "--output",
)
def _map_grids(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the requested maps of preselected grids."""
    requests_df, grids_df, shapes_df = map(
        spark.read.parquet, (args.requests, args.input, args.shapes)
    )
    return maps.export_grid_maps(
        requests_df,
        materialize_cells(grids_df, args.metric),
        shapes_df,
        args.export_dir,
    )


@_register_command(
    "boundaries",
    "outline",
    "--shapes",
    "--features",
    "--lines",
    "--export-dir",
    "--city",
    "--strict",
)
def _build_boundaries(spark: SparkSession, args: Namespace) -> None:
    """Build a region's boundary layers."""
    shapes_df = spark.read.parquet(args.shapes)
    if args.outline == "europe":
        boundaries.build_europe(shapes_df, args.export_dir)
    elif args.features:
        features_df = geojson.features(
            geojson.parse_collections(geojson.read_geojson_files(spark, args.features))
        )
        lines_df = spark.read.parquet(args.lines) if args.lines else None
        boundaries.build_us(
            shapes_df,
            features_df,
            args.export_dir,
            args.city,
            lines=lines_df,
            strict=args.strict,
        )
    else:
        raise ValueError("The us48 layers need --features.")


@_register_command("query", "name", "--data-dir", "--output")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return all_queries()[args.name](spark, args.data_dir)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand. On invalid input or a missing file, print the error and exit with code 1."""
    parser = argparse.ArgumentParser(
        prog="isopleth", description="Land, load, select and map weather forecasts."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result = args.command(spark or build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"isopleth: {error}\n")
    if isinstance(result, str):
        print(result)
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _get_parameters(args: Namespace) -> Parameters:
    if args.param and args.named:
        raise ValueError("Bind values by position or by name, not both.")
    return dict(args.named) or args.param


def _create_runs_df(spark: SparkSession, args: Namespace, job: str) -> DataFrame:
    if args.runs:
        runs_df = spark.read.parquet(args.runs)
        return runs_df.filter(runs_df.bucket == args.bucket) if args.bucket else runs_df
    if not args.bucket:
        raise ValueError("Give --runs or --bucket.")
    now = datetime.now(UTC)
    return spark.createDataFrame(
        [(0, job, args.bucket, now, None, now)], SCHEMAS["ingest_runs"]
    )
