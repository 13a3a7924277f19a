"""Column expressions for object keys and content: dataset, lead month, lineage paths and file markers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from isopleth.datasets import DATASETS, HOURLY_PREFIX_FORMAT, SEASONAL_PREFIX, Dataset
from isopleth.functions import ColumnOrName, column

# Magic bytes at the start and end of a GRIB forecast file.
START_MARKER = b"GRIB"
END_MARKER = b"7777"

STEP_HOURS = (24, 48, 72)


def hourly_key(
    forecast_type: ColumnOrName, run_date: ColumnOrName, cycle: ColumnOrName
) -> Column:
    """Build the hourly object key for a forecast type, YYYYMMDD date and cycle hour."""
    steps = "-".join(f"{step:03d}" for step in STEP_HOURS)
    key_format = (
        f"{HOURLY_PREFIX_FORMAT}/date=%s/cycle=%02d/steps={steps}/forecast.grib2"
    )
    return format_string(key_format, forecast_type, run_date, cycle)


def seasonal_key(run_date: ColumnOrName, lead: ColumnOrName) -> Column:
    """Build the seasonal object key for a YYYYMM01 date and lead month."""
    return format_string(
        f"{SEASONAL_PREFIX}/date=%s/fcmonth=%02d/forecast.grib", run_date, lead
    )


def is_forecast_file(key: ColumnOrName) -> Column:
    """Check whether a key ends with ``.grib`` or ``.grib2``, ignoring case."""
    return column(key).rlike(r"(?i)\.grib2?\z")


def is_dataset_file(dataset: Dataset, key: ColumnOrName) -> Column:
    """Check whether a key refers to a forecast file under the dataset prefix."""
    return column(key).startswith(f"{dataset.prefix}/") & is_forecast_file(key)


def has_date_partition(dataset: Dataset, key: ColumnOrName) -> Column:
    """Check for a date partition directly under the dataset prefix, to exclude backups and other misplaced files."""
    key = column(key)
    relative_key = substr(key, lit(len(dataset.prefix) + 2))
    return key.startswith(f"{dataset.prefix}/") & substring_index(
        relative_key, "/", 1
    ).contains("date")


def dataset_name(key: ColumnOrName) -> Column:
    """Return the name of the dataset whose path layout matches the key, or null."""
    return coalesce(
        *(
            when(has_date_partition(dataset, key), name)
            for name, dataset in DATASETS.items()
        )
    )


def key_validation_error(dataset: Dataset, key: ColumnOrName) -> Column:
    """Return the reason a file's key prevents loading, regardless of content, or null if the key is valid."""
    error = when(
        ~has_date_partition(dataset, key),
        "no date folder right below the dataset prefix",
    )
    return (
        error.when(lead_month(key).isNull(), "no lead month in the key")
        if dataset.monthly
        else error
    )


def partition_value(key: ColumnOrName, name: str) -> Column:
    """Extract the value of the first ``name=<value>`` path segment, or null if there is none."""
    return get(regexp_extract_all(key, lit(f"(?:^|/){name}=([^/]*)"), 1), 0)


def lead_month(path: ColumnOrName) -> Column:
    """Extract the lead month from the first full ``fcmonth=<digits>`` segment; null if missing or on int overflow."""
    return regexp_extract(path, r"(?:^|/)fcmonth=([0-9]+)(?:/|\z)", 1).try_cast("int")


def source_uri(
    bucket: ColumnOrName = "bucket", key: ColumnOrName = "object_key"
) -> Column:
    """Build an object's canonical URI for lineage columns, independent of where the lake is mounted."""
    return concat(lit("s3://"), bucket, lit("/"), key)


def db_path(uri: ColumnOrName, region: Column) -> Column:
    """Build the load key for an object and region by inserting the region after the URI's first ``param=`` segment."""
    return regexp_replace(
        uri, lit("(?s)^(.*?/param=[^/]+/)"), concat(lit("$1region="), region, lit("/"))
    )


def checksum(content: ColumnOrName) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return sha2(content, 256)


def has_start_marker(content: ColumnOrName) -> Column:
    """Check for the GRIB start marker, to distinguish forecast files from error pages."""
    return substring(content, 1, 4) == lit(START_MARKER)


def is_intact(content: ColumnOrName) -> Column:
    """Check for both the GRIB start and end markers, to detect truncated downloads."""
    return has_start_marker(content) & (substring(content, -4, 4) == lit(END_MARKER))
