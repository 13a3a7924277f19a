"""Exports: several tables that are published together and replace an earlier export whole.

Each export goes to a new subfolder, and a small ``CURRENT`` file is switched to name it once everything is
written. Readers see the old export or the new one, never a mixture, and a failed job leaves the old one in use.
"""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from isopleth.scratch import qualify_path
from isopleth.session import run_concurrently
from isopleth.sources import files

POINTER_FILE = "CURRENT"


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def write_export(
    folder: str,
    parts: Mapping[str, DataFrame],
    write: Callable[[DataFrame, str], None] = _write_parquet,
) -> None:
    """Write each of ``parts`` under its name and publish them as the current export in ``folder``."""
    spark = next(iter(parts.values())).sparkSession
    folder = qualify_path(spark, folder)
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    run_concurrently(
        spark,
        *(
            partial(write, df, f"{folder}/{version}/{name}")
            for name, df in parts.items()
        ),
    )
    files.replace_file(f"{folder}/{POINTER_FILE}", [version.encode()])


def export_path(spark: SparkSession, folder: str, part: str) -> str:
    """Return the path to a part of the current export in ``folder``."""
    folder = qualify_path(spark, folder)
    if not (version := files.read_text(f"{folder}/{POINTER_FILE}")):
        raise FileNotFoundError(f"No export has been published in {folder}.")
    path = f"{folder}/{version}/{part}"
    if not files.list_folder(path):
        raise FileNotFoundError(f"The export in {folder} has no part {part!r}.")
    return path


def read_export(spark: SparkSession, folder: str, part: str) -> DataFrame:
    """Read a Parquet part of the current export in ``folder``."""
    return spark.read.parquet(export_path(spark, folder, part))
