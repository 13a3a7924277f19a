"""Boundary layers: named sets of polygons, lines or places, stored as gzipped JSON with one path per line."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from isopleth.sources import files
from isopleth.sources.exports import export_path, write_export
from isopleth.sources.tables import to_ddl

PATH_COLUMNS = {
    "file_id": "bigint",
    "feature_no": "int",
    "piece_no": "int",
    "path_no": "int",
    "name": "string",
    "xs": "array<double>",
    "ys": "array<double>",
}

_EXPORT_PART = "layers"
# Lists the data files that were written, and is published alongside them.
_MANIFEST_FILE = "_contents.json"
_VALID_PATH_CONDITION = """
    piece_no IS NOT NULL AND path_no IS NOT NULL AND array_size(xs) = array_size(ys)
    AND array_size(array_compact(xs || ys)) = 2 * array_size(xs)"""


def write_layers(folder: str, paths_df: DataFrame) -> None:
    """Overwrite all layers in ``folder`` with rows of ``layer``, ``piece_no``, ``path_no`` and ``path``.

    The ``file_id``, ``feature_no`` and ``name`` columns are also written if present.
    """
    flattened_df = paths_df.selectExpr("*", "path.x AS xs", "path.y AS ys")
    output_df = flattened_df.select(
        "layer", *(name for name in PATH_COLUMNS if name in flattened_df.columns)
    )
    write_export(folder, {_EXPORT_PART: output_df}, _write_json)


def list_layers(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the layers in ``folder``."""
    return [
        name.removeprefix("layer=")
        for name in files.list_subfolders(export_path(spark, folder, _EXPORT_PART))
    ]


def read_layers(
    spark: SparkSession, folder: str, layers: Sequence[str] | None = None
) -> DataFrame:
    """Read the given layers (default: all) as ``PATH_COLUMNS`` and ``layer``.

    A missing or empty layer or file raises immediately. A malformed line fails the job that reads it.
    """
    root = export_path(spark, folder, _EXPORT_PART)
    available_layers = list_layers(spark, folder)
    expected_files = json.loads(
        files.read_text(f"{root}/{_MANIFEST_FILE}") or f'["{_MANIFEST_FILE}"]'
    )
    if missing_files := sorted(
        set(expected_files) - files.list_folder(root, recursive=True).keys()
    ):
        raise FileNotFoundError(
            f"The boundary layers in {folder} lack the files {missing_files}."
        )
    if missing_layers := sorted(set(layers or ()).difference(available_layers)):
        raise FileNotFoundError(f"No boundary layers {missing_layers} in {folder}.")
    layer_dfs = [
        _read_layer(spark, root, layer) for layer in layers or available_layers
    ]
    if not layer_dfs:
        return spark.createDataFrame([], to_ddl(PATH_COLUMNS | {"layer": "string"}))
    validation_sql = f"if({_VALID_PATH_CONDITION}, true, raise_error('Malformed path in boundary layer ' || layer))"
    return reduce(DataFrame.union, layer_dfs).filter(validation_sql)


def _write_json(rows: DataFrame, path: str) -> None:
    rows.write.partitionBy("layer").json(path, compression="gzip")
    data_files = sorted(
        name
        for name in files.list_folder(path, recursive=True)
        if name.endswith(".json.gz")
    )
    files.replace_file(f"{path}/{_MANIFEST_FILE}", [json.dumps(data_files).encode()])


def _read_layer(spark: SparkSession, root: str, layer: str) -> DataFrame:
    folder = f"{root}/layer={layer}"
    paths_df = spark.read.schema(to_ddl(PATH_COLUMNS)).json(folder, mode="FAILFAST")
    if (
        any(entry.size == 0 for entry in files.list_folder(folder).values())
        or paths_df.isEmpty()
    ):
        raise ValueError(f"Boundary layer {layer!r} is empty, or one of its files is.")
    return paths_df.withColumn("layer", lit(layer))
