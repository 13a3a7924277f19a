"""Parse GeoJSON text into DataFrames of features and of single-part geometries (``pieces``): points, lines and polygons.

A part's ``paths`` are lists of ``(x, y)`` vertices: a polygon's rings, exterior first, or the single path of a line
or point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get_json_object

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Geometries can nest to any depth, so they are declared as strings and parsed later by `pieces`.
_COLLECTION_SCHEMA = "array<struct<features: array<string>, _sentinel: string>>"
_FEATURE_SCHEMA = (
    "properties struct<name: string, kind: string, ADM0_A3: string>, geometry string"
)
_GEOMETRY_SCHEMA = "type string, coordinates string, geometries array<string>"
_MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"

# Number of array levels to add to each geometry type to match a MultiPolygon's four.
_MISSING_NESTING_LEVELS = {
    "Point": 3,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 1,
    "Polygon": 1,
    "MultiPolygon": 0,
}


def read_geojson_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder or glob of GeoJSON files as ``file_id``, ``file_name`` and ``body``."""
    raw_df = spark.read.text(str(path), wholetext=True)
    return raw_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_name",
        "value AS body",
    )


def parse_collections(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``features`` into JSON strings, or report why it is unreadable in ``problem``.

    Spark's parser stops after the first JSON value and returns partial results on error. A sentinel is therefore
    appended to the body, and is parsed only if the whole body is one valid value. The sentinel is the body's own
    hash, so the input cannot spoof it.
    """
    parse_sql = f"""from_json('[' || body || ',{{"_sentinel":"' || digest || '"}}]', '{_COLLECTION_SCHEMA}', {_STRICT_JSON_OPTIONS})"""
    hashed_df = files_df.selectExpr(
        "*", r"body RLIKE r'\S' AS filled", "sha2(body, 256) AS digest"
    )
    documents_df = hashed_df.selectExpr(
        "*", f"explode(array({parse_sql})) AS documents"
    )
    is_valid_sql = "array_size(documents) = 2 AND get(documents, 1)._sentinel = digest"
    return documents_df.selectExpr(
        "file_id",
        "file_name",
        f"if({is_valid_sql}, documents[0].features, NULL) AS features",
        f"""CASE WHEN filled IS NOT TRUE THEN 'the file is empty'
                 WHEN ({is_valid_sql}) IS NOT TRUE THEN 'not one valid JSON object'
                 WHEN documents[0].features IS NULL THEN 'no readable list of features' END AS problem""",
    )


def features(collections_df: DataFrame) -> DataFrame:
    """Explode parsed collections into one row per feature, with ``feature_no``, properties and ``geometry`` JSON."""
    exploded_df = collections_df.selectExpr(
        "file_id", "posexplode(features) AS (feature_no, feature)"
    )
    fields_sql = f"inline(array(from_json({_rename_string_member_sql('feature', 'geometry')}, '{_FEATURE_SCHEMA}')))"
    parsed_df = exploded_df.selectExpr("file_id", "feature_no", fields_sql)
    return parsed_df.selectExpr(
        "file_id",
        "feature_no",
        "properties.name",
        "properties.kind",
        "properties.ADM0_A3 AS adm0_a3",
        "geometry",
    )


def describe_geometry(df: DataFrame) -> DataFrame:
    """Add the ``geometry_type`` and ``vertex_count`` of each row's ``geometry``."""
    vertex_count_sql = f"size(flatten(flatten({_geometry_parts_sql()}.paths)))"
    return df.withColumns(
        {
            "geometry_type": get_json_object("geometry", "$.type"),
            "vertex_count": expr(vertex_count_sql),
        }
    )


def pieces(df: DataFrame, keep: Sequence[str], *shapes: str) -> DataFrame:
    """Explode each ``geometry`` into its non-empty parts, with ``piece_no``, ``shape``, ``paths`` and the ``keep`` columns.

    ``shape`` is ``Point``, ``LineString`` or ``Polygon``. The optional ``shapes`` filter is applied after numbering.
    """
    exploded_df = df.selectExpr(
        *keep, f"posexplode({_geometry_parts_sql()}) AS (piece_no, piece)"
    )
    parts_df = exploded_df.select(*keep, "piece_no", "piece.*")
    return parts_df.filter(col("shape").isin(*shapes)) if shapes else parts_df


def _rename_string_member_sql(json_column: str, member: str) -> str:
    """Build SQL that renames ``member`` in a JSON column wherever its value is a string.

    Spark returns an object as its JSON text and a string without its quotes, so the two would be indistinguishable.
    """
    return rf"""regexp_replace({json_column}, r'"{member}"(?=\s*:\s*")', '"quoted_{member}"')"""


def _flatten_geometries_sql() -> str:
    """Build SQL that flattens all collections in ``geometry``. Each ``geometries`` array can add a nesting level."""
    members_sql = f"transform(coalesce(g.geometries, array()), text -> from_json(text, '{_GEOMETRY_SCHEMA}'))"
    return f"""aggregate(
        array_repeat(0, coalesce(regexp_count(geometry, 'geometries'), 0)),
        array(from_json({_rename_string_member_sql('geometry', 'coordinates')}, '{_GEOMETRY_SCHEMA}', {_STRICT_JSON_OPTIONS})),
        (found, level) -> flatten(transform(found, g -> if(g.type = 'GeometryCollection', {members_sql}, array(g)))))"""


def _geometry_parts_sql() -> str:
    """Build SQL for the array of non-empty parts in ``geometry``."""
    padding_cases_sql = " ".join(
        f"WHEN '{geometry_type}' THEN '{'[' * levels}' || leaf.coordinates || '{']' * levels}'"
        for geometry_type, levels in _MISSING_NESTING_LEVELS.items()
    )
    leaf_parts_sql = f"""flatten(transform(array_compact(array(from_json(CASE leaf.type {padding_cases_sql} END, '{_MULTIPOLYGON_SCHEMA}'))), nested ->
        CASE leaf.type WHEN 'MultiPoint' THEN transform(nested[0][0], position -> array(array(position)))
                       WHEN 'MultiLineString' THEN transform(nested[0], line -> array(line))
                       ELSE nested END))"""
    positions_sql = (
        "filter(coalesce(path, array()), p -> get(p, 0) + get(p, 1) IS NOT NULL)"
    )
    paths_sql = f"transform(part, path -> transform({positions_sql}, p -> named_struct('x', p[0], 'y', p[1])))"
    part_struct_sql = (
        f"named_struct('shape', replace(leaf.type, 'Multi'), 'paths', {paths_sql})"
    )
    all_parts_sql = f"flatten(transform({_flatten_geometries_sql()}, leaf -> transform(coalesce({leaf_parts_sql}, array()), part -> {part_struct_sql})))"
    return f"filter({all_parts_sql}, piece -> array_size(get(piece.paths, 0)) > 0)"
