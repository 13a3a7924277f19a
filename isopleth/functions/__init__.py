"""Column expressions that use only Spark built-in functions and are independent of the session time zone."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, from_json, lit, try_element_at

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape ``text`` as a single-line SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding the JVM call that ``F.lit`` makes per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(mapping: dict, key: Column) -> Column:
    """Look up ``key`` in a small constant ``mapping``, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for entry in mapping.items() for item in entry)), key
    )
