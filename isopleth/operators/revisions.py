"""Compare two versions of the same objects cell by cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from isopleth.functions import quoted
from isopleth.functions.readings import finite_or_null


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str], value_col: str | None
) -> DataFrame:
    """Summarise the differences between ``old_df`` and ``new_df`` for each ``db_path``.

    Returns ``stored_rows``, ``fresh_rows``, ``cells_added``, ``cells_removed``, ``cells_changed`` and
    ``largest_change``. Cells are identified by ``key_cols``, with null-safe matching. A cell in both versions counts as
    changed if the min or max of its finite ``value_col`` values differs, or if only one version has finite values.
    ``largest_change`` is the largest absolute change in any cell's min or max, or null if no cell has values in both.

    The versions are unioned and aggregated instead of joined, so duplicate rows don't fan out and a very large object
    is partitioned across tasks by cell.
    """
    finite_value = (
        lit(None).cast("double")
        if value_col is None
        else finite_or_null(col(quoted(value_col)))
    )

    def tag_version(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            "db_path",
            *map(quoted, key_cols),
            lit(1).alias(f"{tag}_row"),
            finite_value.alias(tag),
        )

    combined = tag_version(old_df, "_old").unionByName(
        tag_version(new_df, "_new"), allowMissingColumns=True
    )
    cell_diffs = combined.groupBy("db_path", *map(quoted, key_cols)).agg(
        expr("count(_old_row) AS _before"),
        expr("count(_new_row) AS _after"),
        expr("NOT (min(_old) <=> min(_new) AND max(_old) <=> max(_new)) AS _differs"),
        expr(
            "greatest(abs(min(_new) - min(_old)), abs(max(_new) - max(_old))) AS _change"
        ),
    )
    return cell_diffs.groupBy("db_path").agg(
        expr("sum(_before) AS stored_rows"),
        expr("sum(_after) AS fresh_rows"),
        expr("count_if(_before = 0) AS cells_added"),
        expr("count_if(_after = 0) AS cells_removed"),
        expr("count_if(_before > 0 AND _after > 0 AND _differs) AS cells_changed"),
        expr("max(_change) AS largest_change"),
    )
