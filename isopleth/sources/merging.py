"""SQL ``MERGE INTO`` semantics implemented with DataFrame joins.

The source is first materialized with row IDs, so it is evaluated once and its size is known. A single scan of the
target then finds both the affected files and the matched source rows. With a small source that scan shuffles only the
matches. Rows to insert are always found by an anti-join on row ID, which avoids key skew.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when
from pyspark.sql.types import StructField, StructType

from isopleth.functions import quoted
from isopleth.scratch import broadcast_if_small, materialized
from isopleth.session import enable_skew_join_optimization
from isopleth.sources.table_files import FILE_COLUMN

# The index of the clause that applies to a row; null if none does.
CLAUSE_COLUMN = "_clause"

_TABLE_ROW = "_table_row"
_SOURCE_ROW = "_source_row"


class AmbiguousMergeError(ValueError):
    """Multiple source rows match the same target row. The table is left unchanged."""


class MergeClause(NamedTuple):
    """A ``WHEN`` clause: if ``condition`` is true or omitted, assign ``values``, or delete the row if ``values`` is None."""

    values: Mapping[str, Any] | None
    condition: Column | None = None


@dataclass(frozen=True)
class Merge:
    """A merge specification: the ``source``, the join condition ``on`` and the clauses to apply.

    ``matched``, ``new`` and ``unmatched`` hold the ``WHEN MATCHED``, ``WHEN NOT MATCHED`` and
    ``WHEN NOT MATCHED BY SOURCE`` clauses. Each row uses the first applicable clause; if none applies, a target row is
    left unchanged and a source row is not inserted. Expressions are evaluated against pre-merge values and reference
    the target and source by their aliases.
    """

    source: DataFrame
    on: Column
    matched: Sequence[MergeClause] = ()
    new: Sequence[MergeClause] = ()
    unmatched: Sequence[MergeClause] = ()
    table_alias: str = "target"
    source_alias: str = "source"

    @property
    def assigned(self) -> list[str]:
        """The columns assigned by any clause."""
        return [
            name
            for clause in (*self.matched, *self.new, *self.unmatched)
            for name in clause.values or ()
        ]

    @contextmanager
    def stored(self) -> Iterator[Self]:
        """Yield a copy of this merge with its source materialized for the block, which all other methods require."""
        with materialized(
            self.source.withColumn(_SOURCE_ROW, monotonically_increasing_id()), "source"
        ) as source_df:
            enable_skew_join_optimization(source_df.sparkSession)
            yield replace(self, source=source_df.alias(self.source_alias))

    @contextmanager
    def meetings(self, target_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize and yield ``FILE_COLUMN`` and ``CLAUSE_COLUMN`` for the target rows that are matched or modified."""
        joined_df = self._joined(
            target_df.withColumn(_TABLE_ROW, monotonically_increasing_id())
        )
        affected_df = joined_df.filter(
            f"{_SOURCE_ROW} IS NOT NULL OR {CLAUSE_COLUMN} IS NOT NULL"
        )
        if self.matched or self.unmatched:
            agg_exprs = (
                F.max(name).alias(name) for name in (_SOURCE_ROW, CLAUSE_COLUMN)
            )
            matches_df = affected_df.groupBy(FILE_COLUMN, _TABLE_ROW).agg(
                *agg_exprs, count("*").alias("partners")
            )
        else:
            matches_df = affected_df.selectExpr(
                FILE_COLUMN, _SOURCE_ROW, CLAUSE_COLUMN, "1 AS partners"
            ).distinct()
        with materialized(matches_df, "meetings") as materialized_df:
            if not materialized_df.filter("partners > 1").isEmpty():
                raise AmbiguousMergeError(
                    "Several source rows match one row of the table. Keep one for each key."
                )
            yield materialized_df

    def changed(self, target_df: DataFrame, schema: StructType) -> DataFrame:
        """Apply the update and delete clauses to the target rows, returning the result in the given ``schema``."""
        clauses = [*self.matched, *self.unmatched]
        delete_indices = [
            index for index, clause in enumerate(clauses) if clause.values is None
        ]
        retained_df = self._joined(target_df).filter(
            col(CLAUSE_COLUMN).isNull() | ~col(CLAUSE_COLUMN).isin(delete_indices)
        )
        return retained_df.select(
            *(
                _value(
                    field,
                    clauses,
                    col(f"{quoted(self.table_alias)}.{quoted(field.name)}"),
                )
                for field in schema
            )
        )

    def inserted(self, matches_df: DataFrame, schema: StructType) -> DataFrame:
        """Build the rows to insert from unmatched source rows. Columns that a clause omits are null."""
        unmatched_source_df = self.source.join(
            matches_df.select(_SOURCE_ROW).distinct(), _SOURCE_ROW, "left_anti"
        )
        inserts_df = unmatched_source_df.withColumn(
            CLAUSE_COLUMN, _first_matching_clause(self.new)
        ).filter(col(CLAUSE_COLUMN).isNotNull())
        return inserts_df.select(
            *(_value(field, self.new, lit(None)) for field in schema)
        )

    def _joined(self, target_df: DataFrame) -> DataFrame:
        joined_df = target_df.alias(self.table_alias).join(
            broadcast_if_small(self.source), self.on, "left"
        )
        clause_index = when(
            col(_SOURCE_ROW).isNotNull(), _first_matching_clause(self.matched)
        )
        return joined_df.select(
            "*",
            clause_index.otherwise(
                _first_matching_clause(self.unmatched, len(self.matched))
            ).alias(CLAUSE_COLUMN),
        )


def _first_matching_clause(clauses: Sequence[MergeClause], start: int = 0) -> Column:
    conditions = [
        lit(True) if clause.condition is None else clause.condition
        for clause in clauses
    ]
    return _build_case_when(
        [(condition, lit(index)) for index, condition in enumerate(conditions, start)],
        lit(None).cast("int"),
    )


def _value(
    field: StructField, clauses: Sequence[MergeClause], default: Column
) -> Column:
    branches = [
        (col(CLAUSE_COLUMN) == index, lit(value).cast(field.dataType))
        for index, clause in enumerate(clauses)
        for name, value in (clause.values or {}).items()
        if name.lower() == field.name.lower()
    ]
    return _build_case_when(branches, default.cast(field.dataType)).alias(field.name)


def _build_case_when(
    branches: Sequence[tuple[Column, Column]], default: Column
) -> Column:
    return reduce(
        lambda acc, branch: when(*branch).otherwise(acc), reversed(branches), default
    )
