"""Parse user SQL with Spark's parser and bind its tables and parameters.

Values are bound in the parsed plan. ``SparkSession.sql`` substitutes them into the text instead, so ``value-?`` with
a negative number comments out the rest of the line, including the WHERE clause.
"""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

Parameters = Sequence[Any] | Mapping[str, Any] | None

_temp_view_lock = threading.Lock()


class BoundSql:
    """SQL ``text`` that can reference ``tables`` by name, with ``?`` or ``:name`` markers bound to ``parameters``."""

    def __init__(
        self,
        spark: SparkSession,
        text: str,
        parameters: Parameters,
        tables: Mapping[str, DataFrame],
    ):
        self.spark = spark
        self.text = text
        self.parameters = parameters
        self.tables = tables
        self._parser = spark._jsparkSession.sessionState().sqlParser()

    def statement(self) -> JavaObject:
        """Parse the text as a single statement without resolving or executing it."""
        return self._parser.parsePlan(self.text)

    def expression(self) -> JavaObject:
        """Parse the text as a single expression."""
        return self._parser.parseExpression(self.text)

    def is_query(self) -> bool:
        """Return whether Spark parses the text as a query, meaning it is read-only."""
        try:
            self._parser.parseQuery(self.text)
        except ParseException:
            return False
        return True

    def rows(self, query: JavaObject) -> DataFrame:
        """Return a DataFrame for a parsed query, which must contain all of the text's parameter markers."""
        dataset_class = self._class("classic.Dataset")
        with _temp_view_lock, ExitStack() as stack:
            for name, df in self.tables.items():
                stack.enter_context(_temp_view(name, df))
            return DataFrame(
                dataset_class.ofRows(
                    self.spark._jsparkSession, self._with_values(query)
                ),
                self.spark,
            )

    def with_columns(
        self, rows: DataFrame, alias: str, expressions: Mapping[str, JavaObject]
    ) -> DataFrame:
        """Add parsed expressions as columns to ``rows``, which they reference as ``alias``.

        Together, the expressions must contain all of the text's parameter markers.
        """
        plan = rows.alias(alias)._jdf.queryExecution().analyzed()
        star = self._parser.parseExpression("*")
        for name, expression in expressions.items():
            aliased = self._parser.parseExpression(f"NULL AS {name}").withNewChildren(
                self._sequence([expression])
            )
            plan = self._class("catalyst.plans.logical.Project")(
                self._sequence([star, aliased]), plan
            )
        return self.rows(plan)

    def only_if(self, column: str, expression: JavaObject) -> JavaObject:
        """Wrap a parsed expression so it is evaluated only when ``column`` is true, and is null otherwise."""
        condition, null = map(self._parser.parseExpression, (column, "NULL"))
        return self._class("catalyst.expressions.If")(condition, expression, null)

    def bound(self, statement: JavaObject) -> JavaObject:
        """Bind the parameters in a parsed statement so its subtrees can be used independently."""
        return self._class("catalyst.analysis.BindParameters").apply(
            self._with_values(statement)
        )

    def column(self, expression: JavaObject) -> Column:
        """Convert an expression from a ``bound`` statement to a Column. The expression must not contain a subquery."""
        return Column(self._class("classic.ExpressionUtils").column(expression))

    def has_subquery(self, expression: JavaObject) -> bool:
        return self._class("catalyst.expressions.SubqueryExpression").hasSubquery(
            expression
        )

    def _with_values(self, query: JavaObject) -> JavaObject:
        if not self.parameters:
            return query
        by_name = isinstance(self.parameters, Mapping)
        raw_values = self.parameters.values() if by_name else self.parameters
        literals = (
            self.spark.range(0)
            .select(*map(lit, raw_values))
            ._jdf.queryExecution()
            .analyzed()
            .projectList()
        )
        values = self._sequence([aliased.child() for aliased in seq_to_list(literals)])
        if by_name:
            names = self._sequence(list(self.parameters))
            return self._class("catalyst.analysis.NameParameterizedQuery")(
                query, names, values
            )
        return self._class("catalyst.analysis.PosParameterizedQuery")(query, values)

    def _class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.spark.sql.{name}")

    def _sequence(self, items: list) -> JavaObject:
        return self.spark._jvm.PythonUtils.toSeq(items)


def seq_to_list(sequence: JavaObject) -> list:
    """Convert a Scala Seq from a parsed plan to a Python list."""
    return [sequence.apply(index) for index in range(sequence.size())]


@contextmanager
def _temp_view(name: str, rows: DataFrame) -> Iterator[None]:
    """Register ``rows`` as a temporary view. On exit, drop it or restore the temporary view it replaced."""
    spark = rows.sparkSession
    view_exists = (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    )
    previous_view = spark.table(name) if view_exists else None
    rows.createOrReplaceTempView(name)
    try:
        yield
    finally:
        if previous_view is None:
            spark.catalog.dropTempView(name)
        else:
            previous_view.createOrReplaceTempView(name)
