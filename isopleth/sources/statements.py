"""Execute SQL statements against warehouse tables.

Spark parses a statement and evaluates its queries and expressions, but can't modify plain Parquet. Each statement type
in ``_COMMAND_HANDLERS`` is therefore translated into a single warehouse operation. Any other type raises an error that
names it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TYPE_CHECKING

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from isopleth.functions import quoted
from isopleth.sources.bound_sql import BoundSql, seq_to_list
from isopleth.sources.merging import Merge, MergeClause

if TYPE_CHECKING:
    from isopleth.sources.warehouse import Warehouse

# The column that flags the rows matched by an UPDATE or DELETE.
MATCH_COUNT_COLUMN = "_matches"

_SUPPORTED_STATEMENTS = (
    "queries, INSERT, UPDATE, DELETE, MERGE, TRUNCATE, CREATE and DROP TABLE, ADD, RENAME and DROP COLUMN, "
    "SHOW TABLES and DESCRIBE"
)
# Unsupported attributes of a parsed table or column definition, mapped to their SQL clause names.
_TABLE_CLAUSES = {
    "location": "LOCATION",
    "properties": "TBLPROPERTIES",
    "serde": "STORED AS",
    "collation": "DEFAULT COLLATION",
    "constraints": "A constraint",
}
_COLUMN_CLAUSES = {
    "defaultValue": "DEFAULT",
    "generationExpression": "GENERATED",
    "identityColumnSpec": "IDENTITY",
}


class UnsupportedStatementError(ValueError):
    """The statement is valid SQL but uses a feature that the warehouse does not support. Nothing was changed."""


def run_statement(warehouse: "Warehouse", sql: BoundSql) -> DataFrame:
    """Execute a statement and return its result set, or a single ``rows_changed`` row if it has none."""
    plan = sql.statement()
    if sql.is_query():
        return sql.rows(plan)
    executor = _StatementExecutor(warehouse, sql, plan)
    if plan.nodeName() == "UnresolvedWith":
        executor = _StatementExecutor(warehouse, sql, plan.child(), with_clause=plan)
        _raise_if_unsupported(
            plan.child().nodeName() != "InsertIntoStatement",
            f"WITH before {plan.child().nodeName()}",
        )
    node_name = executor.plan.nodeName()
    _raise_if_unsupported(
        node_name not in _COMMAND_HANDLERS,
        "An INSERT into several tables" if node_name == "Union" else node_name,
    )
    result = _COMMAND_HANDLERS[node_name](executor)
    if isinstance(result, DataFrame):
        return result
    return warehouse.spark.sql(f"SELECT {result or 0}L AS rows_changed")


@dataclass(frozen=True)
class _StatementExecutor:
    warehouse: "Warehouse"
    sql: BoundSql
    plan: JavaObject
    with_clause: JavaObject | None = None

    def insert(self) -> int:
        _raise_if_unsupported(
            self.plan.partitionSpec().nonEmpty(), "INSERT with PARTITION"
        )
        table = _table_name(self.plan.table())
        source_df = self._source()
        specified_columns = seq_to_list(self.plan.userSpecifiedCols())
        columns = (
            source_df.columns
            if self.plan.byName()
            else specified_columns or self.warehouse.columns(table)
        )
        if len(columns) != len(source_df.columns):
            raise ValueError(
                f"INSERT has {len(source_df.columns)} values in a row for {len(columns)} columns of {table!r}."
            )
        return self.warehouse.append(
            table, source_df.toDF(*columns), overwrite=self.plan.overwrite()
        )

    def update(self) -> int:
        condition = self.plan.condition()
        return self._edit(
            condition.get() if condition.isDefined() else None,
            seq_to_list(self.plan.assignments()),
        )

    def delete(self) -> int:
        return self._edit(self.plan.condition(), [])

    def merge(self) -> int:
        _raise_if_unsupported(
            self.plan.withSchemaEvolution(), "MERGE WITH SCHEMA EVOLUTION"
        )
        plan = self.sql.bound(self.plan)
        (table, target_alias), source_plan = (
            _name_and_alias(plan.targetTable()),
            plan.sourceTable(),
        )
        source_alias = (
            _alias(source_plan)
            if source_plan.nodeName() in ("SubqueryAlias", "UnresolvedRelation")
            else "_source"
        )

        def build_clause(action: JavaObject) -> MergeClause:
            condition = (
                self._in_merge(action.condition().get())
                if action.condition().isDefined()
                else None
            )
            if action.nodeName() == "DeleteAction":
                return MergeClause(None, condition)
            if action.nodeName().endswith("StarAction"):
                columns = self.warehouse.columns(table)
                return MergeClause(
                    {
                        column: col(f"{quoted(source_alias)}.{quoted(column)}")
                        for column in columns
                    },
                    condition,
                )
            assignments = seq_to_list(action.assignments())
            values = (self._in_merge(assignment.value()) for assignment in assignments)
            return MergeClause(
                dict(zip(_assigned_columns(assignments, target_alias), values)),
                condition,
            )

        action_groups = (
            plan.matchedActions(),
            plan.notMatchedActions(),
            plan.notMatchedBySourceActions(),
        )
        clause_groups = (
            [*map(build_clause, seq_to_list(actions))] for actions in action_groups
        )
        merge = Merge(
            self.sql.rows(source_plan),
            self._in_merge(plan.mergeCondition()),
            *clause_groups,
            target_alias,
            source_alias,
        )
        return self.warehouse.merge_into(table, merge)

    def truncate(self) -> int:
        table = _table_name(self.plan.table())
        df = self.warehouse.read(table)
        deleted_count = df.count()
        self.warehouse.replace(table, df.limit(0))
        return deleted_count

    def create(self) -> int:
        """Execute CREATE TABLE or REPLACE TABLE, from a query or from column definitions."""
        table = _table_name(self.plan.name())
        node_name = self.plan.nodeName()
        self._refuse_table_clauses()
        if node_name.startswith("Replace") and not self.plan.orCreate():
            self.warehouse.columns(table)
        if node_name.startswith("Create") and self.warehouse.exists(table):
            if self.plan.ignoreIfExists():
                return 0
            raise ValueError(f"There is a table {table!r} already.")
        return self.warehouse.replace(
            table,
            self._source() if node_name.endswith("AsSelect") else self._declared(),
        )

    def add_columns(self) -> None:
        table = _table_name(self.plan.table())
        new_columns = seq_to_list(self.plan.columnsToAdd())
        for column in new_columns:
            _raise_if_unsupported(
                column.path().nonEmpty() or column.position().nonEmpty(),
                "Adding a column but at the end",
            )
            _raise_if_unsupported(getattr(column, "default")().nonEmpty(), "DEFAULT")
        column_names = [
            *self.warehouse.columns(table),
            *(column.colName() for column in new_columns),
        ]
        if len({name.lower() for name in column_names}) < len(column_names):
            raise ValueError(f"Table {table!r} would have two columns of one name.")
        self.warehouse.ensure_table(
            table, {column.colName(): _column_type(column) for column in new_columns}
        )

    def rename_column(self) -> None:
        """Rename a column. All data files are rewritten because their columns are resolved by name."""
        table = _table_name(self.plan.table())
        old_name = self._known_column(table, self.plan.column())
        self.warehouse.replace(
            table,
            self.warehouse.read(table).withColumnRenamed(old_name, self.plan.newName()),
        )

    def drop_columns(self) -> None:
        """Drop columns. All data files are rewritten so that re-adding a column does not restore its old values."""
        table = _table_name(self.plan.table())
        if_exists = self.plan.ifExists()
        columns_to_drop = [
            self._known_column(table, column, if_exists)
            for column in seq_to_list(self.plan.columnsToDrop())
        ]
        remaining_df = self.warehouse.read(table).drop(*columns_to_drop)
        _raise_if_unsupported(not remaining_df.columns, "A table without columns")
        if remaining_df.columns != self.warehouse.columns(table):
            self.warehouse.replace(table, remaining_df)

    def drop(self) -> None:
        _raise_if_unsupported(self.plan.purge(), "PURGE")
        table = _table_name(self.plan.child())
        if self.warehouse.exists(table) or not self.plan.ifExists():
            self.warehouse.drop_tables([table])

    def show_tables(self) -> DataFrame:
        is_unfiltered = (
            self.plan.pattern().isEmpty()
            and self.plan.namespace().nodeName().startswith("CurrentNamespace")
        )
        _raise_if_unsupported(not is_unfiltered, "SHOW TABLES with FROM or LIKE")
        return self.warehouse.spark.createDataFrame(
            [(table,) for table in self.warehouse.tables()], "table_name string"
        )

    def describe(self) -> DataFrame:
        columns = self.warehouse.read(_table_name(self.plan.relation())).dtypes
        return self.warehouse.spark.createDataFrame(
            columns, "column_name string, column_type string"
        )

    def _edit(self, condition: JavaObject | None, assignments: list[JavaObject]) -> int:
        table, alias = _name_and_alias(self.plan.table())
        value_exprs = {
            f"_value{index}": self.sql.only_if(MATCH_COUNT_COLUMN, assignment.value())
            for index, assignment in enumerate(assignments)
        }
        columns = _assigned_columns(assignments, alias)

        def flag_matching_rows(df: DataFrame) -> DataFrame:
            if condition is None:
                return self.sql.with_columns(
                    df.withColumn(MATCH_COUNT_COLUMN, lit(True)), alias, value_exprs
                )
            return self.sql.with_columns(
                df, alias, {MATCH_COUNT_COLUMN: condition} | value_exprs
            )

        return self.warehouse.edit_marked(
            table, flag_matching_rows, dict(zip(columns, map(col, value_exprs))) or None
        )

    def _in_merge(self, expression: JavaObject) -> Column:
        _raise_if_unsupported(
            self.sql.has_subquery(expression), "A subquery in MERGE outside USING"
        )
        return self.sql.column(expression)

    def _known_column(
        self, table: str, field: JavaObject, allow_missing: bool = False
    ) -> str:
        name, *nested_parts = seq_to_list(field.name())
        _raise_if_unsupported(bool(nested_parts), "Changing a nested field")
        if not allow_missing and name.lower() not in map(
            str.lower, self.warehouse.columns(table)
        ):
            raise ValueError(f"Table {table!r} has no column {name!r}.")
        return name

    def _source(self) -> DataFrame:
        query = self.plan.query()
        return self.sql.rows(
            query
            if self.with_clause is None
            else self.with_clause.withNewChildInternal(query)
        )

    def _declared(self) -> DataFrame:
        """Return an empty DataFrame with the schema declared in the statement."""
        columns = seq_to_list(self.plan.columns())
        _raise_if_unsupported(not columns, "A table without columns")
        for column in columns:
            for attribute, clause in _COLUMN_CLAUSES.items():
                _raise_if_unsupported(getattr(column, attribute)().nonEmpty(), clause)
        null_exprs = (
            f"CAST(NULL AS {_column_type(column)}) AS {quoted(column.name())}"
            for column in columns
        )
        return self.warehouse.spark.range(0).selectExpr(*null_exprs)

    def _refuse_table_clauses(self) -> None:
        table_spec = self.plan.tableSpec()
        for attribute, clause in _TABLE_CLAUSES.items():
            _raise_if_unsupported(getattr(table_spec, attribute)().nonEmpty(), clause)
        _raise_if_unsupported(
            self.plan.partitioning().nonEmpty(), "PARTITIONED BY or CLUSTER BY"
        )
        _raise_if_unsupported(
            table_spec.optionExpression().options().nonEmpty(), "OPTIONS"
        )
        provider = (
            table_spec.provider().get()
            if table_spec.provider().nonEmpty()
            else "parquet"
        )
        _raise_if_unsupported(provider.lower() != "parquet", f"USING {provider}")


# The handler for each statement type, keyed by Spark's logical plan node name.
_COMMAND_HANDLERS: dict[str, Callable[[_StatementExecutor], DataFrame | int | None]] = {
    "InsertIntoStatement": _StatementExecutor.insert,
    "UpdateTable": _StatementExecutor.update,
    "DeleteFromTable": _StatementExecutor.delete,
    "MergeIntoTable": _StatementExecutor.merge,
    "TruncateTable": _StatementExecutor.truncate,
    "CreateTable": _StatementExecutor.create,
    "CreateTableAsSelect": _StatementExecutor.create,
    "ReplaceTable": _StatementExecutor.create,
    "ReplaceTableAsSelect": _StatementExecutor.create,
    "AddColumns": _StatementExecutor.add_columns,
    "RenameColumn": _StatementExecutor.rename_column,
    "DropColumns": _StatementExecutor.drop_columns,
    "DropTable": _StatementExecutor.drop,
    "ShowTables": _StatementExecutor.show_tables,
    "DescribeRelation": _StatementExecutor.describe,
}


def _raise_if_unsupported(is_unsupported: bool, feature: str) -> None:
    if is_unsupported:
        raise UnsupportedStatementError(
            f"{feature} is not supported. A warehouse runs {_SUPPORTED_STATEMENTS}."
        )


def _table_name(target: JavaObject) -> str:
    node_name = target.nodeName()
    _raise_if_unsupported(
        not node_name.startswith("Unresolved"), "A computed table name"
    )
    parts = seq_to_list(
        target.nameParts()
        if node_name == "UnresolvedIdentifier"
        else target.multipartIdentifier()
    )
    _raise_if_unsupported(len(parts) > 1, f"The qualified table name {'.'.join(parts)}")
    return parts[0]


def _alias(target: JavaObject) -> str:
    return (
        target.alias() if target.nodeName() == "SubqueryAlias" else _table_name(target)
    )


def _name_and_alias(target: JavaObject) -> tuple[str, str]:
    return _table_name(
        target.child() if target.nodeName() == "SubqueryAlias" else target
    ), _alias(target)


def _assigned_columns(assignments: list[JavaObject], alias: str) -> list[str]:
    columns = [_column_name(assignment.key(), alias) for assignment in assignments]
    if len(set(columns)) < len(columns):
        raise ValueError("The statement sets one column twice.")
    return columns


def _column_name(key: JavaObject, alias: str) -> str:
    *qualifiers, name = (part.lower() for part in seq_to_list(key.nameParts()))
    _raise_if_unsupported(
        qualifiers not in ([], [alias.lower()]), f"Setting the nested field {key.sql()}"
    )
    return name


def _column_type(column: JavaObject) -> str:
    """Return a column's SQL type. CHAR and VARCHAR map to unbounded strings, as in most analytical databases."""
    _raise_if_unsupported(not column.nullable(), "NOT NULL")
    sql_type = column.dataType().sql()
    return "string" if sql_type.startswith(("VARCHAR", "CHAR")) else sql_type
