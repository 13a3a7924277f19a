"""Compare DML and DDL results with DuckDB running the same statements."""

import math

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from isopleth.sources.statements import UnsupportedStatementError
from isopleth.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, values

INITIAL_TABLE = pa.table(
    {
        "datadate": pa.array([1, 1, 2, 2, None], pa.int32()),
        "value": [0.0, 2.0, 4.0, 4.0, None],
        "units": ["K", "°C", "°C", "°C", None],
        "db_path": ["a", "b", "c", "c", None],
    }
)
DML_STATEMENTS = [
    ("UPDATE t SET value = value + ?, units = ? WHERE units = ?", [273.15, "K", "°C"]),
    ("UPDATE t SET value = value-? WHERE db_path = ?", [-5, "b"]),
    ("UPDATE t SET value = 8 / value WHERE value != 0", None),
    (
        "CREATE TABLE old AS SELECT * FROM t WHERE datadate < :day OR :day IS NULL",
        {"day": 2},
    ),
    ("DELETE FROM t WHERE db_path IN (SELECT db_path FROM old WHERE value > ?)", [0]),
    (
        "INSERT INTO old (db_path, VALUE) VALUES (?, ?), ('?', NULL)",
        ["x'); DROP TABLE t; --", math.inf],
    ),
    (
        "WITH one AS (SELECT ? AS units, 9 AS datadate) INSERT INTO old BY NAME SELECT * FROM one",
        ["mm"],
    ),
    ("INSERT INTO t SELECT * FROM t", None),
    (
        "UPDATE t x SET units = db_path, db_path = units WHERE EXISTS (SELECT 1 FROM old WHERE units = x.units)",
        None,
    ),
    ("UPDATE old SET datadate = (SELECT max(datadate) FROM old) + 1", None),
    ("ALTER TABLE old ADD COLUMN note VARCHAR(3)", None),
    ("CREATE TABLE IF NOT EXISTS old (n INT)", None),
    ("CREATE TABLE counts (n BIGINT, label VARCHAR(9))", None),
    ("insert into COUNTS select count(*), units from t group by units;", None),
    ("ALTER TABLE old RENAME COLUMN db_path TO source_uri", None),
    ("ALTER TABLE old DROP COLUMN units", None),
    ("ALTER TABLE old DROP COLUMN IF EXISTS units", None),
    ("ALTER TABLE old ADD COLUMN units INT", None),
    ("CREATE OR REPLACE TABLE t AS SELECT value FROM t", None),
    ("DELETE FROM old", None),
    ("TRUNCATE TABLE counts", None),
    ("DROP TABLE t", None),
    ("DROP TABLE IF EXISTS t", None),
]


@pytest.fixture(scope="module")
def unchanging(spark) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.replace("t", INITIAL_TABLE)
    return warehouse


def state(warehouse: Warehouse) -> dict[str, str]:
    return {name: warehouse.version(name) for name in warehouse.tables()}


def test_statement_results_match_duckdb(spark, warehouse):
    warehouse.replace("t", INITIAL_TABLE)
    with duckdb.connect() as connection:
        connection.from_arrow(INITIAL_TABLE).create("t")
        for statement, parameters in DML_STATEMENTS:
            expected_counts = connection.execute(
                statement.replace(":day", "$day"), parameters
            ).fetchall()
            assert values(warehouse.query(statement, parameters)) == [
                expected_counts[0][0] if expected_counts else 0
            ], statement
            reopened = Warehouse(spark, warehouse.location)
            assert reopened.tables() == sorted(
                name for (name,) in connection.execute("SHOW TABLES").fetchall()
            )
            for name in reopened.tables():
                assert_rows_equal(
                    reopened.read(name), pa.table(connection.table(name)).to_pylist()
                )


def test_tables_can_be_listed_and_described(unchanging):
    assert values(unchanging.query("SHOW TABLES")) == ["t"]
    assert_rows_equal(unchanging.query("DESCRIBE t"), unchanging.read("t").dtypes)


def test_negative_parameter_is_not_parsed_as_comment(unchanging):
    assert values(
        unchanging.query("SELECT value-? FROM t WHERE db_path = ?", [-1, "b"])
    ) == [3]
    assert values(
        unchanging.query(
            "SELECT value FROM t WHERE array_contains(:some, db_path)", {"some": ["b"]}
        )
    ) == [2]


@pytest.mark.parametrize(
    ("statement", "named"),
    [
        (
            "MERGE WITH SCHEMA EVOLUTION INTO t USING t u ON false WHEN MATCHED THEN DELETE",
            "SCHEMA EVOLUTION",
        ),
        (
            "MERGE INTO t USING t u ON u.value IN (SELECT value FROM t) WHEN MATCHED THEN DELETE",
            "subquery",
        ),
        (
            "ALTER TABLE t DROP COLUMNS (datadate, value, units, db_path)",
            "without columns",
        ),
        ("ALTER TABLE t RENAME TO u", "RenameTable"),
        ("ALTER TABLE t ADD COLUMN n INT DEFAULT 1", "DEFAULT"),
        ("ALTER TABLE t ADD COLUMN n INT FIRST", "at the end"),
        ("CREATE VIEW v AS SELECT 1", "CreateView"),
        ("CREATE TABLE u (n INT NOT NULL)", "NOT NULL"),
        ("CREATE TABLE u (n INT DEFAULT 1)", "DEFAULT"),
        ("CREATE TABLE u USING csv AS SELECT 1 AS n", "USING csv"),
        ("CREATE TABLE u LOCATION '/elsewhere' AS SELECT 1 AS n", "LOCATION"),
        ("CREATE TABLE u PARTITIONED BY (units) AS SELECT * FROM t", "PARTITIONED BY"),
        ("INSERT INTO t PARTITION (datadate = 1) VALUES (1, 'K', 'a')", "PARTITION"),
        (
            "INSERT OVERWRITE DIRECTORY '/elsewhere' USING parquet SELECT * FROM t",
            "InsertIntoDir",
        ),
        ("FROM t INSERT INTO t SELECT * INSERT INTO t SELECT *", "several tables"),
        ("DROP TABLE other.t", "other.t"),
        ("DROP TABLE IDENTIFIER('t')", "computed table name"),
        ("DROP TABLE t PURGE", "PURGE"),
        ("DROP VIEW t", "DropView"),
        ("EXECUTE IMMEDIATE 'DROP TABLE t'", "ExecuteImmediate"),
        ("BEGIN DROP TABLE t; END", "CompoundBody"),
        ("SET spark.sql.ansi.enabled = false", "SetCommand"),
    ],
)
def test_unsupported_statement_raises_descriptive_error(unchanging, statement, named):
    versions_before = state(unchanging)
    with pytest.raises(UnsupportedStatementError, match=named):
        unchanging.query(statement)
    assert state(unchanging) == versions_before


@pytest.mark.parametrize(
    "statement",
    [
        "DELETE FROM t; DROP TABLE t",
        "DELETE FROM absent",
        "DELETE FROM t WHERE colour = 1",
        "DELETE FROM t WHERE units = ?",
        "UPDATE t SET colour = 1",
        "UPDATE t SET value = 1, VALUE = 2",
        "UPDATE t SET datadate = units",
        "INSERT INTO t VALUES (1)",
        "INSERT INTO t (value, value) VALUES (1, 2)",
        "INSERT INTO t (value) SELECT 1 / value FROM t",
        "CREATE TABLE t AS SELECT 1 AS n",
        "CREATE TABLE u AS SELECT 1 / value AS n FROM t",
        "REPLACE TABLE u AS SELECT 1 AS n",
        "ALTER TABLE t ADD COLUMNS (n INT, Value INT)",
        "ALTER TABLE t RENAME COLUMN units TO Value",
        "ALTER TABLE t DROP COLUMN colour",
        "MERGE INTO t USING t u ON true WHEN MATCHED THEN DELETE",
        "MERGE INTO t USING t u ON false WHEN NOT MATCHED THEN INSERT (colour) VALUES (1)",
        "DROP TABLE absent",
    ],
)
def test_failed_statement_leaves_tables_unchanged(unchanging, statement):
    versions_before = state(unchanging)
    with pytest.raises((ValueError, PySparkException, Py4JJavaError)):
        unchanging.query(statement)
    assert state(unchanging) == versions_before
