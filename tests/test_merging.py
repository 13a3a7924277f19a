"""Compare MERGE INTO results with DuckDB and check which data files are rewritten."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from isopleth.scratch import BROADCAST_SETTING
from isopleth.sources.merging import AmbiguousMergeError, Merge, MergeClause
from tests.support import assert_rows_equal, values

TARGET_TABLE = pa.table(
    {
        "datadate": pa.array([1, 1, 2, 2, 3, None], pa.int32()),
        "value": [0.0, 2.0, 4.0, 4.0, 5.0, None],
        "db_path": ["a", "b", "c", "c", "d", None],
    }
)
CORRECTIONS_TABLE = pa.table(
    {
        "datadate": pa.array([1, 7, 3, None, 3], pa.int32()),
        "value": [None, 8.0, 0.0, 2.0, 1.0],
        "db_path": ["a", "c", "e", "f", None],
    }
)
MERGE_STATEMENTS = [
    (
        """MERGE INTO t USING (SELECT * FROM fixes WHERE value IS DISTINCT FROM ?) s ON t.db_path = s.db_path
        WHEN MATCHED AND s.value IS NULL THEN DELETE
        WHEN MATCHED THEN UPDATE SET value = s.value / t.value-?, datadate = s.datadate
        WHEN NOT MATCHED AND s.value > ? THEN INSERT (db_path, value) VALUES (s.db_path, 1 / s.value)
        WHEN NOT MATCHED BY SOURCE AND t.datadate = ? THEN UPDATE SET value = -t.value""",
        [9, -5, 0, 3],
    ),
    (
        """MERGE INTO t x USING fixes ON x.db_path = fixes.db_path
        WHEN MATCHED AND x.value > :least THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *""",
        {"least": 1},
    ),
    (
        "MERGE INTO fixes USING t ON t.db_path = fixes.db_path WHEN NOT MATCHED THEN INSERT *",
        None,
    ),
    (
        "MERGE INTO t USING (SELECT 0 AS n WHERE false) s ON datadate = n WHEN NOT MATCHED BY SOURCE THEN DELETE",
        None,
    ),
    (
        "MERGE INTO t USING fixes s ON t.value = s.value WHEN MATCHED THEN DELETE WHEN NOT MATCHED THEN INSERT *",
        None,
    ),
]
MERGE_CONDITION = "target.db_path = source.db_path"


def test_merge_results_match_duckdb(warehouse):
    with duckdb.connect() as connection:
        for table_name, rows in (("t", TARGET_TABLE), ("fixes", CORRECTIONS_TABLE)):
            warehouse.replace(table_name, rows)
            connection.from_arrow(rows).create(table_name)
        for statement, parameters in MERGE_STATEMENTS:
            expected_counts = connection.execute(
                statement.replace(":least", "$least"), parameters
            ).fetchone()
            assert values(warehouse.query(statement, parameters)) == list(
                expected_counts
            ), statement
            table_name = statement.split()[2]
            assert_rows_equal(
                warehouse.read(table_name),
                pa.table(connection.table(table_name)).to_pylist(),
            )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_merge_rewrites_only_files_with_changed_rows(
    spark, warehouse, request, broadcast_bytes
):
    spark.conf.set(BROADCAST_SETTING, broadcast_bytes)
    request.addfinalizer(lambda: spark.conf.unset(BROADCAST_SETTING))
    warehouse.replace("t", TARGET_TABLE)
    files_before = warehouse.live_files("t")
    source_df = spark.sql("VALUES ('b', 1d), ('d', 0d) AS fixes(db_path, bias)")
    update_clause = MergeClause({"VALUE": expr("value + bias")}, expr("bias != 0"))
    assert (
        warehouse.merge_into(
            "t", Merge(source_df, expr(MERGE_CONDITION), [update_clause])
        )
        == 1
    )
    assert len(files_before) == 4 and len(files_before - warehouse.live_files("t")) == 1
    assert_rows_equal(
        warehouse.read("t").select("value"),
        [(0.0,), (3.0,), (4.0,), (4.0,), (5.0,), (None,)],
    )


def test_noop_or_ambiguous_merge_does_not_commit(spark, warehouse):
    warehouse.replace("t", TARGET_TABLE)
    version_before = warehouse.version("t")
    condition = expr(MERGE_CONDITION)
    assert (
        warehouse.merge_into(
            "t",
            Merge(
                spark.sql("VALUES 'z', 'z' AS s(db_path)"),
                condition,
                [MergeClause(None)],
            ),
        )
        == 0
    )
    with pytest.raises(AmbiguousMergeError):
        warehouse.merge_into(
            "t",
            Merge(
                spark.sql("VALUES 'a', 'a' AS s(db_path)"),
                condition,
                [MergeClause(None)],
            ),
        )
    assert warehouse.version("t") == version_before
