"""Check that every query with reference SQL returns the same rows and column types as DuckDB."""

import pyarrow as pa
import pytest

from isopleth.plans import cross_checks
from tests.support import assert_rows_equal, run_sql

STATEMENTS = cross_checks.load_statements()


def kind(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {kind(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(answer, data_dir, query):
    expected = run_sql(data_dir, STATEMENTS[query])
    assert [(f.name, kind(f.type)) for f in answer.schema] == [
        (f.name, kind(f.type)) for f in expected.schema
    ]
    assert_rows_equal(answer, expected.to_pylist())
