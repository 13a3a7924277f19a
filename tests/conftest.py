"""Shared fixtures: a local Spark session and the test datasets."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrameWriter

from isopleth.plans.registry import all_queries
from isopleth.session import build_session
from isopleth.sources.lake import Lake
from isopleth.sources.tables import read_table
from isopleth.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import get_executed_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("odd-tables"),
        seed=int(os.environ.get("TEST_SEED", "7")),
    )


@pytest.fixture(
    scope="session",
    params=os.environ.get("TEST_DATA_SETS", "sf0.01,handmade").split(","),
)
def data_dir(request) -> str:
    """Return each dataset's path in turn: the handmade edge-case tables, or a directory under ``TEST_DATA_DIR``."""
    if request.param == "handmade":
        return request.getfixturevalue("odd_dir")
    return get_dataset_path(request.param)


@pytest.fixture(scope="session")
def answers(request, spark, data_dir) -> dict[str, Future]:
    """Return a future for each query tested in this session. Queries mostly wait, so they run concurrently."""
    query_names = {
        query_under_test(test)
        for test in request.session.items
        if "answer" in test.fixturenames
    }
    run_query = inheritable_thread_target(spark)(
        lambda name: all_queries()[name](spark, data_dir).toArrow()
    )
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.fixture
def answer(request, answers) -> pa.Table:
    """Return the result of the query named by the test's ``query`` parameter, falling back to the test name."""
    return answers[query_under_test(request.node)].result()


def query_under_test(test: pytest.Function) -> str:
    return test.callspec.params.get("query", test.originalname.removeprefix("test_"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, str]]:
    """Record the path and executed plan of every Parquet write during a test."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        recorded_writes.append((path, get_executed_plan(writer._df)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "the lake")


@pytest.fixture(scope="session")
def shapes(spark, odd_dir):
    return read_table(spark, odd_dir, "boundary_shapes")
