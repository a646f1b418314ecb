"""Shared fixtures, including the Spark session and sample data folder used by all tests."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from gridweek.session import build_session
from gridweek.storage.reports import Reports
from tests.awkward import build_edge_case_tables
from tests.support import make_arrow_table

# These fixtures modify or capture process-wide state, so tests that use them run serially.
_SERIAL_FIXTURES = {"monkeypatch", "caplog", "capsys"}
_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone with DST, since results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Europe/Amsterdam",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Tests run many short queries, which finish before the optimizing JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the sample tables with the edge-case rows appended, and return their folder."""
    source_folder = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    output_folder = tmp_path_factory.mktemp("sample")
    for name, rows in build_edge_case_tables().items():
        edge_case_table = make_arrow_table(name, rows)
        sample_table = pq.read_table(source_folder / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            output_folder / f"{name}.parquet",
        )
    return str(output_folder)


@pytest.fixture
def reports(spark: SparkSession) -> Reports:
    return Reports(spark)


@pytest.fixture(scope="module", autouse=True)
def side_by_side(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> None:
    """Run a module's selected Spark tests concurrently during setup and stash their futures.

    On inputs this small, runtime is dominated by query planning and compilation, which use one core per query.
    """

    def resolve_argument(test: pytest.Function, name: str) -> object:
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return (
            Reports(request.getfixturevalue("spark"))
            if name == "reports"
            else request.getfixturevalue(name)
        )

    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            if (
                test.path == request.path
                and "spark" in test.fixturenames
                and _SERIAL_FIXTURES.isdisjoint(test.fixturenames)
            ):
                arguments = [
                    resolve_argument(test, name)
                    for name in inspect.signature(test.function).parameters
                ]
                test.stash[_FUTURE_KEY] = pool.submit(test.function, *arguments)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the stashed outcome of a test that already ran concurrently, instead of running it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
