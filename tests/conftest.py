import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from acervo import get_session
from tests import awkward
from tests.support import Result, run_query


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
            # Results must not depend on the session time zone, so use an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class Datasets(dict):
    """Map dataset names to directories, resolving paths under `TEST_DATA_DIR` lazily."""

    SCALES = {"sample": "sf0.01", "large": "sf0.1"}

    def __missing__(self, name: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"], self.SCALES[name]))


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> Datasets:
    """Return the input directories of the supplied, edge-case and empty datasets."""
    return Datasets(
        awkward=awkward.write_test_tables(
            tmp_path_factory.mktemp("awkward"), awkward.tables()
        ),
        empty=awkward.write_test_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def started_queries(request, spark, datasets):
    """Run the module's `(query, dataset)` cases concurrently, as one query leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]
    pool, futures = ThreadPoolExecutor(4), {}

    def run_case(query, dataset) -> Result:
        return run_query(query, spark, datasets[dataset])

    for query, dataset in dict.fromkeys(
        (case["query"], case["dataset"]) for case in cases
    ):
        futures[query, dataset] = pool.submit(run_case, query, dataset)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, dataset) -> Result:
    """Wait for and return the result of running `query` on `dataset`."""
    return started_queries[query, dataset].result()


def pytest_make_parametrize_id(val, argname):
    return (
        f"{val.__module__.rpartition('.')[2]}.{val.__name__}"
        if argname == "query"
        else None
    )
