"""Shared fixtures: the Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import cloudpickle

import tests
from findling.session import build_session
from findling.storage.store import ChunkStore
from tests.odd_tables import build_edge_case_tables, write_tables

# Pickle test-defined models and readers by value so they are shipped with their tasks.
cloudpickle.register_pickle_by_value(tests)

_MAX_CONCURRENT_JOBS = 6
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a local eight-core session that retries failed tasks once to mimic a cluster."""
    session = build_session(
        "local[8,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            # Tests run many tiny jobs, which start faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            # Results must not depend on the time zone, so use one with daylight saving time.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a function concurrently with the parameters of each selected test in a module.

    Jobs on small inputs spend most of their time in query planning, so this is several times
    faster than running them sequentially. Each test blocks on its own future and receives
    that future's result or exception.
    """

    @contextmanager
    def run_concurrently(func):
        module_tests = [
            item for item in request.session.items if item.module is request.module
        ]
        pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
        futures = {
            frozenset(item.callspec.params.items()): pool.submit(
                func, **item.callspec.params
            )
            for item in module_tests
        }
        try:
            yield lambda **params: futures[frozenset(params.items())].result()
        finally:
            pool.shutdown(cancel_futures=True)

    return run_concurrently


@pytest.fixture
def store(spark, tmp_path):
    return ChunkStore(spark, str(tmp_path / "store")).create()
