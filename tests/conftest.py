import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from marginlens import build_session
from marginlens.plans import get_query_catalogue
from tests import shops
from tests.helpers import collect_rows, write_tables

# Test inputs are tiny, so fast JIT compilation matters more than peak performance.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "64k",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
            # Low enough that skewed users and sessions in the messy dataset count as hot keys.
            "spark.marginlens.hotKeyRows": "50",
            "spark.marginlens.buckets": "3",
        },
    )
    yield session
    session.stop()


class DataDirs(dict):
    """Input directories by dataset name. Tests on shared datasets skip without `TEST_DATA_DIR`."""

    def __missing__(self, dataset):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return f"{os.environ['TEST_DATA_DIR']}/{dataset}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    datasets = {"worked": shops.worked_example(), "messy": shops.messy(), "empty": {}}
    return DataDirs(
        {n: write_tables(tmp_path_factory.mktemp(n), t) for n, t in datasets.items()}
    )


class QueryResultCache:
    """Caches results per query and dataset. Queries run concurrently, as small ones mostly wait."""

    def __init__(self, spark, data_dirs, pool):
        self.spark = spark
        self.data_dirs = data_dirs
        self.pool = pool
        self.started = {}

    def start(self, names, dataset):
        for name in names:
            if (name, dataset) not in self.started:
                self.started[name, dataset] = self.pool.submit(self._run, name, dataset)

    def __call__(self, name, dataset):
        self.start([name], dataset)
        return self.started[name, dataset].result()

    def _run(self, name, dataset):
        return collect_rows(
            get_query_catalogue()[name](self.spark, self.data_dirs[dataset])
        )


@pytest.fixture(scope="session")
def result(spark, data_dirs):
    pool = ThreadPoolExecutor(5)
    yield QueryResultCache(spark, data_dirs, pool)
    pool.shutdown(cancel_futures=True)
