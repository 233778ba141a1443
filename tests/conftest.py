import os
from pathlib import Path

import pytest

from monthwise.operators import joins
from monthwise.runtime import folders, sizing
from monthwise.runtime.session import build_session
from tests.messy import write_messy_source, write_source
from tests.support import physical_plan

# Tests run thousands of short queries, so favor fast JIT compilation over peak optimization.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-Xms2g",
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Path to the default dataset used by most tests."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    """Path to a dataset large enough to evaluate sketches and models."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory):
    """A small dataset with nulls, duplicates, boundary timestamps and malformed text."""
    return write_messy_source(spark, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A dataset whose tables are all empty."""
    return write_source(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(monkeypatch):
    """Simulate cluster-scale data: treat every table as large and low-count keys as hot keys."""
    monkeypatch.setattr(sizing, "SMALL_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)


@pytest.fixture
def step_plans(monkeypatch):
    """Capture the physical plan of each intermediate table materialized by a test, in order."""
    plans, original_store = [], folders._store

    def record_and_store(df, folder):
        plans.append(physical_plan(df))
        return original_store(df, folder)

    monkeypatch.setattr(folders, "_store", record_and_store)
    return plans


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
