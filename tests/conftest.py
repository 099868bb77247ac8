from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from boardwright.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.tables import write_tables

TASK_ATTEMPTS = 2

# Jobs on small tables finish before the JVM's optimising compiler would pay off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        f"local[*,{TASK_ATTEMPTS}]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample dataset with about 50,000 order lines."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to the sample dataset with about 500,000 order lines."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def make_source(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new directory.

    Unspecified tables are empty.
    """
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def awkward(make_source: Callable[..., str]) -> str:
    return make_source(**generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty(make_source: Callable[..., str]) -> str:
    return make_source()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
