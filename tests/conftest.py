"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample data sets."""

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from hoopmill import Warehouse, build_session
from hoopmill.operators.skew import MAX_GROUP_ROWS_KEY
from hoopmill.queries.catalog import all_queries
from hoopmill.sources.increments import BUCKETS_SETTING
from hoopmill.sources.tables import TEAMS
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # On data this small, the C2 JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return builders.write_inputs(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an input directory with a single team and all other tables empty."""
    return builders.write_inputs(
        tmp_path_factory.mktemp("bare"), {TEAMS: [builders.team(1)]}
    )


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a table's DataFrame from dicts of only the relevant columns."""
    return partial(builders.frame, spark)


@pytest.fixture
def answer(spark: SparkSession, tmp_path) -> Callable[..., list]:
    """Return a helper that runs a named query on the given input rows and sorts its results."""

    def run_query(name: str, inputs: dict, *columns: str, **parameters: object) -> list:
        data_dir = builders.write_inputs(tmp_path / "inputs", inputs)
        return builders.values(
            all_queries()[name](spark, data_dir, **parameters), *columns
        )

    return run_query


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a helper that overrides Spark config, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_groups(configure) -> None:
    """Treat groups of over three rows as skewed, and stop AQE from coalescing their splits."""
    configure(
        {
            MAX_GROUP_ROWS_KEY: "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def few_buckets(configure) -> None:
    """Use three buckets per season in bucketed tables to simulate a larger cluster."""
    configure({BUCKETS_SETTING: "3"})


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
