from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from headway.operators.reshape import local_table
from headway.session import build_session
from tests.support import LARGE_INPUT_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST, to expose any dependence on the session time zone."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The test tables are tiny, so the optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def small_output(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an output directory shared by all jobs on `small_dir`, so they reuse completed stages."""
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_table, spark)


@pytest.fixture(params=["direct", "spread"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the query plans for small inputs and with those for large inputs."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "spread" else {}):
        yield
