from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from reachbook.schemas import TABLES
from reachbook.session import get_session
from tests.awkward import make_arrow_table, generate_edge_case_tables, write_tables
from tests.settings import NO_BROADCAST_CONF, override_spark_conf

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        # Allow one retry per task, since tasks are also retried on a cluster.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes any step that treats a wall-clock time as an instant.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session(spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    with override_spark_conf(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a DataFrame factory that takes a schema (input table name or DDL) and rows."""

    def create_dataframe(schema: str, rows: list[tuple]) -> DataFrame:
        schema = TABLES.get(schema, schema)
        return spark.createDataFrame(make_arrow_table(schema, rows), schema)

    return create_dataframe


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[tuple]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize over the edge-case tables (broadcast joins disabled) and the sample tables."""
    if request.param == "awkward_dir":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
