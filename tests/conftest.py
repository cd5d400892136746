from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from ladderkey.session import open_session
from tests import odd_tables
from tests.limits import lowered_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return open_session("ladderkey-tests", settings)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture
def numbers(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames with a single double column, ``value``."""
    return lambda values: spark.createDataFrame(
        [(None if x is None else float(x),) for x in values], "value double"
    )


@pytest.fixture
def large_data_plans(spark: SparkSession) -> Iterator[None]:
    with lowered_limits(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default thresholds and with ``large_data_plans``."""
    if request.param == "large":
        request.getfixturevalue("large_data_plans")
