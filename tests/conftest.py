import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from curbwatch import Tables, build_session
from curbwatch.settings import (
    BROADCAST_LIMIT_BYTES,
    MIN_HOT_KEY_ROWS,
    SMALL_STATE_BYTES,
    Setting,
)
from tests.support import awkward


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session in a time zone far from UTC, to expose results that depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Tables:
    tables_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(tables_dir)
    return Tables(spark, str(tables_dir))


def _override_setting(
    spark: SparkSession, setting: Setting, value: int
) -> Iterator[None]:
    spark.conf.set(setting.key, str(value))
    yield
    spark.conf.unset(setting.key)


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold so that small inputs trigger skew handling."""
    yield from _override_setting(spark, MIN_HOT_KEY_ROWS, 1)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Treat every lookup table as too large to broadcast."""
    yield from _override_setting(spark, BROADCAST_LIMIT_BYTES, -1)


@pytest.fixture
def large_state(spark: SparkSession) -> Iterator[None]:
    """Treat every streaming state table as too large to shuffle in full."""
    yield from _override_setting(spark, SMALL_STATE_BYTES, 0)
