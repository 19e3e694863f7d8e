import os
from pathlib import Path

import pytest
from pyspark.sql import Observation

from edgewise.plans.skew import SHARD_ROWS_SETTING
from edgewise.session import build_session
from tests.made_up import make_unusual_tables, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "edgewise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def scratch_sizes(monkeypatch) -> list[int]:
    """Record the row counts of the scratch tables that the test writes, in order."""
    row_counts = []
    original_get = Observation.get.fget

    def record_row_count(observation: Observation) -> dict:
        row_counts.append(original_get(observation).get("_count", 0))
        return original_get(observation)

    monkeypatch.setattr(Observation, "get", property(record_row_count))
    return row_counts


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths on small inputs by sharding hot keys and disabling auto-broadcast joins."""
    configure(SHARD_ROWS_SETTING, 8)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_unusual_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
