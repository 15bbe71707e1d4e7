"""Shared fixtures: a local Spark session and the test feeds."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelflake.operators.hot_keys import HOT_ROWS_SETTING
from shelflake.session import build_session, configure_session
from shelflake.sources.lake import Lake
from shelflake.sources.tables import Table
from tests.support.odd_feeds import generate_edge_case_rows
from tests.support.plans import get_formatted_plan
from tests.support.rows import write_feeds

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.showConsoleProgress": "false",
        # On small test data, run time is dominated by plan descriptions and code generation.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("shelflake-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table query plans, in a time zone with daylight saving time.

    Automatic broadcast joins are disabled, and the hot key threshold is lowered to a few rows.
    """
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Toronto")
    session.conf.set(HOT_ROWS_SETTING, "3")
    return session


@pytest.fixture
def lake(spark: SparkSession) -> Iterator[Lake]:
    yield Lake.scratch(spark)
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plan of each table write, in order."""
    plans, original_append = [], Table.append

    def append_spy(table, rows, *args, **state):
        plans.append(get_formatted_plan(rows))
        return original_append(table, rows, *args, **state)

    monkeypatch.setattr(Table, "append", append_spy)
    return plans


@pytest.fixture(scope="session")
def test_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_feeds(test_data: str) -> str:
    return os.path.join(test_data, "sf0.001")


@pytest.fixture(scope="session")
def full_year_feeds(test_data: str) -> str:
    """Return a feed directory with enough orders to train the models."""
    return os.path.join(test_data, "sf0.1")


@pytest.fixture(scope="session")
def odd_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"), {})
