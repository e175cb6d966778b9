from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward_hospital import generate_edge_case_tables
from tests.support import spark_settings, write_extracts
from wardlens.operators.skew import MIN_SPLIT_ROWS_SETTING
from wardlens.session import build_session
from wardlens.sources.scratch import CHECKPOINT_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/London",
        "spark.sql.crossJoin.enabled": "false",
        # On small tables, runtime is dominated by code compilation and clearing memory rather than row processing.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms2g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic extracts with about 6,000 stays."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small extracts in which nearly every row is an edge case."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def splitting(spark):
    """Force hot-key splitting on tiny inputs and disable AQE partition coalescing."""
    settings = {
        MIN_SPLIT_ROWS_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, settings):
        yield


@pytest.fixture(params=["whole", "split"])
def with_and_without_splitting(request):
    if request.param == "split":
        request.getfixturevalue("splitting")
