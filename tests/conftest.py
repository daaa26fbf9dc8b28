"""Shared pytest fixtures for the Spark session and input directories."""

from __future__ import annotations

import pytest

from fleetscope.jobs import JOBS
from fleetscope.session import build_session
from tests.awkward_fleet import generate_edge_case_fleet
from tests.support import InputTables, get_data_folder, collect_sorted_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny jobs, so startup overhead matters more than throughput.
        "spark.sql.ui.explainMode": "simple",
        "spark.shuffle.sort.bypassMergeThreshold": "0",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    """Return empty input tables for a test to populate."""
    return InputTables(tmp_path / "input")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> InputTables:
    """Return input tables populated with the edge-case fleet dataset."""
    return InputTables(tmp_path_factory.mktemp("awkward")).add(
        **generate_edge_case_fleet(seed=1)
    )


@pytest.fixture(scope="session", params=["shared", "awkward"])
def fleet(request) -> str:
    """Parametrize a test over two full fleet datasets: the shared tables and the edge-case tables."""
    return (
        get_data_folder("sf0.01")
        if request.param == "shared"
        else request.getfixturevalue("awkward")
    )


@pytest.fixture
def tiny_partitions(spark):
    """Configure Spark to treat a few thousand rows as too large to broadcast or sort in a single task."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name in settings:
        spark.conf.set(name, settings[name])
    yield
    for name in settings:
        spark.conf.set(name, original_settings[name])


@pytest.fixture
def result(spark, tables):
    """Return a function that runs a job on the current tables and collects sorted rows, optionally selecting columns."""
    return lambda name, *columns: collect_sorted_rows(
        JOBS[name](spark, tables), *columns
    )
