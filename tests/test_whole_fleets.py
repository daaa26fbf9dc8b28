"""Compare every job that has an exact result with independent reference SQL on full fleet datasets."""

from __future__ import annotations

import pytest

from fleetscope.jobs import JOBS
from fleetscope.operators import ordered
from fleetscope.sql_definitions import load_sql_definitions
from tests.support import assert_same_rows, connect_duckdb

SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_DEFINITIONS])
def test_job_matches_reference_sql(spark, fleet, name):
    expected = connect_duckdb(fleet).sql(SQL_DEFINITIONS[name]).to_arrow_table()
    result = JOBS[name](spark, fleet)
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name",
    [
        "app_availability",
        "counter_increase",
        "failed_action_context",
        "feed_quality_audit",
        "incident_log_context",
        "kv_as_of",
        "machine_start_wait",
        "resource_inventory_sync",
        "retention_purge",
        "scrape_health",
        "status_change_feed",
        "stream_failure_logs",
        "stream_metric_alerts",
        "time_to_ready",
        "unit_status_runs",
    ],
)
def test_job_matches_reference_sql_when_every_hour_is_treated_as_skewed(
    spark, awkward, tiny_partitions, monkeypatch, name
):
    monkeypatch.setattr(ordered, "CHUNK_ROWS", 0)
    assert_same_rows(
        JOBS[name](spark, awkward),
        connect_duckdb(awkward).sql(SQL_DEFINITIONS[name]).to_arrow_table(),
    )
