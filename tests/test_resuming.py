"""Streaming and incremental jobs give the same result regardless of batching, restarts or redelivery."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from fleetscope.jobs import JOBS
from fleetscope.sinks.event_store import EventStore
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.sql_definitions import load_sql_definitions
from fleetscope.streaming.logs import stream_error_rates
from fleetscope.streaming.metrics import stream_metric_alerts
from fleetscope.streaming.status import stream_once_per_session, stream_readiness
from tests.awkward_fleet import generate_edge_case_fleet
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_events,
    list_data_files,
    collect_sorted_rows,
    connect_duckdb,
    status_doc,
)

FLEET = generate_edge_case_fleet(seed=2)
FEEDS = {name: table for name, table in FLEET.items() if "seq" in table[0]}
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
INCREMENTAL_JOBS = ["state_store_upsert", "resource_inventory_sync", "metric_rollup"]


@pytest.fixture
def growing(tables):
    """The edge-case fleet's static tables, to which tests append events."""
    return tables.add(
        **{name: table for name, table in FLEET.items() if name not in FEEDS}
    )


def run_reference_query(input_dir: str, name: str):
    return connect_duckdb(input_dir).sql(load_sql_definitions()[name]).to_arrow_table()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_restarts_with_late_and_duplicate_events(
    spark, growing, out_dir, name
):
    rng = random.Random(3)
    for batch_index in range(3):
        growing.add(
            **{
                feed: table[batch_index::3] + rng.sample(table, 20)
                for feed, table in FEEDS.items()
            }
        )
        assert_same_rows(
            JOBS[name](spark, growing, out_dir), run_reference_query(growing, name)
        )


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOBS if name != "stream_once_per_session"]
)
def test_stream_recovers_from_crash_after_writing_each_sink(
    spark, growing, out_dir, monkeypatch, name
):
    JOBS[name](
        spark,
        growing.add(**{feed: table[::2] for feed, table in FEEDS.items()}),
        out_dir,
    )
    growing.add(**{feed: table[1::2] for feed, table in FEEDS.items()})
    crashed_paths = set()

    def crash_once_per_sink(write):
        def wrapper(sink, *args, **kwargs):
            write(sink, *args, **kwargs)
            if sink.path not in crashed_paths:
                crashed_paths.add(sink.path)
                raise OSError("made-up crash")

        return wrapper

    monkeypatch.setattr(EventStore, "append", crash_once_per_sink(EventStore.append))
    monkeypatch.setattr(UpsertTable, "commit", crash_once_per_sink(UpsertTable.commit))
    result = None
    while result is None:
        try:
            result = JOBS[name](spark, growing, out_dir)
        except StreamingQueryException as error:
            assert "made-up crash" in str(error)
    assert crashed_paths
    assert_same_rows(result, run_reference_query(growing, name))


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_job_resumes_from_last_commit(spark, growing, out_dir, name):
    first_half = {
        feed: sorted(table, key=lambda row: row["seq"])[: len(table) // 2]
        for feed, table in FEEDS.items()
    }
    assert_same_rows(
        JOBS[name](spark, growing.add(**first_half), out_dir, increment_count=1),
        run_reference_query(growing, name),
    )
    assert_same_rows(
        JOBS[name](spark, growing.add(**FEEDS), out_dir, increment_count=4),
        run_reference_query(growing, name),
    )

    commits = [file for file in list_data_files(out_dir) if "/commits/" in file]
    assert len([file for file in commits if "_ledger/" not in file]) == 5
    assert_same_rows(
        JOBS[name](spark, growing, out_dir), run_reference_query(growing, name)
    )
    assert [file for file in list_data_files(out_dir) if "/commits/" in file] == commits


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_job_handles_out_of_order_files_and_recovers_from_crash(
    spark, growing, out_dir, monkeypatch, name
):
    original_commit = UpsertTable.commit
    pending_errors = [OSError("made-up crash")]

    def commit_then_crash_once(table, pieces, **progress):
        original_commit(table, pieces, **progress)
        if pending_errors:
            raise pending_errors.pop()

    JOBS[name](
        spark,
        growing.add(**{feed: table[::3] for feed, table in FEEDS.items()}),
        out_dir,
        increment_count=1,
    )
    monkeypatch.setattr(UpsertTable, "commit", commit_then_crash_once)
    with pytest.raises(OSError, match="made-up"):
        JOBS[name](
            spark,
            growing.add(**{feed: table[1::3] for feed, table in FEEDS.items()}),
            out_dir,
        )
    growing.add(**{feed: table[2::3] for feed, table in FEEDS.items()})
    assert_same_rows(
        JOBS[name](spark, growing, out_dir, increment_count=1),
        run_reference_query(growing, name),
    )


def test_late_samples_append_only_to_affected_rollup_partition(spark, tables, out_dir):
    sample = {"model": "m", "target_id": 1, "metric": "up", "reading": 1.0}
    tables.add(metric_samples=make_events({"ts": 10}, {"ts": 90_000}, **sample))
    initial_files = set(JOBS["metric_rollup"](spark, tables, out_dir).inputFiles())
    tables.add(
        metric_samples=make_events({"ts": 5, "reading": 0.0}, first_seq=3, **sample)
    )
    updated_df = JOBS["metric_rollup"](spark, tables, out_dir)
    assert initial_files < set(updated_df.inputFiles())
    assert all(
        "day=2024-03-01" in file
        for file in set(updated_df.inputFiles()) - initial_files
    )
    assert collect_sorted_rows(
        updated_df.filter("step_seconds = 30"), "n", "mean_value", "latest_value"
    ) == [(1, 1.0, 1.0), (2, 0.5, 1.0)]


def test_readiness_emits_one_notification_per_change_or_timeout(spark, tables, out_dir):
    tables.add(
        recipes=[{"recipe": "r", "required_apps": ["web"]}],
        deployments=[{"model": "m", "recipe": "r"}],
    )
    polls = [
        (10, "waiting"),
        (20, "waiting"),
        (15, "active"),
        (30, "error"),
        (86_430, None),
        (86_431, None),
        (99_000, "active"),
    ]
    for seq, (seconds, state) in enumerate(polls):
        doc = status_doc({"web/0": state}) if state else "cut off"
        result = stream_readiness(
            spark,
            tables.add(
                status_docs=make_events(
                    {"seq": seq, "ts": seconds, "model": "m", "doc": doc}
                )
            ),
            out_dir,
        )
    assert collect_sorted_rows(result) == [
        ("m", "ready", None, timestamp_at(99_000), False)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/notices"), "batch_id", "verdict", "timed_out"
    ) == [
        (0, "pending", False),
        (3, "error", False),
        (5, "error", True),
        (6, "ready", False),
    ]


def test_late_samples_merge_and_split_alerts(spark, tables, out_dir):
    def ingest_and_collect_alerts(
        first_seq: int, readings: dict[int, float]
    ) -> list[tuple]:
        samples = (
            {"ts": 3500 + seconds, "reading": reading}
            for seconds, reading in readings.items()
        )
        tables.add(
            metric_samples=make_events(
                *samples,
                first_seq=first_seq,
                model="m",
                target_id=7,
                metric="cpu_percent",
            )
        )
        return collect_sorted_rows(stream_metric_alerts(spark, tables, out_dir))

    assert (
        ingest_and_collect_alerts(10, {0: 95.0, 90: 95.0, 300: 95.0, 330: 95.0}) == []
    )
    assert ingest_and_collect_alerts(20, {200: 99.0}) == [
        (7, timestamp_at(3500), timestamp_at(3800), timestamp_at(3830), 5, 99.0)
    ]
    assert ingest_and_collect_alerts(30, {200: 90.0}) == []


def test_future_timestamp_does_not_cause_other_lines_to_be_dropped(
    spark, tables, out_dir
):
    for seq, seconds in enumerate([31_536_000, 1]):
        tables.add(
            log_lines=make_events(
                {"seq": seq, "ts": seconds, "line": "deploy/r: [INFO] (c:m) Timeout"}
            )
        )
        result = stream_error_rates(spark, tables, out_dir)
    assert collect_sorted_rows(result, "window_start", "trouble_lines") == [
        (timestamp_at(0), 1),
        (timestamp_at(31_536_000), 1),
    ]


def test_once_per_session_deduplicates_with_bounded_state(spark, tables, out_dir):
    success = {"model": "m", "session_id": "s", "command": "pkg-init", "exit_code": 0}
    for seq in (1, 2):
        tables.add(action_results=make_events({}, first_seq=seq, **success))
        assert collect_sorted_rows(
            stream_once_per_session(spark, tables, out_dir, forget_after="3 days")
        ) == [("m", "s", "pkg-init")]
