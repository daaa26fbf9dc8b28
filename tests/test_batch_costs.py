"""Tests that incremental reads and writes scale with batch size rather than target table size."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetscope.jobs import JOBS
from fleetscope.sinks.event_store import EventStore
from fleetscope.sinks.merged_table import UpsertTable
from tests.support import make_events, status_doc, tagged


def sample(number: int) -> dict:
    return {"target_id": number, "metric": "cpu_percent", "reading": 99.0}


FEEDS = {
    "state_store_upsert": (
        "kv_log",
        lambda number: {"op": "set", "state_key": f"key{number}"},
    ),
    "resource_inventory_sync": (
        "listings",
        lambda number: {
            "kind": "port",
            "layout": "json",
            "body": json.dumps([{"id": str(number)}]),
        },
    ),
    "stream_unit_table": (
        "status_docs",
        lambda number: {"doc": status_doc({f"web/{number}": "active"})},
    ),
    "stream_metric_alerts": ("metric_samples", sample),
    "metric_rollup": ("metric_samples", sample),
}


def count_stored_rows(out_dir: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(out_dir).rglob("part-*.parquet")
    )


@pytest.mark.parametrize("name", FEEDS)
def test_small_batch_has_bounded_write_amplification(spark, tables, out_dir, name):
    source_table, make_event = FEEDS[name]

    def run_batch_and_count_rows(numbers: range, first_seq: int) -> int:
        batch = make_events(
            *(
                {"model": f"m{number}", "ts": 1, **make_event(number)}
                for number in numbers
            ),
            first_seq=first_seq,
        )
        JOBS[name](spark, tables.add(**{source_table: batch}), out_dir)
        return count_stored_rows(out_dir)

    initial_row_count = run_batch_and_count_rows(range(3000), 0)
    assert initial_row_count >= 3000
    assert (
        20
        <= run_batch_and_count_rows(range(0, 3000, 150), 3000) - initial_row_count
        <= 4 * 20
    )


@pytest.mark.parametrize(
    "name", ["stream_failure_logs", "stream_log_bursts", "stream_metric_alerts"]
)
def test_late_event_reads_single_hour_partition(
    spark, tables, out_dir, monkeypatch, name
):
    def run_batch(event_times: range, first_seq: int) -> None:
        events = [{"ts": seconds, "model": "m"} for seconds in event_times]
        tables.add(
            log_lines=make_events(*map(tagged, event_times), first_seq=first_seq),
            action_results=make_events(
                *events, first_seq=first_seq, command="pkg-init"
            ),
            metric_samples=make_events(*events, first_seq=first_seq, **sample(1)),
        )
        JOBS[name](spark, tables, out_dir)

    def track_partitions(original_read):
        def wrapper(store, *args, **kwargs):
            df = original_read(store, *args, **kwargs)
            scanned_partitions.update(
                Path(file).parent.name for file in df.inputFiles()
            )
            return df

        return wrapper

    run_batch(range(0, 86_400, 600), 0)
    scanned_partitions = set()
    for store_class in (EventStore, UpsertTable):
        monkeypatch.setattr(store_class, "read", track_partitions(store_class.read))
    run_batch(range(37_800, 37_801), 1000)
    assert (
        len(
            [
                partition
                for partition in scanned_partitions
                if partition.startswith("hour=")
            ]
        )
        == 1
    )
