"""Tests for table sinks: partition-scoped writes and reader isolation from failed writes."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetscope.sinks.event_store import EventStore
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.storage import get_scratch_dir
from tests.support import list_data_files, collect_sorted_rows

COUNTS_SCHEMA = "part int, key string, n bigint"
MONDAY = dt.date(2024, 3, 4)
TUESDAY = dt.date(2024, 3, 5)


def create_counts_table(spark, path: str, backlog: int = 0) -> UpsertTable:
    def sum_counts(counts_df):
        return (
            counts_df.groupBy("part", "key").agg(F.sum("n").alias("n")).filter("n != 0")
        )

    return UpsertTable(
        spark,
        path,
        COUNTS_SCHEMA,
        sum_counts,
        layout={"slice": col("part")},
        backlog=backlog,
    )


@pytest.mark.parametrize("backlog", [0, 2])
def test_merge_combines_rows_without_rewriting_other_partitions(
    spark, out_dir, backlog
):
    create_counts_table(spark, out_dir, backlog).merge(
        spark.createDataFrame([(1, "a", 1), (2, "b", 1)], COUNTS_SCHEMA), step=0
    )
    for step in range(1, 5):
        table = create_counts_table(spark, out_dir, backlog)
        assert table.progress == {"step": step - 1}
        table.merge(spark.createDataFrame([(1, "a", 1)], COUNTS_SCHEMA), step=step)
        assert collect_sorted_rows(table.read()) == [(1, "a", step + 1), (2, "b", 1)]
        assert len(table.read().inputFiles()) <= backlog + 2
    assert len(list(Path(out_dir).glob("data/*/slice=2"))) == 1
    assert collect_sorted_rows(
        table.read(near=spark.range(1).selectExpr("2 AS part"))
    ) == [(2, "b", 1)]

    superseded = table.superseded_folders()
    assert superseded and not any(
        directory in file
        for directory in superseded
        for file in table.read().inputFiles()
    )


def test_compaction_of_small_merges_skips_large_files(spark, out_dir):
    table = create_counts_table(spark, out_dir, backlog=2)
    table.merge(
        spark.range(20_000).selectExpr("1 AS part", "string(id) AS key", "1L AS n")
    )
    large_files = set(table.read().inputFiles())
    for _ in range(5):
        table.merge(spark.sql("SELECT 1 AS part, '7' AS key, 1L AS n"))
    assert (
        large_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= len(large_files) + 2
    )
    assert collect_sorted_rows(table.read().filter("n > 1")) == [(1, "7", 6)]


def test_merge_can_empty_a_partition(spark, out_dir):
    table = create_counts_table(spark, out_dir)
    for delta in (1, -1):
        table.merge(spark.createDataFrame([(1, "a", delta)], COUNTS_SCHEMA))
    assert collect_sorted_rows(table.read()) == []


def test_readers_are_isolated_from_failed_and_later_merges(spark, out_dir):
    table = create_counts_table(spark, out_dir)
    table.merge(spark.createDataFrame([(1, "a", 1)], COUNTS_SCHEMA), step=1)
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="OVERFLOW"):
        table.merge(
            spark.createDataFrame([(1, "a", 2**63 - 1), (2, "b", 1)], COUNTS_SCHEMA),
            step=2,
        )
    reopened = create_counts_table(spark, out_dir)
    assert (reopened.progress, collect_sorted_rows(reopened.read())) == (
        {"step": 1},
        [(1, "a", 1)],
    )
    reopened.merge(spark.createDataFrame([(1, "a", 1)], COUNTS_SCHEMA), step=2)
    assert collect_sorted_rows(snapshot_df) == [(1, "a", 1)]


def test_concurrent_writer_is_rejected(spark, out_dir):
    first_writer = create_counts_table(spark, out_dir)
    second_writer = create_counts_table(spark, out_dir)
    first_writer.merge(spark.createDataFrame([(1, "a", 1)], COUNTS_SCHEMA))
    with pytest.raises(FileExistsError):
        second_writer.merge(spark.createDataFrame([(1, "b", 1)], COUNTS_SCHEMA))
    assert collect_sorted_rows(create_counts_table(spark, out_dir).read()) == [
        (1, "a", 1)
    ]


@pytest.mark.parametrize("write", [EventStore.append, EventStore.reload])
def test_event_store_deduplicates_events(spark, out_dir, write):
    schema = "seq bigint, day date"
    store = EventStore(spark, out_dir, schema, ["day"])
    assert collect_sorted_rows(store.read()) == []
    write(
        store,
        spark.createDataFrame(
            [(1, MONDAY), (2, TUESDAY), (2, TUESDAY), (3, TUESDAY)], schema
        ),
    )
    monday_files = list_data_files(f"{out_dir}/day={MONDAY}")
    write(store, spark.createDataFrame([(2, TUESDAY), (4, TUESDAY)], schema))
    write(store, spark.createDataFrame([], schema))
    assert collect_sorted_rows(store.read([TUESDAY])) == [
        (2, TUESDAY),
        (3, TUESDAY),
        (4, TUESDAY),
    ]
    assert list_data_files(f"{out_dir}/day={MONDAY}") == monday_files


def test_append_does_not_publish_uncommitted_files_from_killed_write(spark, out_dir):
    schema = "seq bigint, day date"
    batch_df = spark.createDataFrame([(1, MONDAY)], schema)
    # Simulate the task output left in _temporary when the process dies before the job commit.
    batch_df.drop("day").write.parquet(
        f"{out_dir}/_temporary/0/task_1_0001_m_000000/day={MONDAY}"
    )
    store = EventStore(spark, out_dir, schema, ["day"])
    store.append(batch_df)
    assert collect_sorted_rows(store.read()) == [(1, MONDAY)]


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert (
        [get_scratch_dir(configured_session)] == checkpoint_dirs == ["hdfs:///scratch"]
    )
