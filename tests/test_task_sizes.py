"""Larger inputs increase task count rather than task size, as measured from each task's output files."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from fleetscope.jobs import JOBS
from fleetscope.operators.statistics import compute_sample_statistics
from fleetscope.sources.tables import read_table
from tests.support import make_events, get_physical_plan, collect_sorted_rows


@pytest.fixture
def one_core(spark, monkeypatch):
    """Set default parallelism and shuffle partitions to 1 so that only data size can increase the task count."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def get_row_counts_per_task(directory: str) -> list[int]:
    row_counts = Counter()
    for file in Path(directory).rglob("part-*.parquet"):
        row_counts[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return list(row_counts.values())


def append_wide_samples(spark, input_dir: str, count: int, seconds_expr: str) -> None:
    """Append 1 KB samples that share the same model, target and metric."""
    column_exprs = (
        "repeat('m', 1000) AS model",
        "1L AS target_id",
        "'up' AS metric",
        "double(id) AS reading",
    )
    samples_df = spark.range(count).selectExpr(
        "id AS seq", f"timestamp_seconds({seconds_expr}) AS ts", *column_exprs
    )
    samples_df.write.parquet(f"{input_dir}/metric_samples.parquet", mode="append")


def append_long_log_lines(spark, input_dir: str, count: int) -> None:
    """Append 50 KB log lines that share the same day and level."""
    line_expr = "concat('[info] ', id, repeat('.', 50000)) AS line"
    lines_df = spark.range(count).selectExpr(
        "id AS seq", "timestamp_seconds(id) AS ts", "'system' AS origin", line_expr
    )
    lines_df.write.parquet(f"{input_dir}/log_lines.parquet", mode="append")


def test_rollup_splits_large_day_partition_across_tasks(
    spark, one_core, tables, out_dir
):
    append_wide_samples(spark, tables, 86_400, "id")
    result = JOBS["metric_rollup"](spark, tables, out_dir, increment_count=1)
    assert collect_sorted_rows(result.groupBy("step_seconds", "n").count()) == [
        (30, 30, 2880),
        (300, 300, 288),
        (3600, 3600, 24),
    ]
    row_counts = get_row_counts_per_task(f"{out_dir}/rollups")
    assert max(row_counts) < sum(row_counts) / 2


def test_skewed_key_produces_one_statistics_row(spark, tables):
    append_wide_samples(spark, tables, 50_000, "0")
    samples_df = read_table(spark, tables, "metric_samples")
    statistics_df = compute_sample_statistics(
        samples_df.union(samples_df), ["model", "metric"]
    )
    assert collect_sorted_rows(statistics_df, "n", "sum_value", "latest_value") == [
        (50_000, sum(range(50_000)), 49_999)
    ]


def test_compacted_rollups_keep_one_row_per_bucket(spark, tables, out_dir):
    samples = make_events(
        *({"reading": float(i)} for i in range(10)), model="m", target_id=1, metric="up"
    )
    result = JOBS["metric_rollup"](
        spark, tables.add(metric_samples=samples), out_dir, increment_count=10
    )
    assert (
        collect_sorted_rows(result, "n", "sum_value", "latest_value")
        == [(10, 45.0, 9.0)] * 3
    )
    assert len(result.inputFiles()) == 3


def test_log_load_splits_large_day_partition_across_tasks(
    spark, one_core, tables, out_dir
):
    for _ in range(2):
        append_long_log_lines(spark, tables, 1200)
    assert collect_sorted_rows(
        JOBS["log_store_load"](spark, tables, out_dir), "seq"
    ) == collect_sorted_rows(zip(range(1200)))
    assert max(get_row_counts_per_task(f"{out_dir}/store")) < 600


def test_log_stream_splits_large_append_across_tasks(spark, one_core, tables, out_dir):
    for count in (10, 2400):
        append_long_log_lines(spark, tables, count)
        assert collect_sorted_rows(
            JOBS["stream_log_fanin"](spark, tables, out_dir), "n_lines"
        ) == [(count,)]
    assert max(get_row_counts_per_task(f"{out_dir}/store")) < 1200


def test_metric_windows_are_written_by_multiple_tasks_after_one_shuffle(
    spark, one_core, tables, out_dir, monkeypatch
):
    append_wide_samples(
        spark,
        tables.add(scrape_targets=[{"target_id": 1, "model": "m", "job": "agents"}]),
        86_400,
        "id",
    )
    dataframe_cls, plans = type(spark.range(0)), []
    get_writer = dataframe_cls.write.fget

    def capture_write_plan(df):
        plans.append(get_physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write_plan))
    assert (
        collect_sorted_rows(JOBS["stream_metric_windows"](spark, tables, out_dir), "n")
        == [(30,)] * 2880
    )
    assert [
        len(re.findall(r"\bExchange ", plan)) for plan in plans if "sum_value" in plan
    ] == [1]
    assert max(get_row_counts_per_task(f"{out_dir}/windows")) < 1440
