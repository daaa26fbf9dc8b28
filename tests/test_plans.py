"""Tests for the physical plan properties that determine whether a job scales on a cluster."""

from __future__ import annotations

import re

import pytest

from fleetscope.jobs import JOBS
from fleetscope.operators.statistics import compute_sample_statistics
from fleetscope.sources.catalog import build_model_profiles
from fleetscope.sources.tables import read_table, read_tables
from tests.support import get_data_folder, get_physical_plan

UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": r"BatchEvalPython",
    "a window over the whole table": r"Window [^\n]*\n(?:[^\n]*Sort [^\n]*\n)?[^\n]*Exchange SinglePartition",
}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables_with_scalable_plans(spark, tables, monkeypatch, name):
    plans = []
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    assert with_plan_capture(dataframe_cls.count)(JOBS[name](spark, tables)) == 0
    assert [
        violation
        for violation, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, "\n".join(plans))
    ] == []


def test_patterns_detect_unscalable_plans(spark):
    df = spark.range(0, 10, numPartitions=2)
    assert re.search(
        UNSCALABLE_PLAN_PATTERNS["a cross join"], get_physical_plan(df.crossJoin(df))
    )
    assert re.search(
        UNSCALABLE_PLAN_PATTERNS["a window over the whole table"],
        get_physical_plan(df.selectExpr("rank() OVER (ORDER BY -id)")),
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("unit_lookup", "doc"),
        ("zone_exposure", "doc"),
        ("constraint_shortfall", "doc"),
        ("status_change_feed", "doc"),
        ("app_availability", "doc"),
        ("counter_increase", "reading"),
        ("scrape_health", "reading"),
    ],
)
def test_job_scans_its_largest_table_once(spark, name, column):
    result_df = JOBS[name](spark, get_data_folder("sf0.001"))
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", final_plan)) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(JOBS["unit_leaders"](spark, get_data_folder("sf0.001")))
    assert "EqualTo(command,is-leader)" in plan
    assert "session_id" not in plan


def test_sample_statistics_use_one_shuffle_and_no_sort(spark):
    samples_df = read_table(spark, get_data_folder("sf0.001"), "metric_samples")
    plan = get_physical_plan(compute_sample_statistics(samples_df, ["model", "metric"]))
    assert plan.count("Exchange") == 1 and "Sort" not in plan


def test_model_profiles_do_not_shuffle_deployments(spark):
    profiles_df = build_model_profiles(
        *read_tables(spark, get_data_folder("sf0.001"), "deployments", "recipes")
    )
    assert "hashpartitioning" not in get_physical_plan(profiles_df)
