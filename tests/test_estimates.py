"""Tests for approximate and ML jobs, validated against exact results or synthetic ground truth."""

from __future__ import annotations

import bisect
import datetime as dt
import itertools
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from fleetscope.plans.incidents.causes import incident_cause_ranking
from fleetscope.plans.incidents.risk import deploy_failure_risk
from fleetscope.plans.logs.activity import active_log_sources, count_distinct_sources
from fleetscope.plans.logs.patterns import WILDCARD, log_template_mining
from fleetscope.plans.metrics.capacity import (
    assign_profiles,
    metric_anomalies,
    node_usage_clusters,
)
from fleetscope.plans.metrics.rollups import metric_percentiles
from fleetscope.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_data_folder,
    make_events,
    read_records,
    collect_sorted_rows,
    connect_duckdb,
    status_doc,
)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, fleet):
    daily_readings = connect_duckdb(fleet).sql(
        """SELECT metric, make_timestamp(epoch_us(ts))::DATE, list(reading ORDER BY reading)
           FROM (SELECT DISTINCT * FROM metric_samples)
           WHERE isfinite(reading) AND metric LIKE '%percent' GROUP BY ALL"""
    )
    readings = {
        (metric, day): values for metric, day, values in daily_readings.fetchall()
    }
    result = collect_sorted_rows(metric_percentiles(spark, fleet))
    assert [row[:3] for row in result] == sorted(
        (*group, len(values)) for group, values in readings.items()
    )
    for metric, day, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect.bisect_left(readings[metric, day], estimate) + 1
            max_rank = bisect.bisect_right(readings[metric, day], estimate)
            assert min_rank <= max_rank
            assert min_rank - 0.002 * n - 1 <= quantile * n <= max_rank + 0.002 * n + 1


def test_anomalies_are_independent_of_task_sample_limit(spark, fleet):
    assert_same_rows(
        metric_anomalies(spark, fleet, task_samples=40), metric_anomalies(spark, fleet)
    )


def test_distinct_log_sources_are_estimated_from_stored_sketches(spark, out_dir):
    lines_df = spark.range(300_000).selectExpr(
        "id AS seq",
        "timestamp_seconds(id % 3 * 86400) AS ts",
        "string(id div 2) AS host",
        "'' AS origin",
        "'' AS line",
    )
    estimates = collect_sorted_rows(
        active_log_sources(spark, {"log_lines": lines_df}, out_dir)
    )
    assert [row[1] for row in estimates] == pytest.approx([100_000] * 3, rel=0.05)
    assert [row[3] for row in estimates] == pytest.approx(
        [100_000, 150_000, 150_000], rel=0.05
    )
    assert (
        collect_sorted_rows(
            active_log_sources(
                spark, {"log_lines": lines_df.union(lines_df).repartition(5)}
            )
        )
        == estimates
    )
    assert (
        collect_sorted_rows(
            active_log_sources(
                spark, {"log_lines": lines_df.filter("seq % 3 = 2")}, out_dir
            )
        )
        == estimates
    )
    last_two_days_df = count_distinct_sources(
        spark, f"{out_dir}/daily_sources", dt.date(1970, 1, 2), dt.date(1970, 1, 9)
    )
    assert collect_sorted_rows(last_two_days_df) == [
        (pytest.approx(150_000, rel=0.05), 0)
    ]


def area_under_roc(predictions: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in predictions if label is target]
        for target in (True, False)
    )
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )


def test_failure_risk_generalises_to_test_split_without_label_leakage(spark, out_dir):
    data_dir = get_data_folder("sf0.1")
    requests = {row["model"]: row for row in read_records(data_dir, "deployments")}
    result = collect_sorted_rows(deploy_failure_risk(spark, data_dir, out_dir))
    train_labels_by_cloud = defaultdict(list)
    for model, split, _ in result:
        if split == "train":
            train_labels_by_cloud[requests[model]["cloud"]].append(
                requests[model]["failed"]
            )
    test_predictions = [
        (risk, requests[model]) for model, split, risk in result if split == "test"
    ]
    baseline_rates = {
        cloud: sum(labels) / len(labels)
        for cloud, labels in train_labels_by_cloud.items()
    }
    auc = area_under_roc(
        [(risk, request["failed"]) for risk, request in test_predictions]
    )
    assert (
        auc
        >= area_under_roc(
            [
                (baseline_rates.get(request["cloud"], 0), request["failed"])
                for _, request in test_predictions
            ]
        )
        - 0.03
    )
    assert spark.read.json(f"{out_dir}/quality").first()[
        "area_under_roc"
    ] == pytest.approx(auc)

    is_held_out = col("model").isin(
        [request["model"] for _, request in test_predictions]
    )
    flipped_labels_df = read_table(spark, data_dir, "deployments").withColumn(
        "failed", col("failed") != is_held_out
    )
    assert (
        collect_sorted_rows(
            deploy_failure_risk(
                spark,
                {
                    "deployments": flipped_labels_df,
                    "recipes": read_table(spark, data_dir, "recipes"),
                },
            )
        )
        == result
    )


@pytest.mark.parametrize("label", [None, True, False])
def test_failure_risk_scores_requests_with_minimal_training_data(spark, tables, label):
    old = {"model": "old", "created_at": timestamp_at(0), "failed": label}
    new = {"model": "new", "created_at": timestamp_at(72 * 3600)}
    result = collect_sorted_rows(
        deploy_failure_risk(
            spark, tables.add(deployments=[old, {**new, "cloud": "unseen"}])
        )
    )
    assert [row[:2] for row in result] == [
        ("new", "unlabelled"),
        ("old", "unlabelled" if label is None else "train"),
    ]
    assert all(0 <= risk <= 1 for *_, risk in result)


def add_nodes(tables, usage: list[tuple[float, float]]):
    samples = (
        {"target_id": target_id, "metric": metric, "reading": float(reading)}
        for target_id, readings in enumerate(usage)
        for metric, reading in zip(("cpu_percent", "mem_percent"), readings)
    )
    nodes = [
        {"target_id": target_id, "job": "nodes"} for target_id in range(len(usage))
    ]
    return tables.add(
        scrape_targets=nodes, metric_samples=make_events(*samples, model="m")
    )


def test_usage_clusters_converge_and_are_deterministic(spark, fleet, out_dir):
    result_df = node_usage_clusters(spark, fleet, out_dir)
    nodes = collect_sorted_rows(result_df)
    centroids = sorted({row[4:] for row in nodes})
    assert len(centroids) == 4
    for _, cpu, mem, cluster_no, *centroid in nodes:
        assert (
            centroids[cluster_no]
            == tuple(centroid)
            == min(centroids, key=lambda candidate: math.dist(candidate, (cpu, mem)))
        )
    means_df = (
        result_df.groupBy("cluster_no")
        .avg("cpu_mean", "mem_mean")
        .selectExpr("*", "true AS converged")
    )
    assert_same_rows(means_df, spark.read.parquet(f"{out_dir}/centres"))
    assert_same_rows(
        assign_profiles(result_df, spark.read.parquet(f"{out_dir}/centres")), nodes
    )
    assert_same_rows(node_usage_clusters(spark, fleet), nodes)


@pytest.mark.parametrize(
    ("usage", "clusters"),
    [
        ([(5, 5)] * 3, [0, 0, 0]),
        ([(9, 1), (1, 9), (1, 1), (9, 1)], [2, 1, 0, 2]),
        (
            [(1, 1)] * 200 + [(1.1, 1), (50, 50), (50, 50.001), (1e6, 0)],
            [0] * 200 + [1, 2, 2, 3],
        ),
    ],
)
def test_usage_clusters_with_few_distinct_nodes(spark, tables, usage, clusters):
    assert collect_sorted_rows(
        node_usage_clusters(spark, add_nodes(tables, usage)), "target_id", "cluster_no"
    ) == [*enumerate(clusters)]


def test_template_mining_recovers_known_templates(spark, tables, out_dir):
    templates = [
        "polling {app}: not settled",
        "polling {app}: settled",
        "{app} asked {app} for {n} ms",
        "user={name} moved {app}",
    ]
    rng = random.Random(1)
    field_values = {
        "app": ["web", "db", "cache", "queue", "proxy"],
        "name": ["ann", "bo", "cy", "di", "ed"],
        "n": range(999),
    }
    sampled_templates = [rng.choice(templates) for _ in range(600)]
    lines = [
        {
            "line": "[info] "
            + template.format(
                **{key: rng.choice(field_values[key]) for key in field_values}
            )
        }
        for template in sampled_templates
    ]
    result_df = log_template_mining(
        spark, tables.add(log_lines=make_events(*lines)), out_dir
    )
    assert collect_sorted_rows(result_df, "seq", "template") == [
        (seq, template.format(**dict.fromkeys(field_values, WILDCARD)))
        for seq, template in enumerate(sampled_templates, 1)
    ]
    assert spark.read.parquet(f"{out_dir}/templates").count() == len(templates)


def test_template_with_five_variable_fields_is_not_split(spark, tables, out_dir):
    template = "user {} moved {} from {} to {} by {}"
    field_values = [[f"{field}{letter}" for letter in "abcd"] for field in "vwxyz"]
    lines = (
        {"line": "[info] " + template.format(*fields)}
        for fields in itertools.product(*field_values)
    )
    result_df = log_template_mining(
        spark, tables.add(log_lines=make_events(*lines)), out_dir
    )
    assert collect_sorted_rows(result_df.select("template").distinct()) == [
        (template.format(*[WILDCARD] * 5),)
    ]


def test_root_causes_rank_above_symptoms_and_background_noise(spark, tables):
    apps = ["db", "web", "cache"]
    root_causes = {f"failed{i}": apps[i % 3] for i in range(9)}
    models = [*root_causes, "quiet", *(f"sound{i}" for i in range(9))]
    polls, lines = [], []
    for model in models:
        root_cause = root_causes.get(model)
        states = {
            f"{app}/0": (
                "error" if app == root_cause else "waiting" if root_cause else "active"
            )
            for app in apps
        }
        polls.append({"model": model, "doc": status_doc(states)})
        lines += (
            [{"line": f"deploy/r: [INFO] (c:{model}) timeout talking to cache/0"}]
            * 30
            * (model != "quiet")
        )
    bundle = "applications: {db: {}, web: {}, cache: {}}\nrelations: [[db, web], [web, cache]]"
    tables.add(
        recipes=[{"recipe": "r"}],
        deployments=[
            {
                "model": m,
                "recipe": "r",
                "bundle_id": 1,
                "failed": not m.startswith("sound"),
            }
            for m in models
        ],
        bundle_docs=[
            {"doc_id": 1, "bundle_id": 1, "file_name": "bundle.yaml", "body": bundle}
        ],
        status_docs=make_events(*polls),
        log_lines=make_events(*lines),
    )
    top_ranked_df = incident_cause_ranking(spark, tables).filter("cause_rank = 1")
    assert dict(collect_sorted_rows(top_ranked_df, "model", "suspect")) == {
        **root_causes,
        "quiet": "",
    }


def test_every_failed_deployment_gets_a_complete_ranking(spark, fleet):
    rankings = defaultdict(list)
    for model, cause_rank, score in collect_sorted_rows(
        incident_cause_ranking(spark, fleet), "model", "cause_rank", "score"
    ):
        rankings[model].append(score)
        assert cause_rank == len(rankings[model])
    assert rankings.keys() == {
        row["model"] for row in read_records(fleet, "deployments") if row["failed"]
    }
    for scores in rankings.values():
        assert scores == sorted(scores, reverse=True) and sum(scores) == pytest.approx(
            1, abs=1e-3
        )
