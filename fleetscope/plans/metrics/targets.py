"""Relabelling and scrape health for discovered metric targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    when,
)

from fleetscope.functions.times import seconds_between
from fleetscope.operators.ordered import ChunkedOrdering, with_previous
from fleetscope.operators.relabel import (
    CopyColumn,
    JobRules,
    Keep,
    LabelMap,
    Replace,
    Rule,
    relabel,
)
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.actions import get_api_endpoints
from fleetscope.sources.metrics import SCRAPE_SECONDS, is_finite
from fleetscope.sources.tables import Source, read_tables
from fleetscope.storage import checkpoint_df

_META_LABEL_PREFIX = "__meta_kubernetes_"


def _build_api_proxy_rules(path: str) -> list[Rule]:
    """Build rules that preserve a node's labels and scrape it at ``path`` through the cluster's API proxy."""
    return [
        LabelMap(f"{_META_LABEL_PREFIX}node_label_(.+)"),
        CopyColumn("__address__", "endpoint"),
        Replace(
            "__metrics_path__",
            f"/api/v1/nodes/$1/proxy/{path}",
            [f"{_META_LABEL_PREFIX}node_name"],
            "(.+)",
        ),
    ]


CLUSTER_RULES: JobRules = {
    "api-endpoints": [
        Keep(
            [
                f"{_META_LABEL_PREFIX}namespace",
                f"{_META_LABEL_PREFIX}service_name",
                f"{_META_LABEL_PREFIX}endpoint_port_name",
            ],
            "default;kubernetes;https",
        )
    ],
    "nodes": _build_api_proxy_rules("metrics"),
    "containers": _build_api_proxy_rules("metrics/cadvisor"),
}


def scrape_target_relabel(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    rules: JobRules = CLUSTER_RULES,
) -> DataFrame:
    """Apply each job's relabelling ``rules`` and return the labels of the retained targets.

    Jobs without rules pass through unchanged. Rules can reference the ``endpoint`` column, which holds
    the model's API address. Writes ``targets`` and ``dropped_targets``.
    """
    targets, results = read_tables(spark, source, "scrape_targets", "action_results")
    discovered_targets = targets.join(
        get_api_endpoints(results), "model", "left"
    ).withColumn("discovered", col("labels"))
    relabelled_targets = checkpoint_df(relabel(discovered_targets, rules))
    retained_targets = relabelled_targets.filter("labels IS NOT NULL")
    dropped_targets = relabelled_targets.filter("labels IS NULL").withColumn(
        "labels", col("discovered")
    )
    output_tables = OutputWriter(spark, out_dir, "scrape_target_relabel").tables(
        targets=retained_targets.select(targets.columns),
        dropped_targets=dropped_targets.select(targets.columns),
    )
    return output_tables["targets"].selectExpr(
        "target_id", "explode(labels) AS (label_name, label_value)", "model", "job"
    )


def scrape_health(
    spark: SparkSession, source: Source, interval_seconds: int = SCRAPE_SECONDS
) -> DataFrame:
    """Report each target's scrape count, gaps, missed scrapes, longest time between scrapes and ``up`` ratio.

    The time between scrapes is rounded to whole intervals, so jitter does not count as a missed scrape.
    """
    targets, samples = read_tables(spark, source, "scrape_targets", "metric_samples")
    up_seq = when((col("metric") == "up") & is_finite(), col("seq"))
    scrapes = samples.groupBy("target_id", "ts").agg(
        max_by("reading", up_seq).alias("up")
    )
    elapsed_seconds = seconds_between("previous.ts", "ts")
    missed_scrapes = greatest(
        floor((elapsed_seconds + interval_seconds / 2) / interval_seconds) - 1, lit(0)
    )
    health = (
        with_previous(
            scrapes,
            ChunkedOrdering.by_time("target_id", order=["ts"]).sized_on(samples),
            ["ts"],
        )
        .groupBy("target_id")
        .agg(
            count("*").alias("scrapes"),
            count_if(missed_scrapes > 0).alias("gaps"),
            F.sum(missed_scrapes).alias("missed"),
            floor(F.max(elapsed_seconds)).alias("longest_seconds"),
            expr("avg(int(up = 1)) AS up_share"),
        )
    )
    return (
        targets.drop("labels")
        .join(health, "target_id", "left")
        .fillna(0, ["scrapes", "gaps", "missed"])
    )
