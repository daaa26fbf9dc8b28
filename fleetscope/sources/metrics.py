"""Helpers for metric samples. A *series* is identified by its target and metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

SCRAPE_SECONDS = 30
CPU, MEMORY, DISK = USAGE_METRICS = ("cpu_percent", "mem_percent", "disk_percent")


def is_finite() -> Column:
    """Check whether ``reading`` is finite (null if null). NaN is excluded because Spark orders it above infinity."""
    return F.abs("reading") < float("inf")


def filter_finite_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return the samples with a finite reading, optionally filtered to ``metrics``."""
    finite_df = samples.filter(is_finite())
    return finite_df.filter(col("metric").isin(*metrics)) if metrics else finite_df


def get_series_points(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return ``(target_id, metric, ts, reading)`` with the last finite reading received per series and timestamp."""
    return (
        filter_finite_samples(samples, *metrics)
        .groupBy("target_id", "metric", "ts")
        .agg(max_by("reading", "seq").alias("reading"))
    )
