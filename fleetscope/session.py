"""SparkSession setup and the configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings; they only affect performance and housekeeping.
SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split a high-volume model's skewed join partition even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Documents compress so well that 1 MB of shuffle data takes seconds to parse; small partitions keep all cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every batch and increment reruns the same plans, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SPARK_CONFIG``. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetscope").config(
        map={**SPARK_CONFIG, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
