"""Sums that count each event exactly once, despite duplicate or out-of-order delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetscope.functions.times import utc_day
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.sinks.outputs import run_concurrently
from fleetscope.storage import checkpoint_df


class IdempotentSumTable:
    """A table of sums, with a ledger of the sequence numbers already processed.

    Each commit of the sums records the matching ledger version, so a failure between the
    two commits loses no data, and replaying the same events has no effect.
    """

    def __init__(self, spark: SparkSession, sums: UpsertTable):
        self._sums = sums
        self._ledger = UpsertTable(
            spark,
            f"{sums.path}_ledger",
            "seq bigint, event_day date",
            None,
            layout={"day": col("event_day")},
        )

    def add(
        self,
        events: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        **progress,
    ) -> None:
        """Aggregate the unprocessed events and merge the result. ``aggregate_fn`` must deduplicate its own input."""
        self._ledger.rewind(self._sums.progress.get("ledger", 0))
        batch_df = events.withColumn("event_day", utc_day("ts"))
        min_seq, max_seq = events.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        # In-order batches skip the ledger lookup. Each ledger file covers a narrow range of seq.
        high_water_mark = self._sums.progress.get("greatest_seq")
        if high_water_mark is not None and min_seq <= high_water_mark:
            processed_df = self._ledger.read(near=batch_df).filter(
                col("seq").between(min_seq, max_seq)
            )
            batch_df, max_seq = checkpoint_df(
                batch_df.join(processed_df, "seq", "left_anti")
            ), max(max_seq, high_water_mark)
        ledger_partitions, sum_partitions = run_concurrently(
            events.sparkSession,
            lambda: self._ledger.prepare(batch_df.select("seq", "event_day")),
            lambda: self._sums.prepare(aggregate_fn(batch_df.drop("event_day"))),
        )
        self._ledger.commit(ledger_partitions)
        self._sums.commit(
            sum_partitions,
            ledger=self._ledger.version,
            greatest_seq=max_seq,
            **progress,
        )
