"""A deduplicated Parquet event store, partitioned by day or hour."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetscope.operators.ranges import range_partition_by_size, estimate_table_bytes
from fleetscope.sources.tables import create_empty_df
from fleetscope.storage import Folder


class EventStore:
    """Stores events partitioned by ``layout``, whose first column is the *period*, such as the UTC day or hour.

    Duplicates of an event share a period, so a write only needs to check the periods it touches. Both
    ``append`` and ``reload`` are idempotent, so retries after a crash or redelivery add no duplicates.
    Files are sorted by ``sort_by``, so selective filters on that column skip most of each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: Sequence[str],
        sort_by: str = "seq",
    ):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._nothing = create_empty_df(spark, schema)
        self._layout = list(layout)
        self._period = layout[0]
        self._sort_by = sort_by

    def read(self, periods: Iterable[dt.date | int] | None = None) -> DataFrame:
        """Read the stored events. If ``periods`` is given, list and scan only those partitions."""
        folders = self._period_folders()
        if periods is not None:
            folders = sorted(
                {f"{self._period}={period}" for period in periods}.intersection(folders)
            )
        if not folders:
            return self._nothing
        reader = self._spark.read.schema(self._nothing.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            self._nothing.columns
        )

    def near(self, df: DataFrame, column: str) -> DataFrame:
        """Read the stored events for the periods in ``df``, limited to its min/max range of ``column``."""
        if not self._period_folders():
            return self._nothing
        period_bounds = (
            df.groupBy(self._period).agg(F.min(column), F.max(column)).collect()
        )
        if not period_bounds:
            return self._nothing
        periods, min_values, max_values = zip(*period_bounds)
        return self.read(periods).filter(
            col(column).between(min(min_values), max(max_values))
        )

    def append(self, events: DataFrame) -> None:
        """Append events that are not already stored. No files are rewritten, which suits frequent small batches."""
        new_events = events.join(self.near(events, "seq"), "seq", "left_anti")
        # By default appends share a staging folder, so this write could commit files left by a killed one.
        staging_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        self._writer(new_events, estimate_table_bytes(events)).options(
            **staging_options
        ).parquet(self.path, mode="append")

    def reload(self, events: DataFrame) -> None:
        """Overwrite the affected periods with the union of their stored events and ``events``, compacting them."""
        if self._period_folders():
            periods = [
                period for (period,) in events.select(self._period).distinct().collect()
            ]
            events = events.unionByName(self.read(periods))
        writer = self._writer(events, estimate_table_bytes(events))
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def _period_folders(self) -> list[str]:
        return self._folder.glob(f"{self._period}=*")

    def _writer(self, events: DataFrame, total_bytes: int) -> DataFrameWriter:
        # One shuffle co-locates duplicates, yields one file per small partition, and splits large ones across tasks.
        deduped = range_partition_by_size(
            events.select(self._nothing.columns), [*self._layout, "seq"], total_bytes
        ).distinct()
        return deduped.sortWithinPartitions(
            *self._layout, self._sort_by
        ).write.partitionBy(*self._layout)
