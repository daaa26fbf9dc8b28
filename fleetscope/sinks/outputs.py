"""Helpers for writing a job's results to its output folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources.tables import Source, read_malformed_input
from fleetscope.storage import new_scratch_path


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small ones use the cores that large ones leave idle.

    Checkpoint any shared lineage first. This avoids recomputation, and Spark cannot safely
    constant-fold a shared expression, such as a regular expression, from two threads at once.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class OutputWriter:
    """Writes named outputs under one folder. Reusing a name overwrites only that output.

    Without ``out_dir``, outputs go to a new folder named after the job inside the shared scratch folder.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, job: str):
        self._spark = spark
        self._folder = str(out_dir) if out_dir else new_scratch_path(spark, job)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self._folder}/{name}"

    def table(
        self, name: str, df: DataFrame, folders_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table partitioned by ``folders_by`` and read it back, so callers avoid recomputing it."""
        output_df = df.hint("rebalance", *folders_by) if folders_by else df
        output_df.write.parquet(
            self.path(name), mode="overwrite", partitionBy=list(folders_by)
        )
        return (
            self._spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the written tables by name."""
        written_dfs = run_concurrently(
            self._spark, *(partial(self.table, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written_dfs))

    def json_lines(self, name: str, df: DataFrame) -> None:
        """Write one JSON object per line, including null fields."""
        df.write.json(self.path(name), mode="overwrite", ignoreNullFields=False)

    def quarantine(self, source: Source, table_name: str) -> None:
        """If an input table is read from raw files, write its malformed input to ``unreadable_input/<table_name>``."""
        if (
            malformed_df := read_malformed_input(self._spark, source, table_name)
        ) is not None:
            self.table(f"unreadable_input/{table_name}", malformed_df)
