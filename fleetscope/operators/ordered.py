"""Order-dependent operators that stay parallel under heavy key skew.

A window partitioned by key sorts all of that key's rows in one task. These operators split the rows
into *chunks* instead. Each chunk is processed independently, and only one or two rows per chunk enter
the per-key window. Chunk boundaries affect load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from fleetscope.functions.times import HOUR, time_bucket_index
from fleetscope.operators.events import TIME_ORDER
from fleetscope.storage import checkpoint_df

# Maximum number of rows to sort in a single task.
CHUNK_ROWS = 5_000_000

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class ChunkedOrdering:
    """An ordering that groups rows by ``keys``, sorts them by ``order`` and splits them into chunks.

    ``chunk`` is any non-null expression that is non-decreasing in the sort order, such as a timestamp's
    hourly bucket. If None, the rows are range partitioned into equal-sized chunks instead. This costs
    an extra shuffle, but stays balanced regardless of skew.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column | None
    descending: bool = False

    @classmethod
    def by_time(cls, *keys: str, order: Sequence[str] = TIME_ORDER) -> ChunkedOrdering:
        """Create a per-key time ordering with hourly chunks; the first column of ``order`` is the timestamp."""
        return cls(keys, order, time_bucket_index(order[0], HOUR))

    def sized_on(self, df: DataFrame, rows_each: int = 1) -> ChunkedOrdering:
        """Return this ordering, or a range-partitioned copy if any key's chunks would be too large or too many.

        ``df`` is a proxy for the data to be ordered, with each row counted as ``rows_each`` rows, since a
        raw table is cheaper to count than a derived one. Key columns missing from ``df`` are ignored.
        """
        keys = [key for key in self.keys if key in df.columns]
        chunk_sizes = df.groupBy(*keys, self.chunk).count()
        key_loads = chunk_sizes.groupBy(*keys).agg(
            greatest(F.max("count") * rows_each, count("*")).alias("load")
        )
        return (
            self
            if key_loads.filter(col("load") > CHUNK_ROWS).isEmpty()
            else replace(self, chunk=None)
        )

    def chunked(self, df: DataFrame) -> DataFrame:
        """Add the ``_chunk`` column. Rows with equal sort keys share a chunk."""
        if self.chunk is not None:
            return df.withColumn("_chunk", self.chunk)
        # Spark samples range boundaries at random, so checkpoint to keep them stable across reads.
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return checkpoint_df(partitioned.withColumn("_chunk", spark_partition_id()))

    def _sorted(self, columns: Sequence[str]) -> list[Column | str]:
        return [desc(name) if self.descending else name for name in columns]

    def inside_chunk(self, *leading_order: Column) -> WindowSpec:
        """Return the window over the rows of a single chunk."""
        return Window.partitionBy(*self.keys, "_chunk").orderBy(
            *leading_order, *self._sorted(self.order)
        )

    def across_chunks(self, *tie_breakers: str) -> WindowSpec:
        """Return the per-key window over the few boundary or summary rows of each chunk."""
        return Window.partitionBy(*self.keys).orderBy(
            *self._sorted(["_chunk", *tie_breakers])
        )


def with_previous(
    df: DataFrame,
    ordering: ChunkedOrdering,
    columns: Sequence[str],
    name: str = "previous",
) -> DataFrame:
    """Add the struct ``name`` with ``columns`` from the previous row, or null for a key's first row.

    The sort order must be unique within each key.
    """

    def lag_struct(window: WindowSpec) -> Column:
        values = struct(*(lag(column).over(window).alias(column) for column in columns))
        return when(lag("_chunk").over(window).isNotNull(), values)

    chunk_window = ordering.inside_chunk()
    lagged = ordering.chunked(df).withColumns(
        {
            "_local": lag_struct(chunk_window),
            "_closes": lead("_chunk").over(chunk_window).isNull(),
        }
    )
    # Both branches reuse the same shuffle. A chunk's first row takes its values from the previous chunk's last row.
    non_first_rows = lagged.filter("_local IS NOT NULL").withColumn(name, col("_local"))
    first_rows = (
        lagged.filter("_local IS NULL OR _closes")
        .withColumn(name, lag_struct(ordering.across_chunks(*ordering.order)))
        .filter("_local IS NULL")
    )
    return non_first_rows.unionByName(first_rows).drop("_chunk", "_local", "_closes")


def with_next(
    df: DataFrame, ordering: ChunkedOrdering, columns: Sequence[str], name: str = "next"
) -> DataFrame:
    """Add the struct ``name`` with ``columns`` from the next row, or null for a key's last row."""
    return with_previous(
        df, replace(ordering, descending=not ordering.descending), columns, name
    )


def with_running_aggregates(
    df: DataFrame, ordering: ChunkedOrdering, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Replace each named column with its cumulative aggregate per key, including the current row.

    Each aggregate must give the same result on partial aggregates as on raw rows, as ``sum``, ``min``
    and ``max`` do. Each chunk is seeded with one extra row holding the aggregates of all earlier chunks.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate(name).over(window) for name, aggregate in aggregates.items()
        }

    chunked = ordering.chunked(df).withColumn("_seed", lit(False))
    seeds = (
        chunked.groupBy(*ordering.keys, "_chunk")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                **aggregate_over(
                    ordering.across_chunks().rowsBetween(*_PRECEDING_FRAME)
                ),
                "_seed": lit(True),
            }
        )
        .dropna("all", subset=list(aggregates))
    )
    return (
        chunked.unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                ordering.inside_chunk(desc("_seed")).rowsBetween(*_CUMULATIVE_FRAME)
            )
        )
        .filter("NOT _seed")
        .drop("_chunk", "_seed")
    )


def with_row_number(df: DataFrame, ordering: ChunkedOrdering, name: str) -> DataFrame:
    """Add the column ``name`` with the 1-based row number within each key."""
    return with_running_aggregates(
        df.withColumn(name, lit(1).cast("bigint")), ordering, **{name: F.sum}
    )


def as_of_join(
    left: DataFrame, right: DataFrame, ordering: ChunkedOrdering, name: str
) -> DataFrame:
    """Add the struct ``name`` to each left row: the latest right row for its key at or before it, or null.

    The two sides are compared on the first column of the (ascending) order; the remaining columns
    break ties among right rows. Null keys never match. The cost is a sort, never a Cartesian product.
    """
    keys, (as_of_column, *tie_breakers) = list(ordering.keys), ordering.order
    fields = [
        *ordering.order,
        *(column for column in right.columns if column not in (*keys, *ordering.order)),
    ]
    right_structs = right.dropna(subset=keys).select(
        *keys, *ordering.order, struct(*fields).alias(name)
    )
    timeline = left.unionByName(right_structs, allowMissingColumns=True).withColumn(
        "_probe", isnull(name)
    )
    right_first = replace(ordering, order=[as_of_column, "_probe", *tie_breakers])
    return (
        with_running_aggregates(timeline, right_first, **{name: F.max})
        .filter("_probe")
        .select(*left.columns, name)
    )


def collapse_runs(df: DataFrame, ordering: ChunkedOrdering, value: str) -> DataFrame:
    """Collapse each run of consecutive rows with the same ``value`` into one row, using null-safe equality.

    Returns the keys, ``run_no`` (1-based), ``value``, ``first_ts``, ``last_ts``, ``next_ts`` (the start
    of the next run) and ``observations``. Timestamps come from the first order column. Rows that are
    equal on all order columns are treated as duplicates and counted once.
    """
    keys = ordering.keys
    chunk_runs = checkpoint_df(_collapse_runs_per_chunk(df, ordering, value))
    is_boundary = expr("_piece = 0 OR next_ts IS NULL")

    key_window = ordering.across_chunks("_piece")
    continues_run = lag(struct(value)).over(key_window).eqNullSafe(struct(value))
    run_increment = (
        when(col("_piece") > 0, col("_piece")).when(continues_run, 0).otherwise(1)
    )
    boundary_runs = (
        chunk_runs.filter(is_boundary)
        .withColumns(
            {
                "_begun": run_increment,
                "next_ts": coalesce("next_ts", lead("first_ts").over(key_window)),
            }
        )
        .withColumn(
            "run_no", F.sum("_begun").over(key_window.rowsBetween(*_CUMULATIVE_FRAME))
        )
    )
    merged_runs = boundary_runs.groupBy(*keys, "run_no", value).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        max_by("next_ts", "_chunk").alias("next_ts"),
        F.sum("observations").alias("observations"),
    )
    # Joining on a struct makes the join null-safe, matching how the windows treat null keys.
    chunk_id = struct(*keys, "_chunk").alias("_chunk_id")
    interior_runs = (
        chunk_runs.filter(~is_boundary)
        .select("*", chunk_id)
        .join(
            boundary_runs.filter("_piece = 0").select(chunk_id, "run_no"), "_chunk_id"
        )
        .withColumn("run_no", expr("run_no + _piece"))
    )
    return merged_runs.unionByName(
        interior_runs.select(merged_runs.columns)
    ).withColumn("run_no", col("run_no").cast("int"))


def _collapse_runs_per_chunk(
    df: DataFrame, ordering: ChunkedOrdering, value: str
) -> DataFrame:
    """Return each chunk's runs, numbered from 0 in ``_piece``; ``next_ts`` is null for a chunk's last run."""
    chunk_window = ordering.inside_chunk()
    ts = ordering.order[0]
    is_duplicate = reduce(
        and_,
        (lag(name).over(chunk_window).eqNullSafe(col(name)) for name in ordering.order),
    )
    return (
        ordering.chunked(df)
        .withColumns(
            {
                "_changed": lag(struct(value)).over(chunk_window) != struct(value),
                "_is_copy": is_duplicate,
            }
        )
        .withColumn(
            "_piece",
            count_if("_changed").over(chunk_window.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy(*ordering.keys, "_chunk", "_piece", value)
        .agg(
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            expr("count_if(NOT _is_copy) AS observations"),
        )
        .withColumn("next_ts", lead("first_ts").over(chunk_window.orderBy("_piece")))
    )
