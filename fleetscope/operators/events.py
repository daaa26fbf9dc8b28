"""Event tables: rows with an arrival number ``seq`` and an event time ``ts``.

Rows that share a ``seq`` are deliveries of one event. Time order is by ``ts``, then ``seq``.
Everything here is an aggregation, so each task reduces its own rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, max_by, struct, when

from fleetscope.storage import checkpoint_df

TIME_ORDER = ("ts", "seq")


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """``seq`` and the given columns, once per event however often it was delivered."""
    return events.select("seq", *columns).distinct()


def deduplicate_events_with_maps(events: DataFrame) -> DataFrame:
    """Like ``once`` on all columns, for rows that hold maps, which cannot be compared."""
    return events.groupBy("seq").agg(
        *(any_value(name).alias(name) for name in events.columns if name != "seq")
    )


def latest_value(value: Column | str, among: Column | None = None) -> Column:
    """Aggregate: the value of the last row in time order, optionally ``among`` the rows that meet a condition."""
    order = struct(*TIME_ORDER)
    return max_by(value, order if among is None else when(among, order))


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """The last row of each key in ``order``. Null is a key value like any other."""
    others = [name for name in rows.columns if name not in keys]
    winners = rows.groupBy(*keys).agg(
        max_by(struct(*others), struct(*order)).alias("winner")
    )
    return winners.select(*keys, "winner.*")


def split_latest_and_rejected(
    events: DataFrame, keys: Sequence[str], accepted: Column
) -> tuple[DataFrame, DataFrame]:
    """The latest accepted event of each key, and every other-than-accepted event once, from a single scan."""
    marked = events.withColumn(
        "rejected_seq", when(accepted, None).otherwise(col("seq"))
    )
    kept = checkpoint_df(latest(marked, [*keys, "rejected_seq"]))
    return (
        kept.filter("rejected_seq IS NULL").drop("rejected_seq"),
        kept.filter("rejected_seq IS NOT NULL").drop("rejected_seq"),
    )


def split_into_increments(events: DataFrame, count: int) -> list[tuple[DataFrame, int]]:
    """The events in arrival order, as up to ``count`` pairs of ``(events, last seq covered)``."""
    low, high = events.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return []
    width = (high - low) // count + 1
    bounds = [
        (start, min(start + width - 1, high)) for start in range(low, high + 1, width)
    ]
    return [
        (events.filter(col("seq").between(start, end)), end) for start, end in bounds
    ]
