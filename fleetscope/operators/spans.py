"""Aggregation of events within time spans, without a range join."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from fleetscope.operators.events import TIME_ORDER
from fleetscope.operators.ordered import ChunkedOrdering, with_running_aggregates

# Tie-break order for equal timestamps, which makes both span boundaries inclusive.
_OPENS, _EVENT, _CLOSES = -1, 0, 1


def aggregate_span_events(
    spans: DataFrame, events: DataFrame, ordering: ChunkedOrdering
) -> DataFrame:
    """Add ``n_events`` and the struct ``last_event`` (null if there are no events) to each distinct span.

    A span covers its key's events from ``span_start`` to ``span_end``, inclusive. A range join would
    emit O(spans * events) rows for a hot key. Instead, each span adds two boundary rows to the key's
    timeline, and its event count is the difference between the running counts at those rows.
    """
    keys = ordering.keys
    fields = [
        *TIME_ORDER,
        *(name for name in events.columns if name not in (*keys, *TIME_ORDER)),
    ]
    event_rows = events.select(
        *keys, *TIME_ORDER, struct(*fields).alias("last_event")
    ).selectExpr("*", f"{_EVENT} AS side", "1L AS n_events")
    boundary_rows = spans.selectExpr(
        *keys,
        "struct(*) AS span",
        f"stack(2, span_start, {_OPENS}, span_end, {_CLOSES}) AS (ts, side)",
    )
    timeline = event_rows.unionByName(boundary_rows, allowMissingColumns=True)
    return (
        with_running_aggregates(
            timeline,
            replace(ordering, order=["ts", "side", "seq"]),
            n_events=F.sum,
            last_event=F.max,
        )
        .filter(col("side") != _EVENT)
        .groupBy("span")
        .agg(
            expr("nvl(sum(side * n_events), 0) AS n_events"),
            F.max("last_event").alias("last_event"),
        )
        .selectExpr(
            "span.*", "n_events", "IF(n_events > 0, last_event, NULL) AS last_event"
        )
    )
