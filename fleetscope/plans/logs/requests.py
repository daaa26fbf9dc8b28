"""Parsing and reporting of web requests in service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract, split

from fleetscope.functions.columns import materialize_column
from fleetscope.functions.times import HOUR, time_bucket_start
from fleetscope.operators.events import deduplicate_events
from fleetscope.operators.quantiles import nearest_rank, values_at_ranks
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.logs import parse_log_records
from fleetscope.sources.tables import Source, read_table

# Matches METHOD /PATH STATUS and an optional duration as complete fields on a message's first line.
_REQUEST_PATTERN = r"\A[A-Z]++ /[^ \n]*+ [0-9]{3}(?: [0-9]{1,9}ms)?(?= |\r?\n|\z)"


def parse_web_requests(log_lines: DataFrame) -> DataFrame:
    """Parse request log lines into deduplicated ``(seq, ts, host, method, path, status, duration_ms)`` rows."""
    fields = materialize_column(
        split(regexp_extract("message", _REQUEST_PATTERN, 0), " ")
    )
    return deduplicate_events(
        parse_log_records(log_lines)
        .withColumn("fields", fields)
        .filter("size(fields) >= 3"),
        "ts",
        "host",
        expr("fields[0] AS method"),
        expr("fields[1] AS path"),
        expr("int(fields[2]) AS status"),
        expr("bigint(replace(get(fields, 3), 'ms')) AS duration_ms"),
    )


def request_log_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Report request count, server errors, and mean and exact p95 latency per route and hour.

    A route is the first segment of a path. Writes ``requests`` and ``report``.
    """
    writer = OutputWriter(spark, out_dir, "request_log_report")
    requests = writer.table(
        "requests", parse_web_requests(read_table(spark, source, "log_lines"))
    ).withColumns(
        {
            "route": regexp_extract("path", r"\A/[^/?]*", 0),
            "hour_start": time_bucket_start("ts", HOUR),
        }
    )
    group_keys = ["route", "hour_start"]
    totals = requests.groupBy(*group_keys).agg(
        expr("count(*) AS requests"),
        expr("count_if(status BETWEEN 500 AND 599) AS server_errors"),
        expr("count(duration_ms) AS timed"),
        expr("avg(duration_ms) AS mean_ms"),
    )
    p95_latency = values_at_ranks(
        requests, group_keys, "duration_ms", {"p95_ms": nearest_rank(95)}
    )
    return writer.table("report", totals.join(p95_latency, group_keys, "left"))
