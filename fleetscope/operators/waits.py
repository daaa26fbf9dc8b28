"""Replay of wait and retry logic over recorded observations."""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    get,
    row_number,
    sort_array,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fleetscope.operators.events import TIME_ORDER
from fleetscope.operators.ordered import ChunkedOrdering

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pairs of a position and a sorted subset of its timestamps, in microseconds.
_Steps = Iterable[tuple[int, list[int]]]
_ROWS_PER_BATCH = 10_000


def compute_sequential_wait(
    observations: DataFrame, ordering: ChunkedOrdering
) -> DataFrame:
    """Compute when each step of a sequential wait over a list of items would have completed.

    An observation records that the item at 0-based position ``pos`` was ready at ``ts``. Position 0
    completes at its first observation, and each later position at its first observation at or after the
    previous one completed. Returns the keys, ``pos``, ``first_seen`` and ``passed_at`` for observed positions.

    Each time chunk is first pruned, in parallel, to the observations needed by a wait entering it at any
    position, normally one per position. Only those reach the sequential scan per key. Both stages stream
    their rows and hold at most the timestamps of one position in one chunk.
    """
    keys = list(ordering.keys)
    chunked = replace(ordering, order=["ts"]).chunked(
        observations.select(*keys, "pos", "ts")
    )
    by_position = chunked.repartition(*keys, "_chunk").groupBy(*keys, "_chunk", "pos")
    steps = by_position.agg(sort_array(collect_set(unix_micros("ts"))).alias("times"))
    pruned = _apply_per_group(steps, _prune_observations).drop("_chunk")
    first_seen, passed_at = (timestamp_micros(get("times", index)) for index in (0, 1))
    return _apply_per_group(
        pruned.repartition(*keys), _compute_completion_times
    ).select(*keys, "pos", first_seen.alias("first_seen"), passed_at.alias("passed_at"))


def _prune_observations(steps: _Steps) -> _Steps:
    """Keep each position's first observation, and its first at or after each possible completion of the previous one."""
    candidates = []
    for pos, times in steps:
        candidates = sorted(
            {
                times[0],
                *(
                    times[bisect_left(times, since)]
                    for since in candidates
                    if since <= times[-1]
                ),
            }
        )
        yield pos, candidates


def _compute_completion_times(steps: _Steps) -> _Steps:
    """Yield each position with its first observation time, followed by its completion time if it completed."""
    next_pos, completed_at = 0, float("-inf")
    for pos, chunks in groupby(steps, itemgetter(0)):
        result_times = []
        for _, times in chunks:
            result_times = result_times or times[:1]
            if pos == next_pos and completed_at <= times[-1]:
                next_pos = pos + 1
                completed_at = times[bisect_left(times, completed_at)]
                result_times.append(completed_at)
        yield pos, result_times


def _apply_per_group(steps: DataFrame, func: Callable[[_Steps], _Steps]) -> DataFrame:
    """Apply ``func`` to each group of ``(group columns, pos, times)`` rows. A group's rows must share a partition."""
    schema = to_arrow_schema(steps.schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        groups = groupby(rows, lambda row: row[:-2])
        results = (
            key + step
            for key, group_rows in groups
            for step in func(row[-2:] for row in group_rows)
        )
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)

    return steps.sortWithinPartitions(steps.columns).mapInArrow(
        process_partition, steps.schema
    )


def compute_retry_outcome(
    attempts: DataFrame, keys: Sequence[str], most_retries: int
) -> DataFrame:
    """Return each retried task's ``outcome``, the number of ``attempts`` counted, and ``decided_at``.

    Attempts have ``ts``, ``seq``, ``succeeded`` and the task's limit ``retries``, which is at most
    ``most_retries``. The outcome is 'succeeded' if any of the first ``retries + 1`` attempts succeeded,
    'exhausted' if that many failed, and 'pending' otherwise. Attempts beyond the limit cannot affect
    the result, and the constant bound lets Spark discard them before the shuffle.
    """
    numbered = (
        attempts.withColumn(
            "attempt_no",
            row_number().over(Window.partitionBy(*keys).orderBy(*TIME_ORDER)),
        )
        .where(col("attempt_no") <= most_retries + 1)
        .where("attempt_no <= retries + 1")
    )
    tasks = numbered.groupBy(*keys, "retries").agg(
        expr("min(IF(succeeded, attempt_no, NULL)) AS success_no"),
        expr("min(IF(succeeded, ts, NULL)) AS success_ts"),
        expr("max(attempt_no) AS made"),
        expr("max(ts) AS last_ts"),
    )
    return tasks.selectExpr(
        *keys,
        "CASE WHEN success_no > 0 THEN 'succeeded' WHEN made > retries THEN 'exhausted' ELSE 'pending' END AS outcome",
        "coalesce(success_no, made) AS attempts",
        "coalesce(success_ts, IF(made > retries, last_ts, NULL)) AS decided_at",
    )
