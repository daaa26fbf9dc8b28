"""Exact substring deduplication using a suffix array built by a distributed merge sort.

Each task sorts its partition's suffixes into runs, resolves local duplicates, and shuffles the
remaining suffixes as front-coded blocks, partitioned by a hash of their leading bytes. The receiving
task merges its blocks with a loser tree, which also yields the longest common prefix (LCP) lengths
used to detect duplicates. These steps are implemented in ``suffix_runs``. Hashes are used only to
select and partition suffixes; equality is always checked on the bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    length,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetscope.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    find_run_starts,
    to_binary_or_empty,
)
from fleetscope.llm.suffix_runs import (
    SPAN_DTYPE,
    SuffixRun,
    iter_anchored_suffixes,
    core_length,
    encode_front_coded,
    merge_spans,
    merge_sorted_runs,
    hash_rows,
    deduplicate_run,
    build_sorted_run,
)
from fleetscope.llm.tables import materialize_table, unique_column_name

# Each shuffle row holds either a front-coded block or an already resolved duplicate span.
_SHUFFLE_SCHEMA = pa.schema(
    {
        "slot": pa.int32(),
        "block": pa.binary(),
        **{name: pa.from_numpy_dtype(SPAN_DTYPE[name]) for name in SPAN_DTYPE.names},
    }
)
_MAX_DOC_ID = 2**63 - 1
_MAX_HOT_CORES = 1_000_000
_SAMPLES_PER_HOT_CORE = 200


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    run_suffixes: int = 150_000,
    fan_out: int = 4096,
) -> DataFrame:
    """Add a ``deduplicated`` struct with each text's ``kept`` bytes and ``removed`` spans ``[start, end)``.

    A byte is removed if it lies in a ``window``-byte substring that also occurs earlier, either in a
    document with a smaller integer id or at a lower offset in the same document. Substrings never cross
    document boundaries. A span may split a multibyte character, so ``kept`` is binary.

    All rows are preserved. Null text is treated as empty and null ids sort last. Rows with the same id
    and text count as one document and get the same result; different texts with the same id are
    ordered by hash.

    Each task holds about ``run_suffixes`` suffixes and shuffles them to at most ``fan_out`` partitions.
    A corpus that needs more tasks is shuffled in multiple levels. Neither setting affects the result.
    """
    if not 2 <= window <= 1000:
        raise ValueError("The window must be from 2 to 1000 bytes long.")
    key = _key(id_column, text_column)
    texts = docs.select(
        key.alias("key"), to_binary_or_empty(text_column).alias("text")
    ).select("key.*", "text")
    spans = materialize_table(
        _find_duplicate_spans(texts, window, run_suffixes, fan_out), "repeated-spans"
    )

    # A document's spans are scattered across partitions, so map-side aggregation would not help.
    key_column = unique_column_name(docs, "key")
    spans_column = unique_column_name(docs, "spans")
    spans = spans.withColumn(key_column, struct("doc", "variant")).repartition(
        key_column
    )
    spans_by_doc = spans.groupBy(key_column).agg(
        collect_list(struct("start", "end")).alias(spans_column)
    )
    remove_spans_udf = arrow_udf(
        _remove_spans,
        "struct<kept: binary, removed: array<struct<start: int, end: int>>>",
    )
    joined = docs.withColumn(key_column, key).join(spans_by_doc, key_column, "left")
    return joined.withColumn(
        "deduplicated", remove_spans_udf(to_binary_or_empty(text_column), spans_column)
    ).drop(key_column, spans_column)


def _key(id_column: str, text_column: str) -> Column:
    doc_id = coalesce(col(id_column).cast("long"), lit(_MAX_DOC_ID))
    return struct(
        doc_id.alias("doc"), F.hash(to_binary_or_empty(text_column)).alias("variant")
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, run_suffixes: int, fan_out: int
) -> DataFrame:
    """Return possibly overlapping ``(doc, variant, start, end)`` spans covering exactly the duplicate windows."""
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    estimated_suffixes = 2 * total_bytes / (window - core_length(window) + 2)
    num_tasks = max(
        estimated_suffixes / run_suffixes,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        2,
    )
    num_levels = math.ceil(math.log(num_tasks, fan_out))
    hot_cores = _estimate_hot_cores(texts, window, run_suffixes // 2)
    merge_sort = _MergeSort(
        window, run_suffixes, math.ceil(num_tasks ** (1 / num_levels)), num_levels
    )

    # Sort deterministically so that a retried task produces the same runs as the lost attempt.
    sorted_texts = texts.sortWithinPartitions("doc", "variant")
    shuffle_rows = sorted_texts.mapInArrow(
        partial(merge_sort.make_runs, hot_cores), from_arrow_schema(_SHUFFLE_SCHEMA)
    )
    for level in range(1, num_levels + 1):
        repartitioned = shuffle_rows.repartitionById(merge_sort.slots, "slot")
        shuffle_rows = repartitioned.mapInArrow(
            partial(merge_sort.merge_runs, level), from_arrow_schema(_SHUFFLE_SCHEMA)
        )
    return shuffle_rows.select(*SPAN_DTYPE.names)


def _iter_suffix_runs(
    batches: Iterator[pa.RecordBatch], window: int, hot_cores: np.ndarray
) -> Iterator[SuffixRun]:
    for batch in batches:
        doc_ids = batch["doc"].to_numpy()
        variants = batch["variant"].to_numpy()
        yield from iter_anchored_suffixes(
            *flatten_bytes(batch["text"]), doc_ids, variants, window, hot_cores
        )


def _estimate_hot_cores(
    texts: DataFrame, window: int, skew_threshold: int
) -> np.ndarray:
    """Return the hashes of cores that prefix more than ``skew_threshold`` distinct suffixes, as in boilerplate.

    Counts are estimated from a sample and used only to mitigate skew, so missing a hot core does not
    affect correctness. Duplicate suffixes are not counted because each run emits only the first occurrence.
    """

    def hash_cores_and_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in _iter_suffix_runs(batches, window, np.empty(0, np.int64)):
            yield pa.record_batch(
                {
                    "core": run.routes(),
                    "context": hash_rows(np.hstack([run.text, run.before])),
                }
            )

    sample_fraction = min(1.0, _SAMPLES_PER_HOT_CORE / max(skew_threshold, 1))
    sampled_cores = texts.sample(sample_fraction, seed=0).mapInArrow(
        hash_cores_and_contexts, "core long, context long"
    )
    hot_cores = (
        sampled_cores.distinct()
        .groupBy("core")
        .count()
        .where(col("count") > skew_threshold * sample_fraction)
    )
    return np.sort(
        hot_cores.orderBy(desc("count"), "core")
        .limit(_MAX_HOT_CORES)
        .toArrow()["core"]
        .to_numpy()
    )


@dataclass(frozen=True)
class _MergeSort:
    """Multi-level merge sort in which each level determines one base-``fan`` digit of a suffix's final partition id."""

    window: int
    run_suffixes: int
    fan: int
    levels: int

    @property
    def slots(self) -> int:
        return self.fan**self.levels

    def make_runs(
        self, hot_cores: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks, num_buffered = [], 0
        for chunk in _iter_suffix_runs(batches, self.window, hot_cores):
            chunks.append(chunk)
            num_buffered += len(chunk.place)
            if num_buffered >= self.run_suffixes:
                run = build_sorted_run(chunks)
                chunks = []
                num_buffered = 0
                yield from self._pass_on(run, 0)
        if num_buffered:
            yield from self._pass_on(build_sorted_run(chunks), 0)

    def merge_runs(
        self, level: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            blocks += batch["block"].drop_null().to_pylist()
            yield batch.filter(batch["block"].is_null()).cast(_SHUFFLE_SCHEMA)
        if blocks:
            yield from self._pass_on(merge_sorted_runs(blocks, self.window), level)

    def _pass_on(self, run: SuffixRun, level: int) -> Iterator[pa.RecordBatch]:
        spans, retained_indices = deduplicate_run(run)
        span_partition_ids = (spans["doc"] ^ spans["variant"]) % self.slots
        columns = [
            span_partition_ids,
            pa.nulls(len(spans)),
            *(spans[name] for name in SPAN_DTYPE.names),
        ]
        yield pa.record_batch(columns, schema=_SHUFFLE_SCHEMA)
        if level == self.levels:
            return
        num_buckets = self.fan ** (level + 1)
        source_group = TaskContext.get().partitionId() // self.fan**level
        partition_ids = (
            run.routes()[retained_indices] % num_buckets + num_buckets * source_group
        ) % self.slots
        order = np.argsort(partition_ids, kind="stable")
        starts = find_run_starts(partition_ids[order])
        blocks = [
            encode_front_coded(run.subset(indices))
            for indices in np.split(retained_indices[order], starts[1:])
        ]
        null_span_columns = [pa.nulls(len(blocks))] * len(SPAN_DTYPE.names)
        yield pa.record_batch(
            [partition_ids[order][starts], blocks, *null_span_columns],
            schema=_SHUFFLE_SCHEMA,
        )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Remove the ``found`` spans from each text and return the remaining bytes with the merged spans."""
    data, offsets = flatten_bytes(texts)
    flat_spans = found.flatten()
    spans = np.zeros(len(flat_spans), SPAN_DTYPE)
    spans["doc"], spans["start"], spans["end"] = (
        found.value_parent_indices(),
        *flat_spans.flatten(),
    )
    spans = merge_spans(spans)

    boundaries = (
        np.column_stack([spans["start"], spans["end"]]) + offsets[spans["doc"], None]
    )
    segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(spans["doc"], np.arange(len(offsets)))
    kept = unflatten_bytes(
        data[keep_mask],
        offsets - sizes_to_offsets(spans["end"] - spans["start"])[span_offsets],
    )
    span_structs = pa.StructArray.from_arrays(
        [spans["start"], spans["end"]], ["start", "end"]
    )
    removed = pa.ListArray.from_arrays(span_offsets, span_structs)
    return pa.StructArray.from_arrays(
        [kept.cast(pa.binary()), removed], ["kept", "removed"]
    )
