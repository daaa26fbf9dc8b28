"""Partition a corpus into equal-sized shards clustered by metadata, using a k-d tree.

Each node is split at the weighted median of its widest dimension. All nodes in a level are split
together, and exact medians are found by iterative histogram refinement, so building the tree does
not sort or shuffle the input rows. Only the tree and the histograms, both bounded by the number of
shards, are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType, TimestampType

from fleetscope.llm.tables import materialize_table
from fleetscope.operators.joins import broadcast_if_small

# A row's key along a dimension is its coordinate followed by a tie-breaking hash, each this many bits wide.
_COORDINATE_BITS = 31
_HISTOGRAM_BINS = 1 << 14
_ROWS_PER_BLOCK = 500_000


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size_column: str,
    key_columns: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous row index within the shard in deterministic pseudo-random order.

    Pass either the number of ``shards`` or ``target_bytes`` per shard. A node with an odd number of
    shards is split proportionally instead of in half. Each split is off by at most half a row.

    Numeric and timestamp dimensions are min-max scaled over all rows; other types are treated as
    unordered and positioned by hash. Null and non-finite values sort first. A hash of ``key_columns``
    breaks ties, so a skewed source can span many shards. Rows that also have equal keys share a shard but
    get distinct slots. Null or negative sizes count as 0. With too few rows, some shards stay empty.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and either a positive number of shards or of target bytes."
        )
    data_types = [field.dataType for field in df.select(*dimensions).schema]
    point_columns = [
        greatest(col(size_column).cast("long"), lit(0)).alias("weight"),
        shiftrightunsigned(xxhash64(*key_columns), 64 - _COORDINATE_BITS).alias("tie"),
        *(
            _dimension_value(name, data_type).alias(f"x{axis}")
            for axis, (name, data_type) in enumerate(zip(dimensions, data_types))
        ),
    ]
    axes = [f"x{axis}" for axis in range(len(dimensions))]
    points_df = materialize_table(df.select(*point_columns), "shard-points")
    min_max_exprs = [struct(F.min(axis), F.max(axis)) for axis in axes]
    row_count, total_weight, *ranges = points_df.agg(
        count("*"), F.sum("weight"), *min_max_exprs
    ).first()
    coordinates = {
        axis: _scale_to_coordinate(axis, *bounds) for axis, bounds in zip(axes, ranges)
    }

    tree = _PartitionTree(
        shards or max(1, math.ceil((total_weight or 0) / target_bytes)), axes
    )
    points_df = points_df.withColumns(coordinates)
    while 2**tree.depth < tree.shards:
        tree.split_leaves(points_df)

    # A shard may be far too large for one task, so its rows are numbered in blocks.
    n_blocks = max(64, math.ceil(row_count / tree.shards / _ROWS_PER_BLOCK))
    block = shiftright(col("tie") * n_blocks, _COORDINATE_BITS)
    block_counts_df = (
        tree.descend(points_df)
        .withColumn("block", block)
        .groupBy("shard", "block")
        .count()
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("count")
    offsets_df = materialize_table(
        block_counts_df.select("shard", "block", block_offset.alias("offset")),
        "shard-blocks",
    )

    sharded_df = tree.descend(
        df.select(struct("*").alias("row"), *point_columns).withColumns(coordinates)
    )
    block_window = Window.partitionBy("shard", "block").orderBy(
        "tie", *(col("row")[name] for name in key_columns)
    )
    with_offsets_df = sharded_df.withColumn("block", block).join(
        broadcast_if_small(offsets_df), ["shard", "block"]
    )
    slot = col("offset") + row_number().over(block_window) - 1
    assigned_df = with_offsets_df.select(
        col("row").withField("shard", col("shard")).withField("slot", slot).alias("row")
    )
    return assigned_df.select("row.*")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _dimension_value(name: str, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType | TimestampType):
        value = col(name).cast("double")
        return when(F.abs(value) < math.inf, value)
    return when(isnotnull(name), xxhash64(name).cast("double"))


def _scale_to_coordinate(axis: str, low: float | None, high: float | None) -> Column:
    """Min-max scale a dimension to integer coordinates starting at 1, mapping null to 0."""
    fraction = try_divide(col(axis) / 2 - lit(low) / 2, lit(high) / 2 - lit(low) / 2)
    return when(isnull(axis), 0).otherwise(
        1 + floor(coalesce(fraction, lit(0)) * (2**_COORDINATE_BITS - 2))
    )


def _lookup_in_literal_array(values: Sequence[int | None], index: Column) -> Column:
    """Return ``values[index]``, embedding the list in the plan as a single literal regardless of its length."""
    return get(from_json(lit(json.dumps(values)), "array<long>"), index)


def _split_point(start: Column, end: Column) -> Column:
    """Return the first shard of a node's right child, or null for a single-shard node."""
    return when(end - start > 1, shiftright(start + end, 1))


@dataclass
class _MedianSearch:
    """The key range containing a node's median, and the weight its left child still needs from that range."""

    low: int
    high: int
    lacking: float


class _PartitionTree:
    """A k-d tree in which each node covers the shard range ``[shard, end)`` and is indexed by its ``_split_point``."""

    def __init__(self, shards: int, axes: list[str]):
        self.shards = shards
        self.depth = 0
        self._axes = axes
        self._axis = [0] * shards
        self._last_left = [0] * shards

    def descend(self, points_df: DataFrame) -> DataFrame:
        """Route each point to its leaf and add that leaf's ``shard`` and ``end`` columns."""

        def select_child(node: Column, _: Column) -> Column:
            split = _split_point(node["shard"], node["end"])
            is_right = self._key(split) > _lookup_in_literal_array(
                self._last_left, split
            )
            child = when(is_right, node.withField("shard", split)).otherwise(
                node.withField("end", split)
            )
            return when(split.isNull(), node).otherwise(child)

        root = struct(lit(0), lit(self.shards)).cast("struct<shard: int, end: int>")
        return points_df.select(
            "*",
            inline(
                array(aggregate(array_repeat(lit(0), self.depth), root, select_child))
            ),
        )

    def split_leaves(self, points_df: DataFrame) -> None:
        """Split every leaf that covers more than one shard."""
        routed_df = self.descend(points_df).withColumn(
            "cut", _split_point(col("shard"), col("end"))
        )
        splittable_df = materialize_table(
            routed_df.filter("cut IS NOT NULL"), "shard-level"
        )
        widths_expr = array(*(F.max(axis) - F.min(axis) for axis in self._axes))
        mins_expr = array(*(F.min(axis) for axis in self._axes))
        node_stats_df = splittable_df.groupBy("cut", "shard", "end").agg(
            F.sum("weight"), mins_expr, widths_expr
        )
        searches = {}
        for split, start, end, weight, mins, widths in _collect_aggregate(
            node_stats_df
        ):
            axis = self._axis[split] = widths.index(max(widths))
            max_key = ((mins[axis] + widths[axis] + 1) << _COORDINATE_BITS) - 1
            searches[split] = _MedianSearch(
                mins[axis] << _COORDINATE_BITS,
                max_key,
                weight * (split - start) / (end - start),
            )
        keyed_df = splittable_df.select(
            "cut", "weight", self._key(col("cut")).alias("key")
        )
        while searches:
            searches = self._narrowed(keyed_df, searches)
        self.depth += 1

    def _key(self, split: Column) -> Column:
        coordinate = get(
            array(*self._axes), _lookup_in_literal_array(self._axis, split).cast("int")
        )
        return shiftleft(coordinate, _COORDINATE_BITS) + col("tie")

    def _narrowed(
        self, keyed_df: DataFrame, searches: dict[int, _MedianSearch]
    ) -> dict[int, _MedianSearch]:
        """Narrow each search to the bin containing its median, recording the split threshold once one key remains."""
        low, high = (
            _lookup_in_literal_array(
                [
                    getattr(searches.get(split), bound, None)
                    for split in range(self.shards)
                ],
                col("cut"),
            )
            for bound in ("low", "high")
        )
        bin_width = (
            call_function(
                "div", high - low, lit(max(16, _HISTOGRAM_BINS // len(searches)))
            )
            + 1
        )
        candidates_df = keyed_df.filter(col("key").between(low, high))
        grouped_by_bin = candidates_df.groupBy(
            "cut", call_function("div", col("key") - low, bin_width).alias("bin")
        )
        histograms = defaultdict(list)
        for split, _, *bin_stats in sorted(
            _collect_aggregate(
                grouped_by_bin.agg(F.sum("weight"), F.min("key"), F.max("key"))
            )
        ):
            histograms[split].append(bin_stats)

        pending_searches = {}
        for split, histogram in histograms.items():
            remaining_weight = searches[split].lacking
            for bin_weight, min_key, max_key in histogram:
                if bin_weight >= remaining_weight:
                    break
                remaining_weight -= bin_weight
            if min_key < max_key:
                pending_searches[split] = _MedianSearch(
                    min_key, max_key, remaining_weight
                )
            else:
                self._last_left[split] = (
                    min_key if 2 * remaining_weight >= bin_weight else min_key - 1
                )
        return pending_searches


def _collect_aggregate(agg_df: DataFrame) -> list[tuple]:
    """Collect a bounded-size aggregate, coalescing to one task per core rather than one per shuffle partition."""
    table = agg_df.coalesce(
        agg_df.sparkSession.sparkContext.defaultParallelism
    ).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))
