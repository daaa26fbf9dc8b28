"""Tests for k-d tree sharding, validated against a sort-based reference implementation."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fleetscope.llm.queries import document_shards
from fleetscope.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_ordered_by_id,
    table,
    with_clashing_columns,
)
from tests.support import (
    get_data_folder,
    list_data_files,
    read_records,
    collect_sorted_rows,
)


def reference_shard_assignments(
    points: list[tuple], start_shard: int, end_shard: int
) -> dict[int, int]:
    """Map the ID of each ``(id, size, x, y)`` point to its shard. Assumes x and y span the same range."""
    if end_shard - start_shard == 1:
        return {point[0]: start_shard for point in points}
    axis = max(
        (2, 3),
        key=lambda axis: max(p[axis] for p in points) - min(p[axis] for p in points),
    )
    points, mid_shard = (
        sorted(points, key=lambda point: point[axis]),
        (start_shard + end_shard) // 2,
    )
    target_size = (
        sum(point[1] for point in points)
        * (mid_shard - start_shard)
        / (end_shard - start_shard)
    )
    split_index = min(
        range(len(points)),
        key=lambda index: (
            abs(sum(point[1] for point in points[:index]) - target_size),
            -index,
        ),
    )
    return reference_shard_assignments(
        points[:split_index], start_shard, mid_shard
    ) | reference_shard_assignments(points[split_index:], mid_shard, end_shard)


def get_contiguous_shard_sizes(sharded_df) -> list[int]:
    slots_by_shard = defaultdict(list)
    sizes = defaultdict(int)
    for row in sharded_df.select("shard", "slot", "size").toArrow().to_pylist():
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"] or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def test_splits_at_weighted_median_of_widest_dimension(spark, out_dir):
    rng = random.Random(1)
    points = [(0, 5, 0.0, 0.0), (1, 5, 1.0, 1.0)]
    points += [
        (doc_id, rng.randint(1, 99), rng.random() ** 3, rng.random())
        for doc_id in range(2, 400)
    ]
    sharded_df = assign_shards(
        table(spark, "doc_id long, size long, x double, y double", points),
        ["x", "y"],
        "size",
        ["doc_id"],
        7,
    )
    assert dict(
        enumerate(collect_ordered_by_id(sharded_df, "shard"))
    ) == reference_shard_assignments(points, 0, 7)

    write_shards(sharded_df, out_dir)
    slots = [
        slot
        for file in list_data_files(f"{out_dir}/shard=3")
        for slot in pq.read_table(file)["slot"].to_pylist()
    ]
    assert slots and slots == list(range(len(slots)))


def test_splits_single_source_by_target_size(spark):
    docs_df = table(
        spark,
        "doc_id long, size long, source string",
        [(doc_id, 10, "one") for doc_id in range(900)],
    )
    assert (
        get_contiguous_shard_sizes(
            assign_shards(docs_df, ["source"], "size", ["doc_id"], target_bytes=3100)
        )
        == [3000] * 3
    )


def test_handles_edge_case_rows(spark):
    schema = "doc_id long, size long, x double, source string, shard string"
    edge_case_rows = [
        (None,) * 5,
        (1, -3, float("nan"), "", "old"),
        (2, 10**12, float("inf"), None, "old"),
    ] + [(3, 5, 1.0, "a", "old")] * 3
    sharded_df = assign_shards(
        with_clashing_columns(table(spark, schema, edge_case_rows)),
        ["x", "source"],
        "size",
        ["doc_id"],
        4,
    )
    assert len(get_contiguous_shard_sizes(sharded_df)) <= 4
    shards = collect_ordered_by_id(sharded_df, "shard")
    assert len(shards) == 6 and len(set(shards[2:5])) == 1
    assert_clashing_columns_preserved(sharded_df)
    assert (
        assign_shards(
            table(spark, schema, []), ["x", "source"], "size", ["doc_id"], 2
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        assign_shards(sharded_df, ["x"], "size", ["doc_id"])


def test_full_table_shards_are_balanced(spark):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_records(get_data_folder("sf0.01"), "documents")
    }
    sharded_df = document_shards(spark, get_data_folder("sf0.01"))
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(
        sharded_df, "doc_id", "size", "text_crc32"
    ) == collect_sorted_rows(expected)
    sizes = get_contiguous_shard_sizes(sharded_df)
    assert len(sizes) == 24
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= max(
        map(len, texts.values())
    )
