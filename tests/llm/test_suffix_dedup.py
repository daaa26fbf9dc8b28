"""Tests for duplicate substring removal against a brute-force reference implementation."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from fleetscope.llm.queries import repeated_passages
from fleetscope.llm.suffix_dedup import remove_duplicate_substrings
from fleetscope.llm.suffix_runs import loser_tree_merge
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_ordered_by_id,
    make_documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import get_data_folder, read_records, collect_sorted_rows


def brute_force_dedup(texts: list[str | None], window: int) -> list[dict]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        results.append(
            {
                "kept": bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
                "removed": spans,
            }
        )
    return results


def common_prefix_lengths(strings: list[bytes]) -> list[int]:
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


@pytest.mark.parametrize("count", [1, 2, 5, 16, 37])
def test_loser_tree_merge_returns_sort_order_and_common_prefix_lengths(count):
    rng = random.Random(count)
    runs = [
        sorted(bytes(rng.choices(b"\0a\xff", k=5)) for _ in range(rng.randint(1, 60)))
        for _ in range(count)
    ]
    strings = [string for run in runs for string in run]
    matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 5)
    run_prefix_lengths = np.concatenate([common_prefix_lengths(run) for run in runs])
    order, merged_prefix_lengths = loser_tree_merge(
        strings, matrix, run_prefix_lengths, np.array([len(run) for run in runs])
    )
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)
    assert merged_prefix_lengths.tolist() == common_prefix_lengths(sorted(strings))


def test_duplicate_requires_full_window_within_one_document(spark):
    passage = generate_prose(1, 60).encode("ascii", "ignore").decode()[:150]
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"({passage[20:120]})",
        passage[:75],
        passage[75:],
        "z" * 101,
    ]
    removed = [
        result["removed"]
        for result in collect_ordered_by_id(
            remove_duplicate_substrings(make_documents(spark, texts)), "deduplicated"
        )
    ]
    assert removed == [
        [],
        [],
        [{"start": 1, "end": 101}],
        [],
        [],
        [{"start": 1, "end": 101}],
    ]


@pytest.mark.parametrize(
    "window, run_suffixes, fan_out",
    [(100, 150_000, 4096), (100, 300, 3), (12, 2000, 4), (2, 9000, 64)],
)
def test_overlapping_texts_match_brute_force_regardless_of_sort_partitioning(
    spark, window, run_suffixes, fan_out
):
    rng = random.Random(window + fan_out)
    common_line = generate_prose(0, 30)[:85]
    source = generate_prose(1, 300) + "\0" * 150 + "ab" * 120

    def make_fragment() -> str:
        start = rng.randrange(len(source))
        return rng.choice(
            [source[start : start + rng.randint(1, 260)], common_line]
        ) + generate_prose(start, 2)

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(0, 9))) for _ in range(200)
    ] + [generate_prose(2, 14_000) + source]
    ids = rng.sample(range(-500, 500), len(texts))
    result_df = remove_duplicate_substrings(
        make_documents(spark, texts, ids),
        window,
        run_suffixes=run_suffixes,
        fan_out=fan_out,
    )
    assert collect_ordered_by_id(result_df, "deduplicated") == brute_force_dedup(
        [text for _, text in sorted(zip(ids, texts))], window
    )


def test_handles_null_empty_duplicate_and_large_documents(spark):
    first_text = generate_prose(1, 40)
    second_text = generate_prose(2, 40)
    long_text = "x" * 400_000
    texts = [
        None,
        "",
        first_text,
        first_text,
        second_text + "a",
        second_text + "b",
        long_text,
        first_text,
    ]
    ids = [0, 1, 2, 2, 3, 3, 4, None]
    result_df = remove_duplicate_substrings(
        with_clashing_columns(make_documents(spark, texts, ids))
    )
    deduplicated_texts = [
        result["kept"].decode()
        for result in collect_ordered_by_id(result_df, "deduplicated")
    ]
    assert deduplicated_texts[:4] + deduplicated_texts[6:] == [
        "",
        "",
        first_text,
        first_text,
        "x",
        "",
    ]
    assert set(deduplicated_texts[4:6]) in (
        {second_text + "a", "b"},
        {"a", second_text + "b"},
    )
    assert_clashing_columns_preserved(result_df)
    assert remove_duplicate_substrings(make_documents(spark, [])).toArrow().shape == (
        0,
        3,
    )


def test_full_table_matches_brute_force(spark):
    docs = sorted(
        read_records(get_data_folder("sf0.01"), "documents"),
        key=lambda doc: doc["doc_id"],
    )
    expected = [
        (
            doc["doc_id"],
            size := len(doc["text"].encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc, (retained_bytes, spans) in zip(
            docs,
            map(dict.values, brute_force_dedup([doc["text"] for doc in docs], 100)),
        )
    ]
    assert (
        collect_sorted_rows(repeated_passages(spark, get_data_folder("sf0.01")))
        == expected
    )
