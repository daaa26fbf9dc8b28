"""Tests for benchmark overlap detection, validated against brute-force alignment."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from fleetscope.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    mark_contamination,
)
from fleetscope.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_ordered_by_id,
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import get_data_folder, read_records

ITEM_WORDS = [f"w{index}" for index in range(13)]


def make_benchmark(spark, texts):
    return table(spark, "item_id long, text string", enumerate(texts))


def replace_item_words(positions) -> str:
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(ITEM_WORDS)
    )


def brute_force_overlaps(words: list[str], items: list[list[str]]) -> list[dict]:
    overlaps = []
    for item_id, item in enumerate(items):
        for offset in range(-len(item), len(words)):
            match_positions = [
                offset + position
                for position, word in enumerate(item)
                if words[max(offset + position, 0) : max(offset + position + 1, 0)]
                == [word]
            ]
            windows = [
                (first, last)
                for first, last in zip(match_positions, match_positions[10:])
                if last - first < 13
            ]
            if windows:
                overlaps.append(
                    {
                        "start": windows[0][0],
                        "end": windows[-1][1] + 1,
                        "item_id": item_id,
                    }
                )
    return sorted(overlaps, key=lambda overlap: tuple(overlap.values()))


def test_detects_overlaps_with_two_substitutions_but_not_three(spark):
    texts = [
        f"Before {replace_item_words(positions)} after"
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    marked_df = mark_contamination(
        make_documents(spark, texts), make_benchmark(spark, [replace_item_words(())])
    )
    assert (
        collect_ordered_by_id(marked_df, "contaminated") == [True] * 78 + [False] * 286
    )


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError):
        SpacedSeeds(masks=("111111",))


def test_noisy_excerpt_overlaps_match_brute_force(spark):
    rng = random.Random(1)
    items = [
        re.findall(r"\w+", generate_prose(seed, 15 + 9 * seed).lower())
        for seed in range(5)
    ]

    def generate_noisy_excerpt() -> list[str]:
        words = rng.choice(items)[rng.randrange(12) :][: rng.randint(5, 40)]
        return [word if rng.random() < 0.85 else "noise" for word in words]

    texts = [generate_noisy_excerpt() + generate_noisy_excerpt() for _ in range(200)]
    marked_df = mark_contamination(
        make_documents(spark, map(" ".join, texts)),
        make_benchmark(spark, map(" ".join, items)),
    )
    assert collect_ordered_by_id(marked_df, "overlaps") == [
        brute_force_overlaps(words, items) for words in texts
    ]


def test_reports_shared_passage_for_every_item_and_position(spark, tmp_path):
    passage, *questions = (
        re.findall(r"\w+", generate_prose(seed, 50).lower()) for seed in range(4)
    )
    items = [
        passage + questions[0],
        passage + questions[0],
        passage + questions[1],
        questions[2] + passage + passage,
    ]
    noisy_passage = [
        "noise" if position % 9 == 4 else word for position, word in enumerate(passage)
    ]
    texts = [
        passage[12:32],
        noisy_passage,
        passage + questions[1],
        questions[0],
        questions[2],
        ["clean"],
    ]
    make_documents(spark, map(" ".join, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_benchmark(spark, map(" ".join, items)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    leaks_df = benchmark_leaks(spark, str(tmp_path))
    assert collect_ordered_by_id(leaks_df, "n_items") == [4, 4, 4, 2, 1, 0]
    assert collect_ordered_by_id(leaks_df, "overlaps") == [
        brute_force_overlaps(words, items) for words in texts
    ]


def test_handles_edge_case_rows(spark):
    leaked_text = "“" + ",\n".join(ITEM_WORDS).upper() + "”"
    short_item = "just these eight words make up an item"
    texts = [
        None,
        "",
        "too short",
        f"So {short_item}.",
        short_item.replace("up", "out"),
        leaked_text,
        leaked_text,
        "clean",
        "x " * 700_000 + leaked_text,
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, texts, [0, 1, 2, 3, 4, 5, 5, 5, None])
    )
    benchmark_df = with_clashing_columns(
        make_benchmark(
            spark,
            [
                None,
                "",
                "too short",
                short_item,
                replace_item_words(()),
                replace_item_words(()),
            ],
        )
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_ordered_by_id(clean_df, "text") == [
        None,
        "",
        "too short",
        texts[4],
        "clean",
    ]
    marked_df = mark_contamination(docs_df, benchmark_df)
    assert collect_ordered_by_id(marked_df, "overlaps")[-1] == [
        {"start": 700_000, "end": 700_013, "item_id": item_id} for item_id in (4, 5)
    ]
    assert_clashing_columns_preserved(marked_df)
    assert drop_contaminated(docs_df, make_benchmark(spark, [])).count() == len(texts)
    assert mark_contamination(
        make_documents(spark, []), benchmark_df
    ).toArrow().shape == (0, 4)


def test_full_table_contamination_matches_ngram_overlap(spark):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(11))))

    folder = get_data_folder("sf0.01")
    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_records(folder, "benchmark"))
    )
    expected = sorted(
        doc["doc_id"]
        for doc in read_records(folder, "documents")
        if extract_ngrams(doc["text"]) & benchmark_ngrams
    )
    assert (
        expected
        and collect_ordered_by_id(
            benchmark_leaks(spark, folder).filter("contaminated"), "doc_id"
        )
        == expected
    )


def test_verification_compiles_without_codegen_fallback(spark):
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        texts = [" ".join(ITEM_WORDS)]
        assert collect_ordered_by_id(
            mark_contamination(
                make_documents(spark, texts), make_benchmark(spark, texts)
            ),
            "contaminated",
        ) == [True]
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
