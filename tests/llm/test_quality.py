"""Tests for document quality metrics and line labelling."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np

from fleetscope.llm.line_crf import LineModel
from fleetscope.llm.quality import FEATURES, assess_quality, train_line_model
from fleetscope.llm.queries import quality_verdicts
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_ordered_by_id,
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import get_data_folder, read_records

KEEP_ALL_LINES_MODEL = LineModel((0.0,) * len(FEATURES))
LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text: str | None) -> list:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    ]
    return [
        *counts,
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    ]


def generate_menu_text(seed: int, num_lines: int) -> str:
    return "\n".join(
        " | ".join(re.findall(r"\w+", generate_prose(seed * 100 + line_index, 9)))
        for line_index in range(num_lines)
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    for length in [1, 2, 3, 8] * 20:
        transitions, emissions = (
            rng.normal(size=(2, 2)).tolist(),
            rng.normal(size=length).tolist(),
        )
        best_labels = max(
            product([False, True], repeat=length),
            key=lambda labels: np.dot(labels, emissions)
            + sum(transitions[a][b] for a, b in pairwise(labels)),
        )
        assert LineModel((), 0.0, transitions).viterbi(emissions) == list(best_labels)


def test_fitted_crf_outperforms_per_line_baseline():
    rng = np.random.default_rng(2)
    label_sequences = [
        (np.cumsum(rng.random(rng.integers(1, 30)) < 0.05) + index) % 2
        for index in range(400)
    ]
    examples = [
        ((labels + rng.normal(scale=0.7, size=len(labels)))[:, None], labels)
        for labels in label_sequences
    ]
    model = LineModel.fit(examples[:200])
    baseline_correct = np.concatenate(
        [(features[:, 0] > 0.5) == labels for features, labels in examples[200:]]
    )
    crf_correct = np.concatenate(
        [
            model.viterbi(model.evidence(features).tolist()) == labels
            for features, labels in examples[200:]
        ]
    )
    assert crf_correct.mean() > 0.9 > 0.8 > baseline_correct.mean()


def test_counts_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(3)
    parts = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x1c",
    ]
    texts = [
        None,
        "",
        "\n \n",
        "a a a",
        "a a a a",
        "x y",
        "z x y z",
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(2, 150) * 2000,
    ]
    texts += [
        "".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(300)
    ] + [generate_prose(3, 60)] * 3
    docs_df = with_clashing_columns(
        make_documents(spark, texts, [*range(310), 310, 310, None])
    )
    actual = collect_ordered_by_id(
        assess_quality(docs_df, KEEP_ALL_LINES_MODEL), "quality"
    )
    assert [list(quality.values())[:6] for quality in actual] == [
        reference_counts(text) for text in texts
    ]
    assert all(quality["kept"] != quality["base_failed"] for quality in actual)
    assert_clashing_columns_preserved(
        assess_quality(docs_df.limit(2), KEEP_ALL_LINES_MODEL)
    )
    assert assess_quality(
        make_documents(spark, []), KEEP_ALL_LINES_MODEL
    ).toArrow().shape == (0, 3)


def test_content_ratio_determines_whether_document_is_kept(spark):
    train_df = make_documents(
        spark,
        [
            generate_prose(seed, 200) if seed % 2 else generate_menu_text(seed, 6)
            for seed in range(100)
        ]
        + [None],
    )
    model = train_line_model(
        train_df,
        table(
            spark,
            LABELS_SCHEMA,
            [(seed, seed % 2) for seed in range(101)] + [(None, 1), (1, None)],
        ),
    )
    body = generate_prose(500, 120).replace("\n", " ")
    pages_df = make_documents(
        spark,
        [
            f"{generate_menu_text(501, 2)}\n\n{body}\n{generate_menu_text(502, 1)}",
            f"{generate_menu_text(503, 30)}\n{body}",
        ],
    )
    mostly_content, mostly_boilerplate = collect_ordered_by_id(
        assess_quality(pages_df, model), "quality"
    )
    assert (mostly_content["boilerplate_lines"], mostly_content["kept"]) == (
        [0, 1, 4],
        True,
    )
    assert (
        mostly_boilerplate["boilerplate_lines"],
        mostly_boilerplate["base_failed"],
        mostly_boilerplate["kept"],
    ) == (list(range(30)), False, False)
    assert (
        train_line_model(train_df, table(spark, LABELS_SCHEMA, []))
        == KEEP_ALL_LINES_MODEL
    )


def test_full_table_counts_and_held_out_accuracy(spark):
    folder = get_data_folder("sf0.01")
    verdicts = {
        row["doc_id"]: row
        for row in quality_verdicts(spark, folder).toArrow().to_pylist()
    }
    assert all(
        list(verdicts[doc["doc_id"]].values())[1:7] == reference_counts(doc["text"])
        for doc in read_records(folder, "documents")
    )
    held_out = [
        row
        for row in read_records(folder, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    is_correct = [
        verdicts[row["doc_id"]]["kept"] == row["quality"]
        for row in held_out
        if not verdicts[row["doc_id"]]["base_failed"]
    ]
    assert np.mean(is_correct) >= 0.95
