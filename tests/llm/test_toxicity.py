"""Tests for toxicity scoring and lexicon training. The insults and their obfuscated forms are synthetic."""

from __future__ import annotations

import math
import zlib

import pytest

from fleetscope.llm.queries import toxicity_scores
from fleetscope.llm.toxicity import (
    Lexicon,
    drop_toxic,
    normalize_text,
    train_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_ordered_by_id,
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import get_data_folder, read_records

LEXICON = Lexicon(
    {"trash": 40, "dolt*": 50, "shut up": 30, "up yours": 20},
    exceptions=["trash can", "take out the trash"],
    damping=50,
)


def expected_score(weight: float, word_count: int) -> float:
    return pytest.approx(1 / (1 + math.exp(4 - weight / math.sqrt(word_count + 50))))


@pytest.mark.parametrize(
    "text, folded",
    [
        ("D0LT,  tr4$h!", "dolt trash"),
        (
            "d\N{CYRILLIC SMALL LETTER O}lt \N{GREEK CAPITAL LETTER TAU}rash",
            "dolt trash",
        ),
        ("ｄｏｌｔ tr\N{ZERO WIDTH SPACE}ash", "dolt trash"),
        ("dolt$$$ 1337 Été", "dolt 1337 été"),
        ("“dolt”—trash", "dolt trash"),
    ],
)
def test_normalizes_obfuscated_text(text, folded):
    assert normalize_text(text) == folded


def test_scores_reflect_weights_length_and_exceptions(spark):
    cases = {
        "TR4SH!": expected_score(40, 1),
        "trash trash": expected_score(80, 2),
        "trashy nodolt": expected_score(0, 2),
        "doltish": expected_score(50, 1),
        "shut\nup, yours": expected_score(50, 3),
        "the trash can is trash": expected_score(40, 5),
        "Take out the trash.": expected_score(0, 4),
        "trash cannot": expected_score(40, 2),
        "trash " + "word " * 999: expected_score(40, 1000),
    }
    assert collect_ordered_by_id(
        score_toxicity(make_documents(spark, cases), LEXICON), "score"
    ) == list(cases.values())


def test_handles_null_empty_duplicate_and_large_documents(spark):
    docs_df = with_clashing_columns(
        make_documents(
            spark,
            [None, "", "dolt", "dolt", "word " * 400_000 + "dolt " * 900],
            [0, 1, 2, 2, None],
        )
    )
    assert collect_ordered_by_id(score_toxicity(docs_df, LEXICON), "score") == [
        expected_score(0, 0)
    ] * 2 + [expected_score(50, 1)] * 2 + [expected_score(45_000, 400_900)]
    assert collect_ordered_by_id(drop_toxic(docs_df, LEXICON), "text") == [None, ""]
    assert_clashing_columns_preserved(drop_toxic(docs_df, LEXICON))
    assert score_toxicity(
        score_toxicity(make_documents(spark, []), LEXICON), LEXICON
    ).toArrow().shape == (0, 3)


def test_training_learns_stems_and_exceptions(spark):
    toxic_texts = [
        f"{generate_prose(seed, 20)} {'blarg' if seed % 2 else 'snorf' + generate_prose(-seed, 1)} {generate_prose(seed + 900, 9)}"
        for seed in range(80)
    ]
    clean_texts = [
        generate_prose(seed, 30) + (" blarg cake" if seed % 40 == 0 else "")
        for seed in range(80, 400)
    ]
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(402)] + [
        (None, 1),
        (0, 1),
        (90, None),
        (999, 1),
    ]
    lexicon = train_lexicon(
        make_documents(spark, [*toxic_texts, *clean_texts, None, ""]),
        table(spark, "doc_id long, toxic int", labels),
    )
    texts = ["you bl4rg", "such snorfery", "a blarg cake", generate_prose(5000, 30)]
    assert (
        collect_ordered_by_id(drop_toxic(make_documents(spark, texts), lexicon), "text")
        == texts[2:]
    )


def test_lexicon_trained_without_labels_drops_no_documents(spark):
    docs_df = make_documents(spark, ["dolt", None])
    assert (
        drop_toxic(
            docs_df, train_lexicon(docs_df, table(spark, "doc_id long, toxic int", []))
        ).count()
        == 2
    )


def test_held_out_accuracy(spark):
    labels_by_id = {
        row["doc_id"]: row["toxic"]
        for row in read_records(get_data_folder("sf0.1"), "labels")
    }
    scored_rows = toxicity_scores(spark, get_data_folder("sf0.1")).toArrow().to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored_rows
    )
    pairs = [
        (labels_by_id[row["doc_id"]], row["predicted"])
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    true_positives, false_negatives, false_positives = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    # Six of the 97 held-out documents labeled toxic contain no toxic terms, so no lexicon can detect them.
    assert false_negatives <= 6
    assert true_positives >= 0.95 * (true_positives + false_positives)
