"""Tests for n-best segmentation, validated against exhaustive enumeration and SentencePiece."""

from __future__ import annotations

import random
import struct
from collections.abc import Iterator

import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, concat

from fleetscope.llm.piece_lattice import Vocabulary
from fleetscope.llm.pieces import (
    decode_pieces,
    default_model_path,
    encode_pieces,
    get_segmentation_ids,
)
from fleetscope.llm.queries import piece_encodings
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_ordered_by_id,
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import get_data_folder, get_physical_plan, read_records

PIECES = [" ", "a", "b", "é", "aa", "ab", "ba", " a", " ab", "bab", "  ", "éa", "b b"]


def get_ranked_segmentations(
    spark, texts: list[str], vocabulary: Vocabulary, n_best: int
) -> list[list[tuple]]:
    """Return the n-best segmentations of each text as ``(score, ids)`` pairs."""
    encoded_df = encode_pieces(make_documents(spark, texts), vocabulary, n_best)
    scores = concat(array("encoding.score"), "encoding.alternatives.score")
    paths = array(
        *(get_segmentation_ids(col("encoding"), rank) for rank in range(n_best))
    )
    rows = collect_ordered_by_id(
        encoded_df.withColumn("found", F.struct(scores, array_compact(paths))), "found"
    )
    return [list(zip(*row.values(), strict=True)) for row in rows]


def enumerate_segmentations(text: str, pieces: dict) -> Iterator[tuple]:
    if not text:
        yield 0.0, []
    for piece, (piece_id, score) in pieces.items():
        if text.startswith(piece):
            yield from (
                (score + suffix_score, [piece_id, *ids])
                for suffix_score, ids in enumerate_segmentations(
                    text[len(piece) :], pieces
                )
            )


@pytest.mark.parametrize("n_best", [1, 2, 6])
def test_n_best_matches_brute_force_with_tied_scores(spark, n_best):
    rng = random.Random(n_best)
    pieces = {
        piece: (piece_id, -rng.randint(2, 6) / 2)
        for piece_id, piece in enumerate(PIECES, 1)
    }
    texts = ["".join(rng.choices("aabb é", k=rng.randint(0, 14))) for _ in range(300)]
    for text, actual in zip(
        texts,
        get_ranked_segmentations(
            spark, texts, Vocabulary(pieces, leading_space=False), n_best
        ),
    ):
        all_segmentations = sorted(enumerate_segmentations(text, pieces), reverse=True)
        assert [score for score, _ in actual] == [
            score for score, _ in all_segmentations[:n_best]
        ]
        assert all(
            path in all_segmentations and actual.count(path) == 1 for path in actual
        )


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    def encode_proto_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Build a synthetic model file: the unknown piece, followed by each piece with its score.
    rng = random.Random(1)
    scored_pieces = [
        encode_proto_field(1, piece.replace(" ", "▁").encode())
        + b"\x15"
        + struct.pack("<f", -1 - 4 * rng.random())
        for piece in PIECES
    ]
    (tmp_path / "small.model").write_bytes(
        b"".join(
            encode_proto_field(1, piece)
            for piece in [encode_proto_field(1, b"<unk>") + b"\x18\x02", *scored_pieces]
        )
    )
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "small.model")
    )
    texts = ["abab éa", "bab baa", "ab"]
    actual = get_ranked_segmentations(
        spark, texts, Vocabulary.load(str(tmp_path / "small.model")), 4
    )
    assert [[ids for _, ids in paths] for paths in actual] == tokenizer.nbest_encode(
        texts, nbest_size=4
    )


def test_edge_case_rows_round_trip(spark):
    vocabulary = Vocabulary.load(default_model_path())
    texts = [
        None,
        "",
        " ",
        "  a\tb\r\n",
        "<s></s><0x41>",
        "▁ literal",
        "😀\0ﬁ梦",
        "twice",
        "twice",
        "a" * 30_000,
        generate_prose(1, 50) * 5000,
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, texts, [*range(8), 7, 9, None])
    )
    encoded_df = encode_pieces(docs_df, vocabulary).withColumn(
        "back", decode_pieces(col("encoding.ids"), vocabulary)
    )
    rows = encoded_df.toArrow().sort_by("doc_id").to_pylist()
    assert [row["back"] for row in rows] == [text or "" for text in texts]
    assert (
        rows[0]["encoding"]
        == rows[1]["encoding"]
        == {"ids": [], "score": 0.0, "alternatives": [], "round_trip": True}
    )
    assert min(rows[4]["encoding"]["ids"]) > 2
    assert_clashing_columns_preserved(encode_pieces(docs_df.limit(1), vocabulary))
    assert encode_pieces(make_documents(spark, []), vocabulary).toArrow().shape == (
        0,
        3,
    )


def test_out_of_vocabulary_character_fails_round_trip(spark):
    encoded_df = encode_pieces(
        make_documents(spark, ["a a", "a?"]),
        Vocabulary({" ": (1, -1.0), "a": (2, -1.0)}),
    )
    assert [
        (encoding["ids"], encoding["round_trip"])
        for encoding in collect_ordered_by_id(encoded_df, "encoding")
    ] == [([1, 2, 1, 2], True), ([1, 2, 0], False)]


def test_decode_handles_null_special_and_invalid_ids(spark):
    vocabulary = Vocabulary.load(default_model_path())
    (piece_id,), _ = vocabulary.pieces[" the"]
    ids_df = table(
        spark,
        "doc_id long, ids array<int>",
        enumerate([None, [], [1, piece_id, None, -5, 10**6, piece_id, 2], [3 + 0xC3]]),
    )
    decoded_df = ids_df.withColumn("text", decode_pieces(col("ids"), vocabulary))
    assert collect_ordered_by_id(decoded_df, "text") == [
        "",
        "",
        "the the",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_sentencepiece_decodes_full_table_to_original_texts(spark):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=default_model_path())
    texts = [
        doc["text"]
        for doc in sorted(
            read_records(get_data_folder("sf0.001"), "documents"),
            key=lambda doc: doc["doc_id"],
        )
    ]
    result_df = piece_encodings(spark, get_data_folder("sf0.001"))
    actual = result_df.toArrow().sort_by("doc_id")
    assert tokenizer.decode(actual["token_ids"].to_pylist()) == texts
    assert all(actual["round_trip"].to_pylist())
    assert sum(actual["n_tokens"].to_pylist()) <= 1.02 * sum(
        map(len, tokenizer.encode(texts))
    )
    assert "Exchange" not in get_physical_plan(result_df)
