"""Tests for the pipeline stages from raw documents to token IDs. All insults and credentials are synthetic."""

from __future__ import annotations

import pytest
import sentencepiece

import corpus_pipeline
from fleetscope.llm.pieces import default_model_path
from fleetscope.llm.tables import read_corpus, materialize_table
from tests.llm.corpus import (
    collect_ordered_by_id,
    generate_prose,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG_TEXT = generate_prose(100, 30_000)
INJECTED_DOCS = {
    100: LONG_TEXT,
    101: f"{LONG_TEXT} more",
    102: f"{generate_prose(102, 30)} {generate_prose(1000, 20)}",
    103: "Use password=madeup-value here.",
    104: None,
    105: "",
    106: "You blarg, you utter bl4rg.",
    None: generate_prose(107, 30),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    doc_rows = [
        (seed, generate_prose(seed, 30) + " blarg blarg" * (seed < 20))
        for seed in range(60)
    ]
    doc_rows += [*INJECTED_DOCS.items(), (103, INJECTED_DOCS[103])]
    tables = {
        "documents": table(
            spark,
            DOCUMENTS_SCHEMA,
            [(doc_id, text, None, None, None) for doc_id, text in doc_rows],
        ),
        "labels": table(
            spark,
            "doc_id long, toxic int",
            [(seed, int(seed < 20)) for seed in range(60)],
        ),
        "benchmark": table(
            spark, "item_id long, text string", [(0, generate_prose(1000, 20))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = with_clashing_columns(read_corpus(spark, folder, "documents"))
    remaining_ids = collect_ordered_by_id(docs_df, "doc_id")
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[*range(20), 106], [101, 103, 105], [102], [], []]
    ):
        input_df = docs_df
        docs_df = materialize_table(stage(spark, docs_df, folder), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert collect_ordered_by_id(docs_df, "doc_id") == remaining_ids
        assert docs_df.dtypes == input_df.dtypes or stage is corpus_pipeline.encode


def test_final_stage_encodes_redacted_texts(spark, folder):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=default_model_path())
    encoded_by_id = {
        row["doc_id"]: row
        for row in corpus_pipeline.run(spark, folder).toArrow().to_pylist()
    }
    assert all(row["round_trip"] for row in encoded_by_id.values())
    assert [
        tokenizer.decode(encoded_by_id[doc_id]["token_ids"]) for doc_id in (100, 103)
    ] == [LONG_TEXT, "Use [REDACTED] here."]
    assert encoded_by_id[104]["n_tokens"] == 0


def test_each_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, table(spark, DOCUMENTS_SCHEMA, []), folder).toArrow().num_rows
            == 0
        )
