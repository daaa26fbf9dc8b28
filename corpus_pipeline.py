"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names. Null text is treated as empty, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fleetscope.llm.batches import configure_arrow_batch_size
from fleetscope.llm.decontamination import drop_contaminated
from fleetscope.llm.queries import checked_encodings, train_corpus_lexicon
from fleetscope.llm.secret_scan import redact_secrets
from fleetscope.llm.simhash import drop_near_duplicates
from fleetscope.llm.tables import read_corpus, materialize_table
from fleetscope.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5, using a lexicon trained on the ``labels`` table."""
    return drop_toxic(docs, train_corpus_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id (nulls last) in each near-duplicate group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a 13-word window that matches a benchmark item in at least 11 positions."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document and recompute ``n_chars``. Null text stays null."""
    configure_arrow_batch_size(spark)
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document with its token ids, next-best segmentations and a round-trip decoding check."""
    configure_arrow_batch_size(spark)
    return checked_encodings(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs
