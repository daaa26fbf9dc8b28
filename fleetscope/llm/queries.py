"""Report queries that run each operator over a full table in a corpus folder and summarise the result.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and ``conversations (conv_id, turn, role, text)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from fleetscope.llm.batches import to_binary_or_empty
from fleetscope.llm.chat import ChatTemplate, format_conversations
from fleetscope.llm.decontamination import mark_contamination
from fleetscope.llm.piece_lattice import Vocabulary
from fleetscope.llm.pieces import default_model_path, encode_pieces
from fleetscope.llm.quality import assess_quality, train_line_model
from fleetscope.llm.secret_scan import BASE_RULES, scan_secrets
from fleetscope.llm.sharding import assign_shards
from fleetscope.llm.simhash import cluster_near_duplicates
from fleetscope.llm.suffix_dedup import remove_duplicate_substrings
from fleetscope.llm.tables import read_corpus, materialize_table
from fleetscope.llm.toxicity import Lexicon, train_lexicon, score_toxicity
from fleetscope.llm.warc import read_warc, resolve_revisits, write_warc
from fleetscope.storage import new_scratch_path

_LENGTH_PREFIX_BYTES = 8


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's formatted text and loss mask, with counts and digests of both."""
    return conversation_digests(read_corpus(spark, folder, "conversations"))


def conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation, then add counts and digests of the parsed turns and the text the loss mask selects."""
    chats_df = format_conversations(conversations, template).withColumns(
        {
            "turns": template.read_turns(col("formatted")),
            "trained": array_join(
                template.read_masked(col("formatted"), col("loss_mask")), ""
            ),
        }
    )
    turn_strings = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return chats_df.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_strings, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_mask",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return per-document removal counts and a digest of the remaining text."""
    n_bytes = length(to_binary_or_empty("text")).cast("long")
    deduped_bytes = col("deduplicated.kept")
    return remove_duplicate_substrings(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length(deduped_bytes)).alias("n_removed"),
        size("deduplicated.removed").cast("long").alias("n_spans"),
        sha2(deduped_bytes, 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``out_dir``, read them back, and summarise each page's record."""
    path = out_dir or new_scratch_path(spark, "archives")
    write_warc(read_corpus(spark, folder, "pages"), path)
    payload = struct(
        length("payload").cast("long").alias("bytes"),
        sha2("payload", 256).alias("digest"),
    )
    records_df = (
        read_warc(spark, path)
        .withColumn("payload", payload)
        .drop("url", "date", "file")
    )
    resolved_df = resolve_revisits(
        materialize_table(records_df, "archive-index"), ["page_id", "payload"]
    )
    payload = coalesce("original.payload", "payload")
    return resolved_df.select(
        "page_id",
        payload["bytes"].alias("payload_bytes"),
        payload["digest"].alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of near-equal byte size, clustered by language, source and length."""
    text_bytes = to_binary_or_empty("text")
    metadata_df = read_corpus(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + _LENGTH_PREFIX_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        *(dimensions := ["lang", "source", "n_chars"]),
    )
    return assign_shards(
        metadata_df, dimensions, "size", ["doc_id", "text_crc32"], shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def piece_encodings(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Run ``checked_encodings`` on all documents."""
    return checked_encodings(read_corpus(spark, folder, "documents"), model_path)


def checked_encodings(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each document's best token ids, three next-best segmentations, and round-trip check result."""
    vocabulary = Vocabulary.load(model_path or default_model_path())
    token_ids = col("encoding.ids")
    return encode_pieces(docs, vocabulary).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        token_ids.alias("token_ids"),
        "encoding.score",
        "encoding.alternatives",
        "encoding.round_trip",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read_corpus(spark, folder, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_corpus_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Train a toxicity lexicon on the corpus labels, excluding the holdout set."""
    train_labels_df = read_corpus(spark, folder, "labels").filter(~is_held_out())
    return train_lexicon(read_corpus(spark, folder, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, and predicted label at a 0.5 threshold."""
    scored_df = score_toxicity(
        read_corpus(spark, folder, "documents"), train_corpus_lexicon(spark, folder)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and overlap locations."""
    flagged_df = mark_contamination(
        read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark")
    )
    n_items = size(array_distinct("overlaps.item_id")).cast("long")
    return flagged_df.select(
        "doc_id", "contaminated", n_items.alias("n_items"), "overlaps"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, content share, and whether it passes the quality filter."""
    docs = read_corpus(spark, folder, "documents")
    model = train_line_model(
        docs, read_corpus(spark, folder, "labels").filter(~is_held_out())
    )
    return assess_quality(docs, model).select("doc_id", "quality.*")
