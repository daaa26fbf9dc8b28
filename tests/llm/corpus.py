"""Helpers for building and checking small test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "key",
    "KEY_",
    "found",
    "spans",
    "doc",
    "variant",
    "owner",
    "row",
    "weight",
    "tie",
    "end",
    "first",
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame, assigning sequential IDs from 0 unless ``ids`` is given."""
    return table(
        spark,
        "doc_id long, text string",
        enumerate(texts) if ids is None else zip(ids, texts),
    )


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    arrow_table = df.toArrow()
    assert arrow_table.num_rows
    assert all(
        set(arrow_table[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS
    )


def collect_ordered_by_id(
    df: DataFrame, column: str, id_column: str = "doc_id"
) -> list:
    """Collect a column's values ordered by ``id_column``, with null IDs last."""
    return (
        df.select(id_column, col(column).alias("value"))
        .toArrow()
        .sort_by(id_column)["value"]
        .to_pylist()
    )


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic sentences with line breaks. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    tokens = []
    is_sentence_start = True
    for _ in range(num_words):
        word = "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        separator = rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0]
        tokens.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator != " "
    return "".join(tokens).rstrip(" .\n") + "."
