"""Parser for tables whose ``body`` column contains YAML."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetscope.functions.columns import materialize_column
from fleetscope.functions.yaml_text import yaml_to_json


def with_yaml_content(files_df: DataFrame) -> DataFrame:
    """Add ``content`` (the YAML mapping as a variant with string scalars) and ``reason`` (set if parsing fails)."""
    parsed_df = files_df.withColumn(
        "converted", materialize_column(yaml_to_json("body"))
    ).selectExpr(
        "* EXCEPT (converted)",
        "inline(array(struct(try_parse_json(converted.json) AS content, converted.reason)))",
    )
    return parsed_df.withColumn(
        "reason",
        expr("IF(content IS NULL, nvl(reason, 'too_large_for_a_variant'), NULL)"),
    )
