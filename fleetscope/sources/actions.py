"""Results of the commands that were run on units and workstations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from fleetscope.functions.text import first_line, null_if_empty
from fleetscope.operators.events import latest, latest_value

# The package manager's two install stages, in order. Both are retried.
INSTALL_COMMANDS = ("pkg-init", "pod-wait")
# The load balancer unit in front of a container cluster's API.
LOAD_BALANCER_UNIT = "balancer/0"


def filter_failed_results(action_results: DataFrame) -> DataFrame:
    """Return results with a non-zero exit code, plus timeouts, which have no exit code."""
    return action_results.filter("exit_code IS NULL OR exit_code != 0")


def get_latest_outputs(action_results: DataFrame, command: str) -> DataFrame:
    """Return ``(model, unit, ts, seq, stdout)`` for each unit's latest result of ``command``."""
    results = action_results.filter((col("command") == command) & isnotnull("unit"))
    return latest(
        results.select("model", "unit", "ts", "seq", "stdout"), ["model", "unit"]
    )


def get_first_output_lines(
    action_results: DataFrame, unit: str, command: str, output_col: str
) -> DataFrame:
    """Return ``(model, <output_col>)`` with the first line of the unit's latest ``command`` output; null if empty."""
    outputs = get_latest_outputs(action_results.filter(col("unit") == unit), command)
    return outputs.select(
        "model", null_if_empty(first_line("stdout")).alias(output_col)
    )


def resolve_internal_addresses(
    action_results: DataFrame, sources: Sequence[str] = ("ingress", "private")
) -> DataFrame:
    """Resolve the address other services should use for each unit, as ``(model, unit, inner_address, inner_source)``.

    Takes the latest output of each ``SOURCE-address`` command and uses the first non-empty one in ``sources`` order.
    """
    commands = {source: f"{source}-address" for source in sources}
    latest_addresses = (
        action_results.filter(col("command").isin(*commands.values()))
        .withColumn("reply", null_if_empty(first_line("stdout")))
        .groupBy("model", "unit")
        .agg(
            *(
                latest_value("reply", col("command") == command).alias(source)
                for source, command in commands.items()
            )
        )
    )
    return latest_addresses.select(
        "model",
        "unit",
        coalesce(*sources).alias("inner_address"),
        coalesce(*(when(isnotnull(source), source) for source in sources)).alias(
            "inner_source"
        ),
    )


def get_api_endpoints(action_results: DataFrame) -> DataFrame:
    """Return ``(model, endpoint)`` with the internal address of each model's load balancer, which may be null."""
    addresses = resolve_internal_addresses(
        action_results.filter(col("unit") == LOAD_BALANCER_UNIT)
    )
    return addresses.selectExpr("model", "inner_address AS endpoint")
