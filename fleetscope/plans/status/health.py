"""Deployment readiness checks and smoke test verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from fleetscope.operators.events import split_latest_and_rejected
from fleetscope.sinks.outputs import OutputWriter, run_concurrently
from fleetscope.sources.actions import get_latest_outputs
from fleetscope.sources.catalog import required_apps
from fleetscope.sources.status import (
    apps_with_lead_unit_state,
    get_current_status,
    is_readable,
    parse_readable_docs,
)
from fleetscope.sources.tables import Source, read_tables
from fleetscope.storage import checkpoint_df

_COMPLETED_LINE_PATTERN = r"(?:\A|\n)status: completed"
_MESSAGE_EXPR = """
    CASE verdict WHEN 'error' THEN 'Error with ' || blocking_app || ', see the status of its first unit'
                 WHEN 'pending' THEN blocking_app || ' not quite ready yet'
                 ELSE 'All required apps are active' END"""


def extract_lead_unit_states(status: DataFrame) -> DataFrame:
    """Extract the apps whose unit 0 is ``active`` or ``in_error`` from each parsed document."""
    return status.select(
        "seq",
        "ts",
        "model",
        apps_with_lead_unit_state("active").alias("active"),
        apps_with_lead_unit_state("error").alias("in_error"),
    )


def with_verdict(df: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``blocking_app``, given ``required_apps`` and the ``extract_lead_unit_states`` columns.

    The verdict is 'error' if any required app is in error, else 'pending' if any is inactive or
    missing, else 'ready'. ``blocking_app`` is the first required app causing the 'error' or 'pending' verdict.
    """
    first_error_app = expr("get(array_intersect(required_apps, in_error), 0)")
    first_pending_app = expr(
        "get(array_except(required_apps, coalesce(active, array())), 0)"
    )
    verdict = (
        when(first_error_app.isNotNull(), "error")
        .when(first_pending_app.isNotNull(), "pending")
        .otherwise("ready")
    )
    return df.withColumns(
        {
            "verdict": verdict,
            "blocking_app": coalesce(first_error_app, first_pending_app),
        }
    )


def evaluate_readiness(
    status: DataFrame, deployments: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Return the verdict for each deployment of a known recipe. Expects at most one parsed document per model."""
    verdicts = with_verdict(
        required_apps(deployments, recipes).join(
            extract_lead_unit_states(status), "model", "left"
        )
    )
    return verdicts.selectExpr(
        "model",
        "verdict",
        "blocking_app",
        "int(verdict = 'error') AS return_code",
        "verdict = 'ready' AS is_complete",
    )


def model_readiness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each deployment's readiness and its blocking app, if any, without writing output."""
    status_docs, deployments, recipes = read_tables(
        spark, source, "status_docs", "deployments", "recipes"
    )
    return evaluate_readiness(get_current_status(status_docs), deployments, recipes)


def health_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export ``model_readiness`` results for the installer, with a message for the owner.

    Writes ``verdicts`` (JSON lines with model, message, returnCode and isComplete) and
    ``unreadable_docs``.
    """
    status_docs, deployments, recipes = read_tables(
        spark, source, "status_docs", "deployments", "recipes"
    )
    latest_docs, unreadable_docs = split_latest_and_rejected(
        status_docs, ["model"], is_readable()
    )
    verdicts = evaluate_readiness(
        parse_readable_docs(latest_docs), deployments, recipes
    )
    report = checkpoint_df(verdicts.withColumn("message", expr(_MESSAGE_EXPR)))
    export_df = report.selectExpr(
        "model", "message", "return_code AS returnCode", "is_complete AS isComplete"
    )

    writer = OutputWriter(spark, out_dir, "health_report")
    writer.quarantine(source, "status_docs")
    run_concurrently(
        spark,
        lambda: writer.json_lines("verdicts", export_df),
        lambda: writer.table("unreadable_docs", unreadable_docs),
    )
    return report


def smoke_test_verdict(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Pass a deployment if the latest smoke test of every unit of its required apps reports completion.

    A unit that was never tested fails. Writes ``verdicts`` and ``failing_units``, the latter with
    the output of each failed test.
    """
    status_docs, results, deployments, recipes = read_tables(
        spark, source, "status_docs", "action_results", "deployments", "recipes"
    )
    # The outer explodes keep a row, with a null unit, for deployments that have nothing to test.
    unit_results = checkpoint_df(
        get_current_status(status_docs)
        .join(required_apps(deployments, recipes), "model")
        .selectExpr(
            "model",
            "applications",
            "posexplode_outer(array_distinct(required_apps)) AS (app_pos, app)",
        )
        .selectExpr(
            "model",
            "app_pos",
            "app",
            "explode_outer(map_keys(applications[app].units)) AS unit",
        )
        .join(get_latest_outputs(results, "smoke-test"), ["model", "unit"], "left")
        .withColumn(
            "fails",
            isnotnull("unit")
            & ~coalesce(col("stdout").rlike(_COMPLETED_LINE_PATTERN), lit(False)),
        )
    )
    verdicts = unit_results.groupBy("model").agg(
        expr("IF(bool_or(fails), 'fail', 'pass') AS verdict"),
        expr("int(count(unit)) AS units"),
        expr("int(count(unit) - count_if(fails)) AS passed"),
        expr("int(count(unit) - count(seq)) AS missing"),
        expr(
            "min_by(unit, struct(app_pos, unit)) FILTER (WHERE fails) AS first_failure"
        ),
    )
    failing_units = unit_results.filter("fails").select(
        "model", "app", "unit", "seq", "ts", "stdout"
    )
    return OutputWriter(spark, out_dir, "smoke_test_verdict").tables(
        verdicts=verdicts, failing_units=failing_units
    )["verdicts"]
