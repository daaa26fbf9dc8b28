"""Streaming jobs over status documents and command results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, unix_micros

from fleetscope.functions.times import HOUR, MICROS_PER_SECOND
from fleetscope.operators.events import latest
from fleetscope.operators.joins import join_skewed
from fleetscope.plans.status.health import extract_lead_unit_states, with_verdict
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.actions import INSTALL_COMMANDS
from fleetscope.sources.catalog import required_apps
from fleetscope.sources.status import (
    parse_app_history,
    get_current_status,
    explode_units,
)
from fleetscope.sources.tables import Source, read_tables
from fleetscope.storage import checkpoint_df
from fleetscope.streaming.runner import StreamRunner

SILENCE_TIMEOUT_HOURS = 24

_VERDICTS_SCHEMA = "model string, verdict string, blocking_app string, as_of timestamp, timed_out boolean, seq bigint"
_UNITS_SCHEMA = """
    model string, app string, unit string, first_seen timestamp, last_seen timestamp,
    workload_status string, machine string, public_address string, last_seq bigint"""


def _compute_verdict_updates(
    stored_verdicts: DataFrame, new_verdicts: DataFrame, cutoff_micros: int
) -> DataFrame:
    """Return the rows to upsert for models that have a newer document or have just timed out.

    The ``notice`` column flags changes that need a notification. ``cutoff_micros`` is the timeout
    cutoff in epoch microseconds.
    """
    state_expr = "struct(as_of, seq, verdict, blocking_app)"
    return (
        stored_verdicts.selectExpr(
            "model", f"{state_expr} AS old", "timed_out AS was_timed_out"
        )
        .join(new_verdicts.selectExpr("model", f"{state_expr} AS new"), "model", "full")
        .selectExpr(
            "model", "old", "was_timed_out", "inline(array(greatest(old, new)))"
        )
        .withColumn(
            "timed_out",
            expr("verdict != 'ready'") & (unix_micros("as_of") < cutoff_micros),
        )
        .filter("NOT (seq <=> old.seq AND timed_out <=> was_timed_out)")
        .withColumn(
            "notice",
            expr(
                "NOT verdict <=> old.verdict OR (timed_out AND was_timed_out IS NOT TRUE)"
            ),
        )
        .selectExpr("* EXCEPT (old, was_timed_out)", "old.verdict AS previous_verdict")
    )


def stream_readiness(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    every: str | None = None,
    silence_hours: int = SILENCE_TIMEOUT_HOURS,
) -> DataFrame:
    """Maintain each deployment's readiness verdict in ``verdicts``, based on its latest valid status document.

    An unready deployment is marked ``timed_out`` once the stream's maximum event time is more than
    ``silence_hours`` past its document. Every verdict change and timeout is appended to ``notices``.
    """
    outputs = OutputWriter(spark, out_dir, "stream_readiness")
    runner = StreamRunner(spark, source, outputs, every)
    get_latest_verdicts = partial(
        latest, keys=["model"], order=["as_of", "seq", "timed_out"]
    )
    verdicts_table = UpsertTable(
        spark, outputs.path("verdicts"), _VERDICTS_SCHEMA, get_latest_verdicts
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_event_micros = batch_df.agg(unix_micros(F.max("ts"))).first()[0]
        if max_event_micros is None or batch_id <= verdicts_table.progress.get(
            "batch_id", -1
        ):
            return
        max_event_micros = max(
            max_event_micros, verdicts_table.progress.get("clock", max_event_micros)
        )
        deployments = required_apps(
            *read_tables(spark, source, "deployments", "recipes")
        )
        states = extract_lead_unit_states(
            get_current_status(batch_df)
        ).withColumnRenamed("ts", "as_of")
        new_verdicts = with_verdict(deployments.join(states, "model"))
        cutoff_micros = max_event_micros - silence_hours * HOUR * MICROS_PER_SECOND
        updates = checkpoint_df(
            _compute_verdict_updates(verdicts_table.read(), new_verdicts, cutoff_micros)
        )
        # Write notices before the merge, to a per-batch directory, so that replaying a batch is idempotent.
        outputs.table(
            f"notices/batch_id={batch_id}", updates.filter("notice").drop("notice")
        )
        verdicts_table.merge(
            updates.drop("notice", "previous_verdict"),
            batch_id=batch_id,
            clock=max_event_micros,
        )

    runner.run_batches(runner.read("status_docs"), process_batch, cache=False)
    return verdicts_table.read().drop("seq")


def _merge_unit_observations(sightings: DataFrame) -> DataFrame:
    latest_state = F.max(
        struct("last_seen", "last_seq", "workload_status", "machine", "public_address")
    )
    return (
        sightings.groupBy("model", "app", "unit")
        .agg(F.min("first_seen").alias("first_seen"), latest_state.alias("last"))
        .select("model", "app", "unit", "first_seen", "last.*")
    )


def read_unit_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the unit table at ``path``, flagging units missing from their model's latest document as ``removed``."""
    units = UpsertTable(spark, path, _UNITS_SCHEMA, _merge_unit_observations).read()
    latest_seqs = units.groupBy("model").agg(
        expr("max_by(last_seq, struct(last_seen, last_seq)) AS newest_seq")
    )
    joined_df = join_skewed(units.filter("unit IS NOT NULL"), latest_seqs, ["model"])
    return joined_df.withColumn("removed", expr("last_seq != newest_seq")).drop(
        "last_seq", "newest_seq"
    )


def stream_unit_table(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track every unit seen in the status stream, with its latest state and whether it has been removed.

    The ``units`` table uses only min and max aggregates, so it tolerates late and replayed documents. A
    document without units produces a row with a null unit, so the model's units are still flagged as removed.
    """
    outputs = OutputWriter(spark, out_dir, "stream_unit_table")
    runner = StreamRunner(spark, source, outputs, every)
    units_table = UpsertTable(
        spark, outputs.path("units"), _UNITS_SCHEMA, _merge_unit_observations
    )
    units = explode_units(
        parse_app_history(runner.read("status_docs")), keep_empty=True
    )
    observations = units.selectExpr(
        "*", "ts AS first_seen", "ts AS last_seen", "seq AS last_seq"
    )
    runner.run_batches(
        observations, lambda batch_df, _: units_table.merge(batch_df), cache=False
    )
    return read_unit_table(spark, units_table.path)


def stream_once_per_session(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    every: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Append successful install tasks to ``announcements``, deduplicated by model, session and command.

    The state store holds one key per announcement. Setting ``forget_after``, such as '30 days', adds a
    watermark that evicts old keys, at the cost of dropping successes that arrive later than that.
    """
    outputs = OutputWriter(spark, out_dir, "stream_once_per_session")
    runner = StreamRunner(spark, source, outputs, every)
    task_key = ["model", "session_id", "command"]
    successes = runner.read("action_results").filter(
        col("command").isin(*INSTALL_COMMANDS)
        & expr("exit_code = 0 AND session_id IS NOT NULL")
    )
    if forget_after:
        deduped_df = (
            successes.withWatermark("ts", forget_after)
            .dropDuplicatesWithinWatermark(task_key)
            .select(task_key)
        )
    else:
        deduped_df = successes.select(task_key).dropDuplicates()
    runner.run(
        deduped_df.writeStream.format("parquet").option(
            "path", outputs.path("announcements")
        )
    )
    return spark.read.schema(deduped_df.schema).parquet(outputs.path("announcements"))
