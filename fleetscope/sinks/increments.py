"""Incremental loading of unprocessed input files into an upsert table."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators.events import split_into_increments
from fleetscope.sinks.merged_table import UpsertTable
from fleetscope.sources.tables import Source, read_table, list_table_files
from fleetscope.storage import Folder


def iter_pending_increments(
    spark: SparkSession,
    source: Source,
    input_name: str,
    target: UpsertTable,
    max_increments: int,
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield up to ``max_increments`` pairs of ``(events, progress)`` to merge from new or changed files.

    Files may arrive out of ``seq`` order. They are marked as consumed once the last increment is merged.
    An interrupted run resumes from the last merged ``seq`` if the pending files are unchanged; otherwise
    they are all reprocessed, so the merge must be idempotent. A DataFrame source is always processed in full.
    """
    if isinstance(source, Mapping):
        yield from (
            (events, {"seq": last_seq})
            for events, last_seq in split_into_increments(
                source[input_name], max_increments
            )
        )
        return
    target_folder = Folder(spark, target.path)
    files = list_table_files(spark, source, input_name)
    manifests = target_folder.glob("consumed/*.json")
    consumed = (
        json.loads(target_folder.read_text(manifests[-1]))
        if manifests
        else {"run": 0, "files": {}}
    )
    pending_files = {
        path: state
        for path, state in sorted(files.items())
        if consumed["files"].get(path) != state
    }
    if not pending_files:
        return
    digest = hashlib.sha256(json.dumps(pending_files).encode()).hexdigest()
    pending_events = read_table(spark, source, input_name, pending_files)
    if target.progress.get("files") == digest:
        pending_events = pending_events.filter(
            pending_events["seq"] > target.progress["seq"]
        )
    for events, last_seq in split_into_increments(pending_events, max_increments):
        yield events, {"files": digest, "seq": last_seq}
    run_number = consumed["run"] + 1
    target_folder.publish_text(
        f"consumed/{run_number:010d}.json",
        json.dumps({"run": run_number, "files": files}),
    )
