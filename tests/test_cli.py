"""Tests for running the CLI on directories of raw input files."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from fleetscope import cli
from fleetscope.jobs import JOBS
from fleetscope.sources.tables import bundle_file_name, read_table
from tests.support import collect_sorted_rows, status_doc


@pytest.fixture
def raw(spark, tmp_path, monkeypatch) -> Path:
    """Create an input directory of JSON Lines tables and YAML bundles."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    folder = tmp_path / "raw files"
    (folder / "bundle_docs.yaml" / "nested").mkdir(parents=True)
    base_event = {"seq": 1, "ts": "2024-03-01T00:00:00.000001Z"}
    rule = {"step_no": 1, "effect": "add", "file_name": "more/apps +.yaml"}
    rows_by_table = {
        "recipes": [{"recipe": "r", "required_apps": ["web"], "overlay_rules": [rule]}],
        "deployments": [{"model": "m", "recipe": "r", "bundle_id": 7}],
        "status_docs": [
            {**base_event, "model": "m", "doc": status_doc({"web/0": "active"})}
        ],
        "log_lines": [{**base_event, "origin": "system", "line": "[test] Disk FULL"}],
        "subnet_requests": [
            {
                **base_event,
                "model": "m",
                "net_name": "n",
                "is_external": True,
                "cidr": "10.0.0.0/24",
            }
        ],
        "listings": [
            {
                **base_event,
                "model": "m",
                "kind": "network",
                "layout": "csv",
                "body": "id,name\n1,n",
            }
        ],
        "scrape_targets": [{"target_id": 1, "model": "m", "job": "agents"}],
        "action_results": [],
    }
    for name, rows in rows_by_table.items():
        (folder / f"{name}.jsonl").write_text(
            "".join(f"{json.dumps(row)}\n" for row in rows)
        )
    uploads = [
        ("bundle.yaml", "services: {old: {}}"),
        ("bundle.yaml", "services: {web: {}}"),
        (rule["file_name"], "services: {db: {}}"),
    ]
    for doc_id, (name, body) in enumerate(uploads):
        (
            folder / "bundle_docs.yaml" / "nested" / bundle_file_name(7, doc_id, name)
        ).write_text(body)
    return folder


@pytest.mark.parametrize(
    ("arguments", "table", "column", "values"),
    [
        (
            ["external_network_setup"],
            "plan",
            "decision",
            ["create", "create", "create", "reuse"],
        ),
        (["log_store_load"], "store", "level", ["TEST"]),
        (["stream_log_fanin"], "store", "message", ["Disk FULL"]),
        (["model_readiness"], "result", "verdict", ["ready"]),
        (["log_search", "--wanted", "disk|full"], "result", "matched", ["Disk,FULL"]),
        (
            ["log_search", "--wanted", "Disk|full", "--no-ignore-case"],
            "result",
            "matched",
            ["Disk"],
        ),
        (
            ["log_search", "--wanted", "disk", "--unwanted", "full"],
            "result",
            "matched",
            [],
        ),
    ],
)
def test_cli_runs_job(spark, raw, out_dir, arguments, table, column, values):
    cli.main([*arguments, "--input", str(raw), "--output", out_dir])
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/{table}"), column) == [
        (value,) for value in values
    ]


def test_cli_runs_health_report(spark, raw, out_dir):
    cli.main(["health_report", "--input", str(raw), "--output", out_dir])
    assert collect_sorted_rows(
        spark.read.json(f"{out_dir}/verdicts"), "model", "returnCode", "isComplete"
    ) == [("m", 0, True)]


def test_cli_loads_relabel_rules_from_file(spark, raw, out_dir):
    rules_path = raw / "rules.yaml"
    rules_path.write_text("agents: [{target_label: team, replacement: ops}]")
    cli.main(
        [
            "scrape_target_relabel",
            "--input",
            str(raw),
            "--output",
            out_dir,
            "--rules",
            str(rules_path),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/targets"), "labels.team"
    ) == [("ops",)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize("job", ["log_store_load", "stream_log_fanin"])
def test_truncated_lines_are_quarantined_without_dropping_valid_lines(
    spark, raw, out_dir, job
):
    # Truncate a synthetic record at every possible offset.
    valid_line = '{"seq": 12, "ts": "2024-03-01T00:00:00Z", "origin": "system", "line": "[info] intact"}'
    truncated_lines = [
        valid_line[:length].replace("12", "34") for length in range(1, len(valid_line))
    ]
    (raw / "log_lines.jsonl").write_text("\n".join([*truncated_lines, valid_line]))
    for _ in range(2):
        cli.main([job, "--input", str(raw), "--output", out_dir])
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/store"), "message") == [
        ("intact",)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/unreadable_input/log_lines"), "content"
    ) == collect_sorted_rows(zip(truncated_lines))


def test_missing_table_error_includes_table_name(spark, raw):
    with pytest.raises(FileNotFoundError, match="kv_log"):
        read_table(spark, str(raw), "kv_log")
