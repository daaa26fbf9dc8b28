"""Tests for reading a directory of uploaded bundle files."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from fleetscope.sources.tables import bundle_file_name, read_table, read_malformed_input
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def uploads(tmp_path) -> Path:
    upload_dir = tmp_path / "raw files" / "bundle_docs.yaml"
    upload_dir.mkdir(parents=True)
    return upload_dir


@pytest.fixture(params=["mounted", "remote"])
def source(request, spark, tmp_path, uploads) -> str:
    """The input directory, as a local path or as a ViewFS URI that only Spark can resolve."""
    if request.param == "mounted":
        return str(uploads.parent)
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./input", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/input/{uploads.parent.name}"


def test_reading_uploads_avoids_per_file_jvm_calls(spark, uploads, source, monkeypatch):
    for i in range(3000):
        (uploads / bundle_file_name(i, i, "bundle.yaml")).write_text("services: {}")
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        calls.append(command)
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    assert read_table(spark, source, "bundle_docs").count() == 3000
    # Ignore Py4J memory commands ('m'): they only release objects, including those from earlier tests.
    assert len([command for command in calls if not command.startswith("m\n")]) < 1500


def test_mounted_directory_is_read_without_file_index(spark, uploads):
    (uploads / bundle_file_name(1, 1, "bundle.yaml")).write_text("services: {}")
    assert "FileIndex" not in get_physical_plan(
        read_table(spark, str(uploads.parent), "bundle_docs")
    )


def test_recursively_reads_each_non_hidden_file_once(spark, uploads, source):
    # Synthetic uploads, one of which contains an invalid UTF-8 byte.
    file_contents = {
        "1.1.bundle.yaml": b"top",
        f"a/b c/{bundle_file_name(1, 2, 'more/é +%.yaml')}": b"deep\r\n",
        "a/2.3.bundle.yaml": b"",
        "_day=1/2.4.two+words.yaml": b"bad \xff",
        "a/my notes.txt": b"stray",
        "_staging/3.5.bundle.yaml": b"hidden",
        ".3.6.bundle.yaml": b"hidden",
        "3.7.bundle.yaml._COPYING_": b"hidden",
    }
    for name, body in file_contents.items():
        (uploads / name).parent.mkdir(parents=True, exist_ok=True)
        (uploads / name).write_bytes(body)
    assert collect_sorted_rows(read_table(spark, source, "bundle_docs")) == [
        (1, 1, "bundle.yaml", "top"),
        (2, 1, "more/é +%.yaml", "deep\r\n"),
        (3, 2, "bundle.yaml", ""),
        (4, 2, "two words.yaml", "bad �"),
    ]
    assert collect_sorted_rows(read_malformed_input(spark, source, "bundle_docs")) == [
        ("my notes.txt", "bad_file_name", "stray")
    ]


def test_empty_directory_returns_no_rows(spark, source):
    assert collect_sorted_rows(read_table(spark, source, "bundle_docs")) == []
