"""Tests for the corpus operators' command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fleetscope.llm.__main__ import REPORTS, main
from tests.support import get_data_folder, read_records


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(report.__name__ in help_text for report in REPORTS)


def test_writes_full_report_and_rejects_overwrite(spark, out_dir, monkeypatch):
    monkeypatch.setattr("fleetscope.llm.__main__.build_session", lambda master: spark)
    folder = get_data_folder("sf0.001")
    main(["formatted_chats", "--input", folder, "--output", out_dir])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["secret_findings", "--input", folder, "--output", out_dir])
    assert sum(pq.read_table(out_dir)["n_turns"].to_pylist()) == len(
        read_records(folder, "conversations")
    )
