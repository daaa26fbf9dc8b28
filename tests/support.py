"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import uuid
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetscope.sources.schemas import SCHEMAS

START_TIME = dt.datetime(2024, 3, 1, tzinfo=dt.UTC)


def get_data_folder(scale: str) -> str:
    """Return the shared test data directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def timestamp_at(seconds: float) -> dt.datetime:
    """Return the timestamp ``seconds`` after ``START_TIME`` (midnight UTC on the first test day)."""
    return START_TIME + dt.timedelta(seconds=seconds)


def make_events(*rows: Mapping, first_seq: int = 1, **defaults) -> list[dict]:
    """Build event rows in arrival order, applying ``defaults`` to each. ``ts`` is in seconds and defaults to ``seq``."""
    sequenced_rows = [
        {"seq": seq, **defaults, **row} for seq, row in enumerate(rows, first_seq)
    ]
    return [
        {**row, "ts": timestamp_at(row.get("ts", row["seq"]))} for row in sequenced_rows
    ]


def make_unit(
    workload_status: str | None = "active",
    machine: str | None = None,
    address: str | None = None,
) -> dict:
    """Build a unit entry for a status document."""
    fields = {
        "workload-status": {"current": workload_status},
        "machine": machine,
        "public-address": address,
    }
    return {**fields, "juju-status": {"current": "idle"}}


def status_doc(
    units: Mapping[str, str | dict | None] = {}, machines: Mapping[str, tuple] = {}
) -> str:
    """Build status JSON from ``{unit name: workload status or unit}`` and ``{machine id: (status, hardware)}``."""
    apps = {}
    for name, unit_spec in units.items():
        app_units = apps.setdefault(name.split("/")[0], {"units": {}})["units"]
        app_units[name] = (
            unit_spec if isinstance(unit_spec, dict) else make_unit(unit_spec)
        )
    hosts = {
        name: {"juju-status": {"current": status}, "hardware": hardware}
        for name, (status, hardware) in machines.items()
    }
    return json.dumps({"machines": hosts, "applications": apps})


def make_status_docs(*timed_docs: tuple[float, str | None]) -> list[dict]:
    """Build status document rows for model ``m`` from ``(seconds, text)`` pairs."""
    return make_events(
        *({"ts": seconds, "doc": doc} for seconds, doc in timed_docs), model="m"
    )


def make_deployment_tables(**recipe_fields) -> dict[str, list[dict]]:
    """Build the recipes and deployments tables for a single model ``m`` deployed from recipe ``r``."""
    deployment = {
        "model": "m",
        "recipe": "r",
        "created_at": timestamp_at(0),
        "bundle_id": 1,
    }
    return {"recipes": [{"recipe": "r", **recipe_fields}], "deployments": [deployment]}


def tagged(seconds: float, message: str = "") -> dict:
    """Build a log line tagged with model ``m``."""
    return {
        "ts": seconds,
        "host": "h",
        "origin": "system",
        "line": f"deploy/r: [INFO] (c:m) {message}",
    }


def make_series(metric: str, readings: dict[float, float]) -> list[dict]:
    """Build metric samples for a single target from ``{seconds: reading}``."""
    samples = (
        {"ts": seconds, "reading": float(reading)}
        for seconds, reading in readings.items()
    )
    return make_events(*samples, model="m", target_id=1, metric=metric)


class InputTables(str):
    """Path to a directory of initially empty input tables. Each ``add`` call appends one file per given table."""

    def __new__(cls, folder: Path):
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
        return super().__new__(cls, folder)

    def add(self, **tables: Iterable[Mapping]) -> InputTables:
        """Append rows to the named tables, filling omitted columns with null."""
        for name, table_rows in tables.items():
            table = pa.Table.from_pylist(
                list(table_rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            )
            pq.write_table(table, f"{self}/{name}.parquet/{uuid.uuid4().hex}.parquet")
        return self


def read_records(folder: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def list_data_files(folder: str) -> list[str]:
    """Recursively list the data and commit files in a directory."""
    return sorted(str(path) for path in Path(folder).rglob("[!._]*") if path.is_file())


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(f"{folder}/{name}.parquet")
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(name)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> list:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    null_flags = [value is None for value in row]
    return [
        null_flags,
        exact_values,
        [value for value in row if isinstance(value, float)],
    ]


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> list[tuple]:
    """Return rows as sorted tuples, optionally selecting ``columns`` from a DataFrame. Rows with nulls sort last."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(result, key=_sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, with a tolerance for rounding in floating-point sums."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra {actual_rows[len(expected_rows):][:3]}, missing {expected_rows[len(actual_rows):][:3]}"
