"""Command-line interface for running a job on a directory of input tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

import yaml

from fleetscope.jobs import JOBS
from fleetscope.operators.relabel import rules_from_config
from fleetscope.session import build_session
from fleetscope.sinks.outputs import OutputWriter

_INJECTED_PARAMS = ("spark", "source", "out_dir")


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="fleetscope",
        description="Operations analytics for a fleet of deployments.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the folder of input tables",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="the folder for this job's results",
        )
        subparser.add_argument(
            "--master",
            help="a Spark master such as local[8]; leave out under spark-submit",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in _INJECTED_PARAMS:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **_get_option_kwargs(parameter)
                )
    return parser


def _read_yaml(path: str):
    return yaml.safe_load(Path(path).read_text("utf-8"))


def _get_option_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if parameter.name == "rules":
        return {
            "type": lambda path: rules_from_config(_read_yaml(path)),
            "metavar": "YAML_FILE",
        }
    if isinstance(default, dict):
        return {"type": _read_yaml, "metavar": "YAML_FILE"}
    help_kwargs = {"help": f"default: {default}"}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, **help_kwargs}
    if isinstance(default, tuple):
        return {"nargs": "+", **help_kwargs}
    return {"type": str if default is None else type(default), **help_kwargs}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. If it does not write its own output, save its result to ``OUTPUT/result``."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("job")
    source = options.pop("input")
    out_dir = options.pop("output")
    spark = build_session(options.pop("master"))
    job = JOBS[name]
    if "out_dir" in inspect.signature(job).parameters:
        job(spark, source, out_dir, **options)
    else:
        OutputWriter(spark, out_dir, name).table(
            "result", job(spark, source, **options)
        )
