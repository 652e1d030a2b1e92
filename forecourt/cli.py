"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from forecourt.plans import (
    backfill,
    cash_report,
    dashboard,
    export,
    extract,
    fraud_run,
    rolling_report,
)
from forecourt.session import build_session

Job = Callable[..., DataFrame]

_PIPELINE_JOBS = (
    extract.extract_sources,
    export.export_all_reports,
    export.report_csv_round_trip,
    dashboard.dashboard_refresh,
    dashboard.refresh_pages,
    fraud_run.fraud_model_run,
    cash_report.load_cash_records,
    rolling_report.roll_report_window,
    backfill.backfill_sales_history,
)

# Public functions in each package's ``queries`` module are also registered as jobs.
_PACKAGES = "reports sales stock accounts quality archive fraud cards streaming".split()

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def discover_package_jobs(package: str) -> dict[str, Job]:
    """Return the public DataFrame-returning functions in ``<package>.queries``, keyed by name."""
    module = import_module(f"{package}.queries")
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(job).return_annotation is DataFrame
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs available to the CLI, keyed by name."""
    jobs = {job.__name__: job for job in _PIPELINE_JOBS}
    for package in _PACKAGES:
        jobs |= discover_package_jobs(f"forecourt.{package}")
    return jobs


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with subcommands and help text derived from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new table"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run one of the ``offered`` jobs, then save its result as Parquet or show its first rows."""
    offered = offered or discover_jobs()
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = build_session(f"forecourt {args.job}", conf=dict(args.conf))
    job = offered[args.job]
    result = job(spark, **_build_arguments(job, args))
    if args.save:
        result.write.parquet(args.save, mode="errorifexists")
    else:
        result.show(truncate=40)


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter, or one option per field if it is a dataclass."""
    if is_dataclass(parameter.annotation):
        for field in _get_job_parameters(parameter.annotation):
            _add_option(parser, field)
        return
    value_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
    # Resolve today's date up front so all steps share one run date. Date ranges default relative to
    # it, and ``out_dir`` is required so output persists after the command exits.
    cli_defaults = {
        "as_of": date.today(),
        "start": None,
        "end": None,
        "out_dir": parameter.empty,
    }
    default = cli_defaults.get(parameter.name, parameter.default)
    required = default is parameter.empty
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=_PARSERS[value_type],
        required=required,
        default=default,
        help=None if required or default is None else "default: %(default)s",
    )


def _build_arguments(function: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        p.name: (
            p.annotation(**_build_arguments(p.annotation, args))
            if is_dataclass(p.annotation)
            else getattr(args, p.name)
        )
        for p in _get_job_parameters(function)
    }


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
