"""Command-line interface: ``python -m swipewatch JOB DATA_DIR [options]``.

Options are generated from each job's signature, so a new job or parameter needs no change here.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from swipewatch.plans import (
    data_quality,
    deliveries,
    intake,
    learning,
    model_evaluation,
    preparation,
    reporting,
    saved_model,
    stages,
    warehousing,
)
from swipewatch.session import build_session
from swipewatch.streaming import jobs as streaming

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    intake,
    stages,
    warehousing,
    reporting,
    data_quality,
    preparation,
    learning,
    model_evaluation,
    saved_model,
    deliveries,
    streaming,
)


def _get_job_defaults(job: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return the job's parameter defaults by name, skipping the session and data directory."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _make_value_parser(example: Any) -> Callable[[str], Any]:
    """Return a function that parses a string to the type of `example`. Tuples use the format ``a:b``."""
    if isinstance(example, tuple):
        return lambda text: tuple(
            _make_value_parser(item)(part)
            for item, part in zip(example, text.split(":"), strict=True)
        )
    if isinstance(example, date):
        return date.fromisoformat
    return str if example is None else type(example)


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    option = "--" + name.replace("_", "-")
    if dataclasses.is_dataclass(default):
        for field, value in vars(default).items():
            _add_option(parser, f"{name}_{field}", value)
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            option, nargs="+", type=_make_value_parser(default[0]), default=default
        )
    else:
        parser.add_argument(
            option,
            type=_make_value_parser(default),
            default=default,
            help="default: %(default)r",
        )


def _get_option_value(args: argparse.Namespace, name: str, default: Any) -> Any:
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{
                field: _get_option_value(args, f"{name}_{field}", None)
                for field in vars(default)
            }
        )
    return getattr(args, name)


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="swipewatch", description="Card-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="rows to print"
        )
        for parameter, default in _get_job_defaults(job).items():
            _add_option(subparser, parameter, default)
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    """Run the job named on the command line, and print or save its result."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swipewatch").setLevel(logging.INFO)
    job = jobs[args.job]
    options = {
        name: _get_option_value(args, name, default)
        for name, default in _get_job_defaults(job).items()
    }
    result = job(build_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
