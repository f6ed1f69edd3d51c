"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from tillroll.plans import (
    baskets,
    customers,
    ingestion,
    merchandising,
    mining,
    patterns,
    recommendations,
    refresh,
    rule_review,
    segment_review,
    segmentation,
    shopping,
    validation,
)
from tillroll.session import build_session
from tillroll.sources.files import MissingInputError
from tillroll.streaming import jobs as streaming_jobs
from tillroll.streaming.runner import RunningJob

JOB_MODULES = (
    refresh,
    ingestion,
    shopping,
    customers,
    segmentation,
    baskets,
    mining,
    patterns,
    validation,
    merchandising,
    recommendations,
    rule_review,
    segment_review,
    streaming_jobs,
)

DESCRIPTION = "Basket analytics for grocery order histories."

_DOCSTRING_MARKUP = r":\w+:(?=`)|`"


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Find public functions that take ``spark`` and ``data_dir`` and return a DataFrame or RunningJob."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
                if has_job_params and signature.return_annotation in (
                    "DataFrame",
                    "RunningJob",
                ):
                    jobs[name] = function
    return jobs


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, about: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build the argument parser, taking help text and defaults from each job's docstring and signature."""
    parser = argparse.ArgumentParser(prog="tillroll", description=about)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="also store the whole result as Parquet"
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = re.sub(_DOCSTRING_MARKUP, "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    about: str = DESCRIPTION,
) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    options = vars(build_parser(modules, about).parse_args(argv))
    job, master, show_rows, save_path = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        result = job(spark, **options)
    except MissingInputError as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, RunningJob):
        result = result.finish()
    if save_path:
        result.write.mode("overwrite").parquet(save_path)
        result = spark.read.schema(result.schema).parquet(save_path)
    if show_rows:
        result.show(show_rows, truncate=60)
    return 0


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    flag = "--" + parameter.name.replace("_", "-")
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is None:
        parser.add_argument(flag)
    elif parameter.annotation == "int | None":
        parser.add_argument(
            flag,
            default=default,
            type=_count_or_all,
            help="a number or 'all'; default: %(default)s",
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, default=default, action=argparse.BooleanOptionalAction
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            default=default,
            type=type(default[0]),
            nargs="+",
            help="default: %(default)s",
        )
    else:
        parser.add_argument(
            flag, default=default, type=type(default), help="default: %(default)s"
        )


def _count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)
