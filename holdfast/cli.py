"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import SparkSession

from holdfast.catalog import Job, discover_jobs
from holdfast.session import build_session
from holdfast.sources.scratch import scratch_space
from holdfast.sources.store import Store
from holdfast.streaming.feeds import Pace

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job on the cluster set by ``spark-submit``."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session()
    with scratch_space(spark):
        run(spark, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer churn jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "source", help="a folder of Parquet tables, or another job's output"
        )
        command.add_argument("--output", help="where to publish the result")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source", "output"):
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add CLI options for a job parameter.

    Parameters of unsupported types, such as bands, can only be set from Python.
    """
    flag = f"--{parameter.name.replace('_', '-')}"
    types = get_args(parameter.annotation) or (parameter.annotation,)
    if Pace in types:
        command.add_argument(
            "--files-per-batch", type=int, help="default: all waiting files"
        )
        command.add_argument(
            "--every", help="keep running, at an interval such as '15 minutes'"
        )
    elif bool in types:
        command.add_argument(flag, action="store_true")
    elif int in types:
        command.add_argument(
            flag, type=int, default=parameter.default, help="default: %(default)s"
        )
    elif str in types and parameter.default is parameter.empty:
        command.add_argument(flag, required=True)
    elif str in types:
        command.add_argument(
            flag, default=parameter.default, help="default: %(default)s"
        )


def run(
    spark: SparkSession, job: Job, source: str, output: str | None, **options
) -> None:
    """Run a job, publish its result to ``output`` if given, and show the first rows."""
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    if "output" in parameters:
        options["output"] = output
    published_source = Store(spark, source).latest()
    result = job(
        spark, published_source.path if published_source else source, **options
    )
    if output and "output" not in parameters:
        with Store(spark, output).publish() as version:
            result = version.write(job.__name__, result)
    result.show(PREVIEW_ROWS, truncate=80)
