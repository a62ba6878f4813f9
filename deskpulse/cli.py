"""Run a job from the command line. Each job is a subcommand, and its keyword arguments are flags."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from deskpulse.catalog import jobs
from deskpulse.session import build_session
from deskpulse.sources.storage import get_job_folder
from deskpulse.sources.tables import MissingInputError
from deskpulse.sources.versioned import publish


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for the jobs in ``offered``, defaulting to all jobs in the catalog."""
    parser = argparse.ArgumentParser(
        prog="deskpulse", description="Analytics for desktop fleet telemetry."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted((offered or jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, metavar="DIR", help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="store results here instead of printing the first rows",
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_flag(subparser, param)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> int:
    """Run one job. Print an error and return exit code 2 if an input is missing or an option is invalid."""
    options = vars(build_parser(offered).parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("input")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deskpulse").setLevel(logging.INFO)
    job = (offered or jobs())[name]
    spark = build_session()
    writes_output = "output_dir" in inspect.signature(job).parameters
    try:
        result = (
            job(spark, data_dir, output_dir, **options)
            if writes_output
            else job(spark, data_dir, **options)
        )
    except (MissingInputError, ValueError) as error:
        print(f"deskpulse {name}: {error}", file=sys.stderr)
        return 2
    if not output_dir:
        result.show(truncate=False)
    elif not writes_output:
        publish(result, get_job_folder(spark, output_dir, name))
    return 0


def _add_flag(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    param_type = next(iter(typing.get_args(param.annotation)), param.annotation)
    parse = date.fromisoformat if param_type is date else param_type
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param.default is param.empty:
        parser.add_argument(flag, type=parse, required=True)
    else:
        help_text = None if param.default is None else "default: %(default)s"
        parser.add_argument(flag, type=parse, default=param.default, help=help_text)
