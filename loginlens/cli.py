"""Command-line interface with one subcommand per job and options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loginlens.catalog import JOBS
from loginlens.runtime import build_session
from loginlens.sources.sinks import write_table

_OPTION_HELP = {
    "data_dir": "folder of the input tables",
    "output_dir": "folder for tables, models and state; later jobs reuse what is there",
    "inbox": "folder in which the stream's Parquet files arrive",
    "every": "run a micro-batch this often (say '1 minute') instead of catching up once",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="loginlens",
        description="Find intrusions in access logs with Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        parameters = _parameters(job)
        for parameter in parameters.values():
            _add_option(subparser, parameter)
        if "output_dir" not in parameters:
            subparser.add_argument(
                "--output-dir", help=f"write the result to OUTPUT_DIR/{name}"
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loginlens").setLevel(logging.INFO)
    name = options.pop("job")
    rows_to_show = options.pop("show")
    job = JOBS[name]
    result_dir = None if "output_dir" in _parameters(job) else options.pop("output_dir")
    result = job(build_session(), **options)
    if result_dir is not None:
        result = write_table(result, f"{result_dir}/{name}")
    if rows_to_show:
        result.show(rows_to_show, truncate=120)


def _parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    parameters = dict(inspect.signature(job).parameters)
    del parameters["spark"]
    return parameters


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option, inferring its type from the default and falling back to ``str``."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    help_text = _OPTION_HELP.get(parameter.name, "default: %(default)s")
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, help=_OPTION_HELP.get(parameter.name))
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        arg_type = type(default[0]) if default else str
        parser.add_argument(
            flag, nargs="*", type=arg_type, default=default, help=help_text
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(flag, type=arg_type, default=default, help=help_text)
