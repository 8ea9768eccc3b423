"""Command-line interface. Each job is a subcommand with arguments and help derived from its signature and docstring."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from shelflens import plans, streaming
from shelflens.session import build_session
from shelflens.streaming.runner import Pace

_JOB_MODULES = [
    module.name
    for package in (plans, streaming)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
]


def discover_jobs(
    modules: Sequence[str] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` that take `spark` first and return a DataFrame, keyed by name."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        ):
            signature = inspect.signature(function)
            is_job = (
                list(signature.parameters)[:1] == ["spark"]
                and signature.return_annotation is DataFrame
            )
            if is_job and function.__module__ == module and not name.startswith("_"):
                jobs[name] = function
    return jobs


def build_parser(
    package: str = "shelflens", modules: Sequence[str] = _JOB_MODULES
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        package, description=importlib.import_module(package).__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="else print this many rows of it",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by `args`, and save or print its result."""
    options = vars(args).copy()
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    if "files_per_batch" in options:
        options["pace"] = Pace(
            options.pop("files_per_batch"), options.pop("follow_every")
        )
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def main(parser: argparse.ArgumentParser | None = None) -> None:
    args = (parser or build_parser()).parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelflens").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    types = get_args(parameter.annotation) or [parameter.annotation]
    if parameter.kind != parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
    elif Pace in types:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=Pace.files_per_batch,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--follow-every",
            metavar="INTERVAL",
            help="keep waiting for files, such as '30 seconds'",
        )
    elif bool in types:
        parser.add_argument(option, action="store_true")
    else:
        arg_type = next(
            candidate for candidate in (int, float, str) if candidate in types
        )
        parser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )
