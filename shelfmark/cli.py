"""Command-line interface: ``shelfmark JOB --data-dir FOLDER``. Options are derived from each job's signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans import (
    clustering,
    evaluation,
    exchange,
    exploration,
    files,
    maintenance,
    preparation,
    quality,
    readers,
    recommendation,
    streams,
    text,
)
from shelfmark.session import build_session
from shelfmark.sources.schemas import SchemaError
from shelfmark.sources.store import Store

# Modules whose jobs only need a data directory. Jobs in ``files`` also require explicit paths.
_JOB_MODULES = (
    exchange,
    quality,
    preparation,
    maintenance,
    exploration,
    text,
    clustering,
    recommendation,
    readers,
    evaluation,
    streams,
)
_ALL_MODULES = (*_JOB_MODULES, files)

_OPTION_HELP = {
    "out_dir": "where to store the job's tables (default: a new folder under spark.checkpoint.dir)",
    "csv_dir": "read deliveries from this folder, whose files have base or detail in their names",
    "base_csv": "the first feed: a CSV file, or a folder of them",
    "detail_csv": "the second feed, which has the descriptions",
    "catalog_csv": "a plain catalog CSV: a file, or a folder of them",
    "genre": "the dashboard's genre control; All for every genre",
    "min_rating": "the dashboard's minimum rating",
    "tolerance": "k-means stops once at most this share of the books would change cluster",
    "model_dir": "the --out-dir of an earlier fit_kmeans",
    "title": "one title pattern to answer",
    "literal": "read --title as plain text, not as a regular expression",
    "full_rows": "give the whole catalog row of each listed book",
    "n": "the length of each list",
    "k": "the number of clusters",
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def build_parser(
    modules: Sequence[ModuleType] = _ALL_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmark", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--data-dir",
            action="append",
            default=[],
            help="a folder of tables, an earlier job's --out-dir, or a catalog .csv; may be given several times",
        )
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            help_text = _OPTION_HELP.get(option.name, "")
            if option.annotation is bool:
                subparser.add_argument(flag, action="store_true", help=help_text)
                continue
            arg_type = (typing.get_args(option.annotation) or [option.annotation])[0]
            if option.default is option.empty:
                subparser.add_argument(
                    flag, type=arg_type, required=True, help=help_text
                )
                continue
            default_hint = (
                "" if option.default is None else f" (default: {option.default})"
            )
            subparser.add_argument(
                flag,
                type=arg_type,
                default=option.default,
                help=help_text + default_hint,
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--cores", type=int, help="run locally on this many cores"
        )
        subparser.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = args.function
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result = job(spark, args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    if args.show:
        sort_cols = [
            name for name in ("query_id", "rank", "position") if name in result.columns
        ]
        (result.orderBy(*sort_cols) if sort_cols else result).show(
            args.show, truncate=40
        )
    if options.get("out_dir"):
        snapshot = Store(spark, options["out_dir"]).current()
        for table in sorted(snapshot.tables):
            print(f"{table}: {' '.join(snapshot.folders(table))}")


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _ALL_MODULES
) -> None:
    parser = build_parser(modules)
    args = parser.parse_args(argv)
    try:
        run(build_session(args.cores, dict(args.conf)), args)
    except (SchemaError, FileNotFoundError) as error:
        parser.exit(1, f"shelfmark: {error}\n")
