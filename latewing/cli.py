"""Run a built-in job from the command line. Job parameters are exposed as CLI arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from latewing.plans import (
    classifiers,
    components,
    delay_patterns,
    delay_shape,
    evaluation,
    features,
    ingestion,
    lifecycle,
    linear_models,
    profiles,
    traffic,
    tree_models,
    weather,
    weather_effects,
)
from latewing.session import build_session
from latewing.sources.csv_files import write_csv
from latewing.streaming import jobs as streams

_JOB_MODULES = (
    ingestion,
    weather,
    profiles,
    delay_shape,
    delay_patterns,
    weather_effects,
    traffic,
    features,
    components,
    linear_models,
    tree_models,
    classifiers,
    evaluation,
    lifecycle,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public job-module functions whose first parameter is ``spark``."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters)) == "spark"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    options = vars(_build_parser().parse_args(argv))
    job, master, output_path, sort_cols, n_rows = map(
        options.pop, ("job", "master", "save", "sort", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("latewing").setLevel(logging.INFO)

    result_df = job(build_session(master), **options)
    if sort_cols:
        result_df = result_df.orderBy(*sort_cols)
    if not output_path:
        result_df.show(n_rows, truncate=False)
    elif output_path.endswith(".csv"):
        write_csv(result_df, output_path)
    else:
        result_df.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--save", help="write the result here, as CSV if the path ends in .csv"
    )
    common.add_argument(
        "--sort", nargs="+", metavar="COLUMN", help="sort the result, ascending"
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="latewing", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter.name, parameter.default)
    return parser


def _add_parameter(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help="default: %(default)s"
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
