"""Run a job from the command line. Job parameters map to options: ``data_dir`` becomes ``--data-dir``.

Numbers, lists and mappings are passed as JSON. ``@path`` reads the value from a JSON file, such as the
``best_settings.json`` or ``kept_features.json`` of an earlier job.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from segmentry.plans import (
    cascade_study,
    classifiers,
    clusters,
    cohorts,
    evaluation,
    experiments,
    explanations,
    features,
    profiles,
    rfm,
    sampling,
    screening,
    snapshots,
    stages,
)
from segmentry.reporting import log
from segmentry.session import build_session
from segmentry.sources import files
from segmentry.streaming import monitoring, scoring
from segmentry.streaming import snapshots as arriving_snapshots

_JOB_MODULES = (
    snapshots,
    profiles,
    rfm,
    clusters,
    cohorts,
    features,
    screening,
    sampling,
    stages,
    cascade_study,
    classifiers,
    experiments,
    explanations,
    evaluation,
    arriving_snapshots,
    monitoring,
    scoring,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``spark`` as first parameter and return a DataFrame."""

    def is_job(name: str, function: Callable) -> bool:
        signature = inspect.signature(function)
        takes_session = next(iter(signature.parameters), None) == "spark"
        return (
            takes_session
            and signature.return_annotation == "DataFrame"
            and not name.startswith("_")
        )

    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and is_job(name, function)
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="segmentry", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.partition("\n")[0], description=docstring
        )
        for param in _get_job_parameters(job):
            required = param.default is param.empty
            help_text = None if required else f"default: {param.default}"
            subparser.add_argument(
                "--" + param.name.replace("_", "-"), required=required, help=help_text
            )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet to this new path",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def _parse_option_value(
    spark: SparkSession, param: inspect.Parameter, raw_value: str
) -> Any:
    if param.annotation in ("str", "str | None"):
        return raw_value
    if raw_value.startswith("@"):
        return files.read_json(spark, raw_value[1:])
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError as error:
        if {"str", "Features", "Contender"} & set(param.annotation.split(" | ")):
            return raw_value
        raise ValueError(
            f"--{param.name.replace('_', '-')} takes JSON, not {raw_value!r}"
        ) from error


def run_job(
    spark: SparkSession, job: Callable[..., DataFrame], args: argparse.Namespace
) -> None:
    """Run the job, optionally save its result, and print the first rows."""
    options = vars(args)
    provided = [
        param for param in _get_job_parameters(job) if options[param.name] is not None
    ]
    result = job(
        spark,
        **{
            param.name: _parse_option_value(spark, param, options[param.name])
            for param in provided
        },
    )
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(args.show, truncate=40)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command line and run the selected job from ``modules``, logging its reports to standard error."""
    jobs = discover_jobs(modules)
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"segmentry {args.job}")
    run_job(spark, jobs[args.job], args)
