"""Command-line interface: `python -m featurelab JOB --input FOLDER --output FOLDER`.

A job's keyword-only parameters become its CLI options, and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from featurelab.plans.grey_images import classifiers as grey_classifiers
from featurelab.plans.grey_images import preparation as grey_preparation
from featurelab.plans.grey_images import saved_networks
from featurelab.plans.options import (
    deliveries,
    expiry_forest,
    market,
    outcomes,
    premium_model,
    premium_search,
    premium_selection,
    premiums,
    requests,
    valuation,
)
from featurelab.plans.options import exploration as option_exploration
from featurelab.plans.options import features as option_features
from featurelab.plans.passengers import exploration as passenger_exploration
from featurelab.plans.passengers import features as passenger_features
from featurelab.plans.passengers import preparation as passenger_preparation
from featurelab.plans.passengers import saved_preparation, serving, survival
from featurelab.plans.photos import catalogue, transfer
from featurelab.plans.photos import classifiers as photo_classifiers
from featurelab.plans.points import experiments, labelling
from featurelab.plans.saved_models import inventory
from featurelab.plans.videos import files as frame_files
from featurelab.plans.videos import frames, resumable
from featurelab.runtime import build_session
from featurelab.sources.exports import publish
from featurelab.streaming import media as media_streams
from featurelab.streaming import options as option_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    passenger_exploration,
    passenger_preparation,
    passenger_features,
    saved_preparation,
    survival,
    serving,
    deliveries,
    option_exploration,
    option_features,
    valuation,
    outcomes,
    expiry_forest,
    market,
    requests,
    premiums,
    premium_model,
    premium_search,
    premium_selection,
    grey_preparation,
    grey_classifiers,
    saved_networks,
    labelling,
    experiments,
    catalogue,
    photo_classifiers,
    transfer,
    frames,
    frame_files,
    resumable,
    inventory,
    option_streams,
    media_streams,
)
_OPTION_TYPES = {
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
}


def find_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the job functions listed in each module's `JOBS`, keyed by name."""
    return {job.__name__: job for module in modules for job in module.JOBS}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    type_kwargs = _OPTION_TYPES.get(parameter.annotation, {})
    if parameter.default is parameter.empty:
        subparser.add_argument(flag, required=True, **type_kwargs)
    else:
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **type_kwargs
        )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="featurelab", description="Run a feature, option or training job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by `args`. If it has no `output` parameter, write its result under the job's name."""
    options = dict(vars(args))
    name, job, data_dir, output = (
        options.pop(key) for key in ("job", "function", "input", "output")
    )
    if "output" in inspect.signature(job).parameters:
        return job(spark, data_dir, output, **options)
    return publish(output, **{name: job(spark, data_dir, **options)})[name]


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job and show the first rows of its result."""
    args = build_parser(modules).parse_args(argv)
    with build_session(f"featurelab {args.job}") as spark:
        run_job(spark, args).show(truncate=40)
