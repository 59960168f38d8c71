"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from desktriage.plans import (
    cleaning,
    dashboard,
    explanations,
    exploration,
    features,
    retraining,
    robustness,
    routing,
    sampling,
    selection,
    store,
    study,
    training,
    votes,
)
from desktriage.session import build_session
from desktriage.streaming import jobs as streams

_DATA_JOB_MODULES = (store, cleaning, exploration, features, sampling, robustness)
_MODEL_JOB_MODULES = (
    training,
    retraining,
    selection,
    routing,
    votes,
    explanations,
    study,
    dashboard,
    streams,
)
TICKET_JOB_MODULES = _DATA_JOB_MODULES + _MODEL_JOB_MODULES


def discover_jobs(
    modules: Sequence[ModuleType] = TICKET_JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function in ``modules`` that takes ``spark`` and returns a DataFrame."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in job.__annotations__
        and job.__annotations__["return"] == "DataFrame"
    }


def build_parser(
    modules: Sequence[ModuleType] = TICKET_JOB_MODULES, prog: str = "desktriage"
) -> argparse.ArgumentParser:
    """Build the argument parser. Required job parameters become positional arguments and the rest become options."""
    parser = argparse.ArgumentParser(
        prog=prog, description="Run a Spark job on the tables of a data folder."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its head",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        hints = get_type_hints(job)
        command = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_options = _get_argument_options(hints[parameter.name])
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, **arg_options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **arg_options,
                )
    return parser


def _get_argument_options(hint: type) -> dict:
    if hint is bool:
        return {"action": "store_true"}
    if get_origin(hint) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if get_origin(hint) is Sequence:
        return {"type": get_args(hint)[0], "nargs": "*"}
    return {"type": (get_args(hint) or [hint])[0]}


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = TICKET_JOB_MODULES,
    prog: str = "desktriage",
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules, prog).parse_args(argv))
    spark = build_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    output_path = options.pop("output")
    result_df = discover_jobs(modules)[options.pop("job")](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=60)
