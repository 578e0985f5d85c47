"""Command-line interface: ``greffe list`` and ``greffe run JOB --input DIR --output DIR [--set NAME=VALUE]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args, get_origin

from greffe.plans.catalog import discover_jobs
from greffe.session import build_session, run_concurrently
from greffe.sources.inputs import SCHEMAS, Inputs
from greffe.sources.table import Table


def _get_parameter_types(job: Callable) -> dict[str, type]:
    """Return the type of each job parameter that can be passed with ``--set``."""
    hints = {
        name: parameter.annotation
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: get_args(hint)[0] if isinstance(hint, UnionType) else hint
        for name, hint in hints.items()
        if name not in ("spark", "data_dir", "out_dir")
    }


def _parse_job_parameters(
    job: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into the types that the job declares. A list takes one assignment per item."""
    types, parameters = _get_parameter_types(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in types:
            raise ValueError(f"{job.__name__} has no parameter {name}")
        if get_origin(types[name]) is Sequence:
            parameters.setdefault(name, []).append(get_args(types[name])[0](raw_value))
        else:
            parameters[name] = types[name](raw_value)
    return parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="greffe", description="Company-register and accounts jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="show every job, its parameters and what it does"
    )
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--input", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="folder for the tables that the job stores"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="repeat it to give a list",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    return parser


def _description(job: Callable) -> str:
    parameters = (
        f" [{', '.join(_get_parameter_types(job))}]"
        if _get_parameter_types(job)
        else ""
    )
    return f"{job.__name__}{parameters}\n    {inspect.getdoc(job).splitlines()[0]}"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If a job doesn't write its own output, its result is saved to a table named after the job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(map(_description, discover_jobs().values())))
        return

    job = discover_jobs()[args.job]
    try:
        parameters = _parse_job_parameters(job, args.set)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("greffe").setLevel(logging.INFO)
    spark = build_session(f"greffe {args.job}")
    inputs = Inputs(spark, args.input)
    run_concurrently(spark, inputs.check, [name for name in SCHEMAS if name in inputs])
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.input, args.output, **parameters)
    else:
        table = Table(spark, f"{args.output}/{args.job}")
        result = table.replace(job(spark, args.input, **parameters)).read()
    result.show(args.show)
