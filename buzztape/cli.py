"""Command-line interface: `buzztape JOB DATA_DIR [options]`. Job parameters map to options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import partial
from types import ModuleType, NoneType, UnionType
from typing import Any

from pyspark.sql import DataFrame

from buzztape.plans import (
    ad_hoc,
    alerts,
    comments,
    dashboard,
    files,
    graphs,
    hot_posts,
    learning,
    nightly,
    orders,
    signals,
    streams,
    upkeep,
    weekly,
)
from buzztape.session import build_session
from buzztape.sources.schemas import SCHEMAS
from buzztape.sources.tables import TABLE_SETTING_PREFIX

Job = Callable[..., DataFrame]

AREAS = (
    files,
    comments,
    streams,
    hot_posts,
    orders,
    weekly,
    alerts,
    dashboard,
    upkeep,
    nightly,
    signals,
    graphs,
    learning,
    ad_hoc,
)

_READERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs(areas: Sequence[ModuleType] = AREAS) -> dict[str, Job]:
    """Return the public functions defined in the plan modules, keyed by job name."""
    return {
        name: function
        for module in areas
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(
    areas: Sequence[ModuleType] = AREAS, tables: Collection[str] = tuple(SCHEMAS)
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="buzztape", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(areas).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        _add_options(subparser, job)
        subparser.add_argument(
            "--table",
            type=partial(_moved_table, tables),
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="read one input table from another place",
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    areas: Sequence[ModuleType] = AREAS,
    tables: Collection[str] = tuple(SCHEMAS),
) -> None:
    """Run the selected job from `areas`. `tables` lists the valid input table names."""
    args = build_parser(areas, tables).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("buzztape").setLevel(logging.INFO)
    job = discover_jobs(areas)[args.job]
    spark = build_session(f"buzztape {args.job}", dict(args.table))
    result_df = job(spark, args.data_dir, **_values(job, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show)


def _moved_table(tables: Collection[str], option: str) -> tuple[str, str]:
    name, _, path = option.partition("=")
    if name not in tables or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH for one of {', '.join(tables)}"
        )
    return TABLE_SETTING_PREFIX + name, path


def _get_job_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir")
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_job_parameters(target):
        param_type = parameter.annotation
        flag = f"--{parameter.name.replace('_', '-')}"
        if dataclasses.is_dataclass(param_type):
            parser.epilog = inspect.getdoc(param_type)
            _add_options(parser, param_type)
            continue
        if isinstance(param_type, UnionType):
            (param_type,) = set(typing.get_args(param_type)) - {NoneType}
        kwargs = {
            "default": parameter.default,
            "required": parameter.default is parameter.empty,
        }
        if parameter.default not in (None, parameter.empty):
            kwargs["help"] = "default: %(default)s"
        if typing.get_origin(param_type) is Sequence:
            (param_type,) = typing.get_args(param_type)
            kwargs["nargs"] = "+"
        if param_type is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        else:
            parser.add_argument(
                flag, type=_READERS.get(param_type, param_type), **kwargs
            )


def _values(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for parameter in _get_job_parameters(target):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            kwargs[parameter.name] = param_type(**_values(param_type, args))
        else:
            kwargs[parameter.name] = getattr(args, parameter.name)
    return kwargs
