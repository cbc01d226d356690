"""Command-line interface for running warehouse jobs and exporting predefined query results."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from annals import queries
from annals.basketball import jobs
from annals.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("annals").setLevel(logging.INFO)
    report = options.pop("run")(get_session(), **options)
    if report is not None:
        print(json.dumps(asdict(report)))


def discover_queries() -> dict[str, Callable]:
    """Return all query functions in ``annals.queries``, keyed by name."""
    module_names = (
        module_info.name for module_info in pkgutil.iter_modules(queries.__path__)
    )
    query_module_names = (
        name for name in module_names if name != "inputs" and not name.endswith("_sql")
    )
    modules = (
        importlib.import_module(f"{queries.__name__}.{name}")
        for name in query_module_names
    )
    return {
        name: query
        for module in modules
        for name, query in _get_public_functions(module).items()
    }


def _write_query(
    spark: SparkSession, query: Callable, data: str, output: str, **chosen
) -> None:
    query(spark, data, **chosen).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="annals", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in _get_public_functions(jobs).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=_get_help_summary(job)
        )
        subparser.set_defaults(run=job)
        _add_options(subparser, job)
    query_parser = subparsers.add_parser(
        "query", help="Writes the result of a ready-made query."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in sorted(discover_queries().items()):
        subparser = query_subparsers.add_parser(name, help=_get_help_summary(query))
        subparser.set_defaults(run=_write_query, query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the Parquet result"
        )
        _add_options(subparser, query)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI option for each function parameter, required unless it has a default."""
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name in ("spark", "data_dir"):
            continue
        flag = f"--{name.replace('_', '-')}"
        hint = hints[name]
        if hint is bool:
            parser.add_argument(flag, action="store_true")
            continue
        parser.add_argument(
            flag,
            type=next(iter(get_args(hint)), hint),
            nargs="+" if get_origin(hint) is tuple else None,
            required=parameter.default is parameter.empty,
            default=parameter.default,
        )


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("%", "%%")


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
