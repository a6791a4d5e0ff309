"""Command-line interface with one subcommand per service operation and named job.

Options are generated from each function's signature, with settings dataclasses expanded into one
option per field, so `python -m hoptime <command> --help` is always up to date.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date, datetime, timezone
from itertools import starmap
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from hoptime import service
from hoptime.plans import (
    cleaning,
    collecting,
    coverage,
    health,
    learning,
    prediction,
    statistics,
    tracking,
    validation,
)
from hoptime.session import build_session
from hoptime.sources.folders import scratch_scope

_JOB_MODULES = (
    collecting,
    tracking,
    cleaning,
    statistics,
    coverage,
    health,
    prediction,
    validation,
    learning,
)


def named_jobs(
    modules: Iterable[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    arg_type = next(iter(get_args(hint)), hint)
    converter = {datetime: _instant, date: date.fromisoformat}.get(arg_type, arg_type)
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _get_parameter_defaults(command: Callable) -> dict[str, object]:
    """Map each parameter name to its default value, skipping the leading Spark session."""
    _, *parameters = inspect.signature(command).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _get_settings_options(command: Callable, parameter: str) -> dict[str, str]:
    """Map settings fields to option names, prefixed if the command has several settings objects."""
    defaults = _get_parameter_defaults(command)
    prefix = f"{parameter}_" if sum(map(is_dataclass, defaults.values())) > 1 else ""
    return {field: prefix + field for field in asdict(defaults[parameter])}


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, default in _get_parameter_defaults(command).items():
        if is_dataclass(default):
            hints = get_type_hints(type(default))
            for field, option in _get_settings_options(command, name).items():
                _add_option(parser, option, hints[field], getattr(default, field))
        else:
            _add_option(parser, name, get_type_hints(command)[name], default)
    parser.add_argument(
        "--save", help="write the result to this new folder, as Parquet"
    )
    parser.set_defaults(command=command)


def build_parser(offered: Iterable[Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser for the `offered` functions (default: service commands and named jobs)."""
    parser = argparse.ArgumentParser(prog="hoptime", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    service_commands = (
        service.collect,
        service.clean,
        service.answer,
        service.superseded,
    )
    for command in offered or (*service_commands, *named_jobs().values()):
        name = command.__name__
        description = inspect.getdoc(command)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), command
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command, then write its result to `--save` if set, or show the first rows."""
    command, values = options.command, vars(options)

    def resolve_argument(name: str, default: object) -> object:
        if not is_dataclass(default):
            return values[name]
        overrides = {
            field: values[option]
            for field, option in _get_settings_options(command, name).items()
        }
        return replace(default, **overrides)

    result = command(
        spark, *starmap(resolve_argument, _get_parameter_defaults(command).items())
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def main(
    argv: Sequence[str] | None = None, offered: Iterable[Callable] | None = None
) -> None:
    """Parse the command line and run the command in its own Spark session."""
    options = build_parser(offered).parse_args(argv)
    logging.basicConfig()
    logging.getLogger("hoptime").setLevel(logging.INFO)
    with build_session(f"hoptime {options.command.__name__}") as spark, scratch_scope():
        run(spark, options)
