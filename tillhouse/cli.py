"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from importlib import import_module
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from tillhouse.functions.dates import aware
from tillhouse.session import build_session

_PACKAGES = (
    "sources",
    "models",
    "plans",
    "quality",
    "reports",
    "streaming",
    "learning",
)


def discover_jobs(
    packages: Sequence[str] = _PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = (import_module(f"tillhouse.{package}.jobs") for package in packages)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(packages: Sequence[str] = _PACKAGES) -> argparse.ArgumentParser:
    """Build the argument parser. Unlike in the library API, ``as_of`` and ``run_ts`` default to now (UTC)."""
    now = datetime.now(timezone.utc).replace(microsecond=0)
    time_defaults = {"as_of": now.date(), "run_ts": now}
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail data warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            convert = _get_converter(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=convert)
            else:
                default = time_defaults.get(parameter.name, parameter.default)
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option, type=convert, default=default, help="default: %(default)s"
                )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _PACKAGES
) -> None:
    """Parse the arguments and run the selected job from ``packages``."""
    arguments = vars(build_parser(packages).parse_args(argv))
    job = discover_jobs(packages)[arguments.pop("job")]
    output = arguments.pop("output")
    result_df = job(build_session(), **arguments)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _get_converter(kind: object) -> Callable[[str], object]:
    """Return the argument converter for a type. Lists use ``a,b``; settings dataclasses use ``name=a,other=b``."""
    if isinstance(kind, UnionType):
        (kind,) = set(typing.get_args(kind)) - {NoneType}
    if typing.get_origin(kind) is Sequence:
        convert = _get_converter(*typing.get_args(kind))
        return lambda text: [convert(item) for item in text.split(",") if item]
    if dataclasses.is_dataclass(kind):
        return partial(_settings, kind)
    return {date: date.fromisoformat, datetime: _instant, bool: _flag}.get(kind, kind)


def _settings(kind: type, text: str) -> object:
    field_types = typing.get_type_hints(kind)
    raw_values = dict(item.split("=") for item in text.split(","))
    if unknown_fields := raw_values.keys() - field_types.keys():
        raise argparse.ArgumentTypeError(
            f"unknown {sorted(unknown_fields)}; choose from {list(field_types)}"
        )
    return kind(
        **{
            name: _get_converter(field_types[name])(value)
            for name, value in raw_values.items()
        }
    )


def _instant(text: str) -> datetime:
    return aware(datetime.fromisoformat(text))


def _flag(text: str) -> bool:
    if text not in ("true", "false"):
        raise argparse.ArgumentTypeError("expected true or false")
    return text == "true"
