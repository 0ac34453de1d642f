"""CLI that exposes each job, report and preview as a subcommand, with its parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import plans, streaming
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.files import SharedPath
from tallyhouse.streaming.feeds import Feed


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A job prints its summary as JSON; a report is shown or saved."""
    args = vars(build_parser().parse_args(argv))
    command = discover_commands()[args.pop("command")]
    output_path = args.pop("save_to", None)
    num_rows = args.pop("show", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session()
    if "database" in args:
        args["database"] = _load_database(spark, args["database"])
    result = command(spark, **args)

    if not isinstance(result, DataFrame):
        print(json.dumps(result, default=_summary, indent=2))
        if getattr(result, "failed", None):
            raise SystemExit(1)
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def discover_commands() -> dict[str, Callable]:
    """Map command names to the public functions in job modules that take a ``spark`` session."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("spark") is SparkSession
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), function
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function)
    _, *parameters = signature.parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        kwargs = {"help": None if required else "default: %(default)s"}
        kwargs |= _argparse_kwargs(parameter.annotation)
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, required=required, default=parameter.default, **kwargs
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to", help="write all rows as Parquet to this new folder"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )


def _argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` kwargs for parsing a value of the annotated type."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {NoneType}
    kwargs_by_type = {
        bool: {"action": "store_true"},
        datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
        Sequence: {"nargs": "*"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
        Feed: {
            "type": lambda text: Feed(**json.loads(text)),
            "help": "JSON with path and progress_dir, and optionally file_format, files_per_batch,"
            " poll_seconds and max_file_age",
        },
        Database: {
            "metavar": "FILE",
            "help": "a JSON file with url and optionally properties",
        },
    }
    return kwargs_by_type.get(
        typing.get_origin(annotation) or annotation, {"type": annotation}
    )


def _load_database(spark: SparkSession, settings_path: str) -> Database:
    """Load connection settings from a file to keep passwords out of process listings."""
    return Database(spark, **json.loads(SharedPath(spark, settings_path).read_text()))


def _summary(result: object) -> dict:
    if not is_dataclass(result):
        raise TypeError(f"Cannot print {type(result).__name__}")
    values = {field.name: getattr(result, field.name) for field in fields(result)}
    return {
        name: value
        for name, value in values.items()
        if not isinstance(value, DataFrame)
    }
