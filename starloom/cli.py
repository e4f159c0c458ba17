"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import inspect
import json
import logging
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

from starloom.catalog import JOBS
from starloom.sources.jdbc import Database, DatabaseTable
from starloom.sources.raw import FileSource, RenamedSource, Source, Sources, SourcesLike
from starloom.streaming.runner import FileStreamSource

_PREVIEW_ROWS = 10

# Applied unless set in the cluster config. Concurrent file writers let a task write a table's
# accepted and quarantined rows without sorting them first.
DEFAULT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write its result to ``--output`` or show its first rows."""
    arguments = vars(_parser().parse_args(argv))
    job_name = arguments.pop("job")
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"starloom {job_name}").getOrCreate()
    for setting, value in DEFAULT_SETTINGS.items():
        spark.conf.set(setting, spark.conf.get(setting, value))
    result = JOBS[job_name](spark, **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(_PREVIEW_ROWS, truncate=80)


def read_settings(path: str) -> dict[str, Any]:
    """Read a JSON config file, expanding ``${NAME}`` environment variables in string values."""

    def expand_env_vars(value: Any) -> Any:
        if not isinstance(value, str):
            return value
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)

    text = Path(path).read_text(encoding="utf-8")
    return json.loads(
        text, object_hook=lambda obj: {k: expand_env_vars(v) for k, v in obj.items()}
    )


def _sources(argument: str) -> Sources:
    if not argument.endswith(".json"):
        return Sources(argument)
    settings = read_settings(argument)
    tables = {
        name: _build_source(entry) for name, entry in settings.pop("tables", {}).items()
    }
    return Sources(tables=tables, **settings)


def _build_source(settings: dict[str, Any]) -> Source:
    names = settings.pop("names", None)
    source = (
        _build_database_table(settings)
        if "database" in settings
        else FileSource(**settings)
    )
    return RenamedSource(source, names) if names else source


def _build_database_table(settings: dict[str, Any]) -> DatabaseTable:
    return DatabaseTable(**settings | {"database": Database(**settings["database"])})


def _parse_inbox(argument: str) -> FileStreamSource:
    return (
        FileStreamSource(**read_settings(argument))
        if argument.endswith(".json")
        else FileStreamSource(argument)
    )


# Maps a job parameter's type annotation to its argparse converter and metavar.
_OPTION_TYPES: dict[Any, tuple[Callable[[str], Any], str]] = {
    int: (int, "N"),
    float: (float, "X"),
    str: (str, "FOLDER"),
    str | None: (str, "FOLDER"),
    SourcesLike: (_sources, "FOLDER|FILE.json"),
    FileStreamSource: (_parse_inbox, "FOLDER|FILE.json"),
    Database: (lambda path: Database(**read_settings(path)), "FILE.json"),
    DatabaseTable: (
        lambda path: _build_database_table(read_settings(path)),
        "FILE.json",
    ),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Run a warehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write the result here as Parquet"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a job parameter, skipping unsupported types like sessions and callbacks."""
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(annotation) is Literal:
        parser.add_argument(flag, choices=get_args(annotation), **kwargs)
    elif annotation in _OPTION_TYPES:
        converter, metavar = _OPTION_TYPES[annotation]
        parser.add_argument(
            flag, type=_with_argparse_errors(converter), metavar=metavar, **kwargs
        )


def _with_argparse_errors(converter: Callable[[str], Any]) -> Callable[[str], Any]:
    """Wrap a converter so argparse reports the underlying error instead of swallowing it."""

    def wrapper(argument: str) -> Any:
        try:
            return converter(argument)
        except (KeyError, OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(
                f"{type(error).__name__}: {error}"
            ) from error

    return wrapper
