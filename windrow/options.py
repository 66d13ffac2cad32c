"""Parse job parameters from the command line or a settings file."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Iterator, Sequence
from types import UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from windrow import schemas
from windrow.functions.user_code import load_from_file
from windrow.jobs.trailing import Tags
from windrow.operators.sliding import SlidingWindows
from windrow.operators.user_functions import StateFunction, WindowFunction
from windrow.sources.addresses import open_sink, open_topic, read_dataset
from windrow.sources.catalog import NamedTable
from windrow.sources.topics import Sink, Source, Topic
from windrow.streaming.runner import StreamSettings


def _names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _tags(text: str) -> Tags:
    return dict(pair.split("=", 1) for pair in _names(text))


def _windows(text: str) -> SlidingWindows:
    size, slide = text.split("/")
    return SlidingWindows(int(size), int(slide))


def _parse_named_table(text: str) -> NamedTable:
    name, paths = text.split("=", 1)
    return NamedTable(name, *_names(paths))


def _load_user_code(text: str) -> Any:
    path, name = text.rsplit(":", 1)
    try:
        return load_from_file(path, name)
    except (OSError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot load {text}: {error}") from error


# Maps each parameter type to its argparse metavar and converter.
_ARGUMENT_TYPES = {
    str: ("TEXT", str),
    int: ("N", int),
    float: ("N", float),
    datetime.date: ("YYYY-MM-DD", datetime.date.fromisoformat),
    Sequence[str]: ("NAME,...", _names),
    Tags: ("NAME=VALUE,...", _tags),
    DataFrame: ("PATH", str),
    Source: ("TOPIC", open_topic),
    Topic: ("TOPIC", open_topic),
    Sink: ("TOPIC|console", open_sink),
    NamedTable: ("NAME=PATH[,FILE.sql]", _parse_named_table),
    SlidingWindows: ("SIZE/SLIDE", _windows),
    Callable: ("FILE.py:NAME", _load_user_code),
    StateFunction: ("FILE.py:NAME", _load_user_code),
    WindowFunction: ("FILE.py:NAME", _load_user_code),
}

# Input schema for each DataFrame parameter.
_SCHEMAS = {
    "messages": schemas.RAW_MESSAGES,
    "readings": schemas.TYPED_READINGS,
    "history": schemas.TYPED_READINGS,
    "frames": schemas.FRAMES,
    "rows": schemas.SQL_ROWS,
    "statics": schemas.PROJECT_STATICS,
}

_HELP = {
    "checkpoint": "shared folder for position and state; the job resumes from what is there",
    "follow": "keep running instead of ending when the source is drained",
    "interval_seconds": "time between batches when following",
    "retries": "how often a failed run is restarted",
    "retry_seconds": "pause before a restart",
    "partitions": "shuffle and state partitions",
    "source": "what the job reads",
    "sink": "where the results go",
    "quarantine": "where faulty records go",
    "table": "folder of the table that the job writes",
    "folder": "folder for the clean table and the quarantine",
    "messages": "stored raw messages",
    "readings": "stored typed readings",
    "history": "stored typed readings up to the handover",
    "frames": "stored binary messages",
    "rows": "stored rows of the SQL source table",
    "statics": "stored static data about projects",
    "function": "a Python file and the name that it gives the function",
    "function_file": "SQL statements that create the function",
    "code": "a folder with source.sql, sink.sql, insert.sql and features.py",
    "partition_count": "the number of partitions of the source topic",
    "snapshot": "folder of a table of the queues' members",
    "keys": "columns to group by; an empty text lets all readings share one group",
    "measures": "the measures that a reading must have",
    "seconds": "length of the trailing window",
    "windows": "size and slide in seconds",
    "digits": "decimal places of the published means",
}


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _iter_cli_parameters(job: Callable) -> Iterator[inspect.Parameter]:
    for parameter in _get_parameters(job):
        if parameter.annotation is StreamSettings:
            yield from _get_parameters(StreamSettings)
        elif parameter.annotation is not SparkSession:
            yield parameter


def add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a command-line option to ``parser`` for each configurable job parameter."""
    for parameter in _iter_cli_parameters(job):
        param_type = parameter.annotation
        required = parameter.default is parameter.empty
        if isinstance(param_type, UnionType):
            param_type = get_args(param_type)[0]
        help_suffix = (
            "" if required or parameter.default is None else " (default: %(default)s)"
        )
        flag = "--" + parameter.name.replace("_", "-")
        common_kwargs = {
            "required": required,
            "default": None if required else parameter.default,
            "help": _HELP.get(parameter.name, "") + help_suffix,
        }
        if param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        else:
            metavar, converter = _ARGUMENT_TYPES[param_type]
            parser.add_argument(flag, type=converter, metavar=metavar, **common_kwargs)


def build_job_arguments(
    job: Callable, options: argparse.Namespace, spark: SparkSession
) -> dict:
    """Build a job's keyword arguments from the parsed options."""
    option_values = vars(options)

    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is SparkSession:
            return spark
        if parameter.annotation is StreamSettings:
            return StreamSettings(
                *(
                    option_values[field.name]
                    for field in _get_parameters(StreamSettings)
                )
            )
        if (
            parameter.annotation in (DataFrame, DataFrame | None)
            and option_values[parameter.name]
        ):
            return read_dataset(
                spark, option_values[parameter.name], _SCHEMAS[parameter.name]
            )
        return option_values[parameter.name]

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_parameters(job)
    }
