"""Command-line interface: ``python -m recadero JOB SOURCE [TARGET] [options]``.

Each job is a subcommand. Its positional parameters become arguments and its keyword-only
parameters become options. A settings dataclass parameter expands to one option per field.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from recadero.domain import Calendar
from recadero.jobs import JOBS, TOPICS, Job
from recadero.plans.reporting import RefusedStatementError
from recadero.session import build_session
from recadero.sources.database import Database
from recadero.sources.operational import DatabaseSources
from recadero.sources.schemas import SourceError
from recadero.sources.store import MissingTableError
from recadero.streaming.feed import Feed
from recadero.warehouse.model import LoadSettings, RefusedLoadError, TimeMatch

# Settings dataclasses, mapped to the prefix of their option names.
_SETTINGS_PREFIXES = {LoadSettings: "", Feed: "", Calendar: "calendar_"}

_ARGUMENT_HELP = {
    "source": "a folder of tables, or a .json file with a database's connection settings",
    "target": "the folder in which the job keeps its tables",
    "warehouse": "the folder of a published warehouse",
    "old": "the folder of the earlier warehouse",
    "new": "the folder of the later warehouse",
    "statement": "a SQL query",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job, show or save its result, and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recadero").setLevel(logging.INFO)
    spark = spark or build_session(args["master"])
    if args.get("source", "").endswith(".json"):
        args["source"] = _database_sources(spark, args["source"])

    job = JOBS[args["job"]]
    try:
        result = job(spark, **_extract_kwargs(job, args))
    except (
        SourceError,
        MissingTableError,
        RefusedLoadError,
        RefusedStatementError,
    ) as error:
        print(f"{args['job']}: {error}", file=sys.stderr)
        return 1
    if args["save"]:
        result.write.format(args["format"]).option("header", True).save(args["save"])
    else:
        result.show(args["show"], truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="recadero",
        description="A dimensional warehouse and process analytics for courier businesses.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="see below"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job).replace("``", ""),
            argument_default=argparse.SUPPRESS,
            conflict_handler="resolve",
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--master", default=None, help="Spark master, if not set elsewhere"
        )
        subparser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", default=None, metavar="PATH", help="write the result there"
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json")
        )
    return parser


def _format_job_list() -> str:
    lines = []
    for topic, jobs in TOPICS.items():
        lines.append(f"\n{topic}:")
        lines += [
            f"  {job.__name__:29}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines).replace("``", "")


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, name, type_hints[name], parameter.default)
        else:
            nargs = None if parameter.default is parameter.empty else "?"
            parser.add_argument(name, nargs=nargs, help=_ARGUMENT_HELP[name])


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    if (settings_cls := _unwrap_type(type_hint)) in _SETTINGS_PREFIXES:
        for field, field_type in get_type_hints(settings_cls).items():
            _add_option(
                parser,
                _SETTINGS_PREFIXES[settings_cls] + field,
                field_type,
                getattr(default, field, None),
            )
        return
    required = default is inspect.Parameter.empty
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=_reader(_unwrap_type(type_hint)),
        nargs="+" if get_origin(type_hint) is Sequence else None,
        required=required,
        help=None if required or default is None else f"default: {_as_text(default)}",
    )


def _extract_kwargs(
    func: Callable, args: dict[str, Any], prefix: str = ""
) -> dict[str, Any]:
    """Extract the keyword arguments for a job or settings dataclass from the parsed arguments."""
    kwargs = {}
    for name, type_hint in get_type_hints(func).items():
        if (settings_cls := _unwrap_type(type_hint)) in _SETTINGS_PREFIXES:
            if overrides := _extract_kwargs(
                settings_cls, args, _SETTINGS_PREFIXES[settings_cls]
            ):
                default = inspect.signature(func).parameters[name].default
                kwargs[name] = dataclasses.replace(
                    default or settings_cls(), **overrides
                )
        elif prefix + name in args:
            kwargs[name] = args[prefix + name]
    return kwargs


def _unwrap_type(type_hint: Any) -> type:
    """Return the inner type of a sequence or optional type hint, otherwise the type itself."""
    return (get_args(type_hint) or [type_hint])[0]


def _reader(arg_type: type) -> Callable[[str], Any]:
    converters = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        bool: lambda text: bool(("false", "true").index(text.lower())),
        Database: _database,
    }
    return converters.get(arg_type, arg_type)


def _as_text(value: Any) -> str:
    if isinstance(value, tuple):
        return " ".join(map(_as_text, value))
    if isinstance(value, date):
        return value.isoformat()
    return value.value if isinstance(value, TimeMatch) else str(value)


def _read_connection_file(path: str) -> dict[str, Any]:
    """Read connection settings from a file, since command lines are visible to other users."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _database(path: str) -> Database:
    settings = _read_connection_file(path)
    field_names = (field.name for field in dataclasses.fields(Database))
    return Database(
        **{name: settings[name] for name in field_names if name in settings}
    )


def _database_sources(spark: SparkSession, path: str) -> DatabaseSources:
    db_config = _database(path)
    settings = _read_connection_file(path)
    return DatabaseSources(
        spark, db_config, settings.get("relations"), settings.get("code_lists")
    )
