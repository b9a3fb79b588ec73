"""Command-line interface: one subcommand per job, plus ``sql`` to query inputs and outputs."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidetable.plans.catalog import JOBS
from tidetable.session import build_session
from tidetable.sinks.batch_tables import read_output
from tidetable.sinks.exports import publish_result
from tidetable.sources.database import Database
from tidetable.sources.readers import register_all
from tidetable.sources.tables import TABLES, Source, find_table_address
from tidetable.streaming.options import StreamOptions, StopCondition

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and show the first result rows if no output path is given."""
    try:
        arguments = build_parser().parse_args(argv)
        result_df = arguments.run(
            build_session(f"tidetable {arguments.command}"), arguments
        )
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"tidetable: {error}") from error
    if not arguments.output:
        result_df.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, exposing each job's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tidetable", description="Run a job or an SQL query."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    sql_parser = subparsers.add_parser(
        "sql", help="Query input tables and job outputs with Spark SQL."
    )
    sql_parser.add_argument("statement")
    _add_location_options(sql_parser)
    _add_key_value_option(
        sql_parser, "--view", "NAME=FOLDER", "make a job's output table queryable"
    )
    sql_parser.set_defaults(run=_run_sql)

    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.set_defaults(run=partial(_run_job, job), output=None)
        if "database" in parameters:
            _add_connection_options(job_parser)
        else:
            _add_location_options(job_parser)
        if "options" in parameters:
            _add_stream_options(job_parser)
        for parameter in _get_keyword_only_parameters(job):
            _add_parameter(job_parser, parameter)
    return parser


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    register_all(spark, _source(spark, arguments))
    for name, folder in arguments.view:
        read_output(spark, folder).createOrReplaceTempView(name)
    return publish_result(spark.sql(arguments.statement), arguments.output)


def _run_job(job: Job, spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    arg_values = vars(arguments)
    parameters = inspect.signature(job).parameters
    kwargs = {
        parameter.name: arg_values[parameter.name]
        for parameter in _get_keyword_only_parameters(job)
    }
    if "database" in parameters:
        database = Database(
            arguments.url, arguments.properties or {}, arguments.connections
        )
        return job(spark, database, **kwargs)
    if "options" in parameters:
        kwargs["options"] = StreamOptions(
            *(arg_values[field.name] for field in fields(StreamOptions))
        )
    if "output" in parameters:
        return job(spark, _source(spark, arguments), arguments.output, **kwargs)
    return publish_result(
        job(spark, _source(spark, arguments), **kwargs), arguments.output
    )


def _source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    table_paths = {}
    if arguments.input:
        table_paths = {
            table.name: find_table_address(spark, arguments.input, table)
            for table in TABLES
        }
    return {name: path for name, path in table_paths.items() if path} | dict(
        arguments.table
    )


def _get_keyword_only_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    add_argument = partial(
        parser.add_argument, flag, default=default, help="default: %(default)s"
    )
    if isinstance(default, bool):
        add_argument(action=argparse.BooleanOptionalAction)
    elif isinstance(default, dt.date):
        add_argument(type=dt.date.fromisoformat, metavar="YYYY-MM-DD")
    elif isinstance(default, Mapping):
        add_argument(type=json.loads, metavar="JSON")
    elif isinstance(default, tuple):
        add_argument(type=type(default[0]), nargs="+")
    else:
        add_argument(type=type(default))


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _add_location_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", help="the folder that holds the input tables by name"
    )
    _add_key_value_option(
        parser, "--table", "NAME=ADDRESS", "a table's file, folder or kafka:// topic"
    )
    parser.add_argument("--output", help="the folder for the outputs")


def _add_connection_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="the database's JDBC address")
    parser.add_argument(
        "--properties", type=_read_json_file, help="a JSON file with user and password"
    )
    parser.add_argument("--connections", type=int, default=Database.connections)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    add_argument = parser.add_argument_group("stream options").add_argument
    stop_conditions = "|".join(condition.value for condition in StopCondition)
    add_argument(
        "--until",
        type=StopCondition,
        metavar=stop_conditions,
        help="only end-of-input closes the last windows",
    )
    add_argument("--poll-interval-ms", type=int, help="how often to look for new input")
    add_argument(
        "--batch-limit", type=int, help="the most files or messages in one micro-batch"
    )
    add_argument(
        "--from-latest",
        action="store_true",
        help="skip what a topic holds at the first start",
    )
    add_argument(
        "--wall-clock",
        action="store_true",
        help="take the time of processing as arrival time",
    )
    add_argument(
        "--clock-tolerance-ms", type=int, help="how far arrival times may run backwards"
    )
    add_argument("--topic", help="the kafka:// address or folder to publish to")
    add_argument(
        "--batch-bytes", type=int, help="about the most input in one micro-batch"
    )
    add_argument(
        "--state-partitions",
        type=int,
        help="into how many parts state is split, for good",
    )
    add_argument(
        "--client-properties",
        type=_read_json_file,
        help="a JSON file with Kafka client properties",
    )
    parser.set_defaults(**vars(StreamOptions()))


def _read_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())
