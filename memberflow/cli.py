"""Command-line interface: `python -m memberflow <job> --data <folder> [options]`.

Every job in the catalog is a subcommand, with its keyword arguments exposed as options. `live` runs
the four core jobs from Kafka into a database.
"""

import argparse
import inspect
import os
import time
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from memberflow.catalog import all_jobs
from memberflow.functions.time import DEFAULT_ZONE, SLOT_SECONDS
from memberflow.session import build_session
from memberflow.sinks.files import write_table
from memberflow.sinks.jdbc_store import JdbcConfig, JdbcStore
from memberflow.sources.ledger import DEFAULT_TOPICS, JOB_CONSUMERS
from memberflow.sources.streams import DEFAULT_LAG_SECONDS, KafkaLog
from memberflow.streaming.control import STOP_FILE, stop_requests
from memberflow.streaming.live import Deployment
from memberflow.streaming.replay import Run

# Read secrets from environment variables to keep them out of process listings and shell history.
DATABASE_SECRET_ENV_VARS = {
    "user": "MEMBERFLOW_DB_USER",
    "password": "MEMBERFLOW_DB_PASSWORD",
}
KAFKA_SECRET_ENV_VARS = {"kafka.sasl.jaas.config": "MEMBERFLOW_KAFKA_JAAS"}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.command(
        build_session(f"memberflow {options.job}", dict(options.conf)), options
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="memberflow", description="Run a behaviour-log job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        _add_key_value_option(subparser, "--conf", "a Spark setting")
        subparser.set_defaults(command=handler)
        return subparser

    _add_live_options(add_command("live", inspect.getdoc(_run_live), _run_live))
    for name, job in all_jobs().items():
        _add_job_options(
            add_command(name, inspect.getdoc(job), partial(_run_job, job)), job
        )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print (default: 20)"
    )
    for parameter in _job_parameters(job):
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        default_kwargs = {"default": default, "help": "default: %(default)s"}
        if parameter.name == "run":
            _add_run_options(parser)
        elif parameter.name == "jdbc_options":
            _add_key_value_option(
                parser, "--jdbc-option", "an option of Spark's JDBC source"
            )
        elif parameter.name == "output":
            parser.add_argument(
                flag, required=True, help="the folder that the job writes to"
            )
        elif get_origin(parameter.annotation) is Literal:
            parser.add_argument(
                flag, choices=get_args(parameter.annotation), **default_kwargs
            )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(flag, nargs="+", **default_kwargs)
        elif isinstance(default, date):
            parser.add_argument(flag, type=date.fromisoformat, **default_kwargs)
        else:
            parser.add_argument(
                flag, type=str if default is None else type(default), **default_kwargs
            )


def _add_state_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--state", required=True, help="the folder for saved state; reuse it to resume"
    )
    parser.epilog = f"To stop gracefully, send SIGTERM to this process or create the file <state>/{STOP_FILE}."


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    _add_state_options(parser)
    parser.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    parser.add_argument(
        "--every-seconds", type=int, help="keep running on this trigger until stopped"
    )
    parser.add_argument(
        "--files-per-trigger", type=int, help="log files per micro-batch"
    )
    parser.add_argument(
        "--files-in-order", action="store_true", help="later files hold later arrivals"
    )
    parser.add_argument(
        "--final",
        action="store_true",
        help="no more input will come: close the last windows",
    )
    parser.add_argument(
        "--wall-clock",
        dest="clock",
        action="store_const",
        const=time.time,
        help="close windows when no message comes",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a rejected message"
    )


def _add_live_options(parser: argparse.ArgumentParser) -> None:
    _add_state_options(parser)
    parser.add_argument("--brokers", required=True, help="Kafka bootstrap servers")
    parser.add_argument("--jdbc-url", required=True)
    parser.add_argument(
        "--jobs", nargs="+", choices=JOB_CONSUMERS, default=JOB_CONSUMERS
    )
    parser.add_argument(
        "--member-table", default="vip_users", help="a table with a uid column"
    )
    parser.add_argument(
        "--topics", default=DEFAULT_TOPICS, help="read by jobs without stored offsets"
    )
    parser.add_argument("--zone", default=DEFAULT_ZONE)
    parser.add_argument("--every-seconds", type=int, default=SLOT_SECONDS)
    parser.add_argument(
        "--lag-seconds",
        type=int,
        default=DEFAULT_LAG_SECONDS,
        help="wait before closing windows",
    )
    parser.add_argument("--messages-per-trigger", type=int)
    parser.add_argument(
        "--stale-offsets",
        choices=["fail", "skip"],
        default="fail",
        help="if outside the retained log",
    )
    parser.add_argument(
        "--retired-topics",
        nargs="+",
        default=(),
        help="ignore the stored offsets of these topics",
    )
    parser.add_argument(
        "--take-over",
        nargs=3,
        metavar=("TOTALS", "ALERTS", "LEDGER"),
        help="on the first start, carry on from these tables of an earlier service",
    )
    _add_key_value_option(parser, "--kafka-option", "an option of Spark's Kafka source")
    _add_key_value_option(parser, "--jdbc-option", "an option of Spark's JDBC source")


def _run_job(job: Callable, spark: SparkSession, options: argparse.Namespace) -> None:
    param_names = [parameter.name for parameter in _job_parameters(job)]
    job_kwargs = {
        name: getattr(options, name)
        for name in param_names
        if name not in ("run", "jdbc_options")
    }
    if "jdbc_options" in param_names:
        job_kwargs["jdbc_options"] = _jdbc_options(options)
    if "run" in param_names:
        run_kwargs = {
            name: getattr(options, name)
            for name in inspect.signature(Run).parameters
            if name != "stop"
        }
        with stop_requests(spark, options.state) as stop:
            result = job(
                spark, options.data, Run(**run_kwargs, stop=stop), **job_kwargs
            )
    else:
        result = job(spark, options.data, **job_kwargs)
    if options.save:
        result = write_table(result, options.save)
    if options.show:
        result.show(options.show, truncate=40)


def _read_env_secrets(env_vars: dict[str, str]) -> dict[str, str]:
    return {
        option: os.environ[env_var]
        for option, env_var in env_vars.items()
        if env_var in os.environ
    }


def _database(options: argparse.Namespace) -> JdbcConfig:
    return JdbcConfig(options.jdbc_url, _jdbc_options(options))


def _jdbc_options(options: argparse.Namespace) -> dict[str, str]:
    return {**dict(options.jdbc_option), **_read_env_secrets(DATABASE_SECRET_ENV_VARS)}


def build_live_deployment(
    spark: SparkSession, options: argparse.Namespace
) -> Deployment:
    database = _database(options)
    kafka_options = {
        **dict(options.kafka_option),
        **_read_env_secrets(KAFKA_SECRET_ENV_VARS),
    }
    return Deployment(
        spark,
        options.data,
        source=KafkaLog(
            options.brokers,
            options.messages_per_trigger,
            options.lag_seconds,
            kafka_options,
            options.stale_offsets,
            options.retired_topics,
        ),
        open_store=partial(JdbcStore, spark, database),
        members=partial(database.read, spark, options.member_table),
        state_dir=options.state,
        topics=options.topics,
        zone=options.zone,
        every_seconds=options.every_seconds,
        jobs=options.jobs,
    )


def _run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the order, new-member, activity and alert jobs from Kafka into a database until stopped.

    Credentials are read from MEMBERFLOW_DB_USER, MEMBERFLOW_DB_PASSWORD and MEMBERFLOW_KAFKA_JAAS.
    """
    deployment = build_live_deployment(spark, options)
    if options.take_over:
        stale = deployment.take_over(
            *(_database(options).read(spark, table) for table in options.take_over)
        )
        stale.show(truncate=False)
    with stop_requests(spark, options.state) as stop:
        deployment.run(stop)
