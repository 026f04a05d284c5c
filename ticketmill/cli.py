"""CLI with one subcommand per job. Options are derived from the job's keyword-only parameters."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import SparkSession

from ticketmill.catalog import Job, all_jobs
from ticketmill.model.days import Day, TimestampLike, parse_day, parse_moment
from ticketmill.model.responses import PAGE_SIZE
from ticketmill.session import build_session
from ticketmill.sources.catalog_tables import Catalog
from ticketmill.sources.database import Database
from ticketmill.sources.endpoint import Endpoint
from ticketmill.sources.service import TicketService

# Secrets come from the environment, because command lines show up in process lists and logs.
TOKEN_ENV_VAR = "TICKETMILL_TOKEN"
DATABASE_ENV_VARS = {"user": "TICKETMILL_DB_USER", "password": "TICKETMILL_DB_PASSWORD"}

_REQUEST_OPTION_TYPES = {
    "max_attempts": int,
    "retry_seconds": float,
    "backoff": float,
    "timeout_seconds": float,
    "requests_per_minute": float,
    "burst": int,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    Day: {"type": parse_day, "metavar": "DAY"},
    Sequence[Day]: {"type": parse_day, "metavar": "DAY", "nargs": "+"},
    Sequence[TimestampLike]: {
        "type": parse_moment,
        "metavar": "TIME|now",
        "nargs": "+",
    },
    int: {"type": int},
    int
    | None: {
        "type": lambda text: None if text == "all" else int(text),
        "metavar": "N|all",
    },
    float: {"type": float},
    bool: {"action": "store_true"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketmill").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job with the parsed arguments, then save its result or show the first rows."""
    job_kwargs = {
        name: getattr(args, name, None) for name in _get_keyword_params(args.job)
    }
    if getattr(args, "service_url", None):
        job_kwargs["service"] = _build_service(args)
    if getattr(args, "jdbc_url", None):
        job_kwargs["database"] = _build_database(args)
    if getattr(args, "table_format", None):
        catalog = Catalog(args.table_format, args.buckets)
        job_kwargs["catalog" if "catalog" in job_kwargs else "database"] = catalog
    result_df = args.job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        "ticketmill", description="Help-desk ticket jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument("--master", help="a Spark master, such as local[*]")
        subparser.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
        for parameter in _get_keyword_params(job).values():
            _add_options(subparser, parameter)
        if "service" in _get_keyword_params(
            job
        ) and "page_size" not in _get_keyword_params(job):
            subparser.add_argument(
                "--page-size", type=int, default=PAGE_SIZE, metavar="N"
            )
    return parser


def _get_keyword_params(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {name: p for name, p in parameters.items() if p.kind is p.KEYWORD_ONLY}


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "service":
        parser.add_argument(
            "--service-url", help=f"the token is read from {TOKEN_ENV_VAR}"
        )
        parser.add_argument("--service-connections", type=int, default=8, metavar="N")
        parser.add_argument("--proxy", metavar="URL")
        for name, arg_type in _REQUEST_OPTION_TYPES.items():
            option = f"--{name.replace('_', '-')}"
            default = getattr(Endpoint, name)
            parser.add_argument(
                option, type=arg_type, default=default, help="default: %(default)s"
            )
    elif parameter.name == "output_dir":
        parser.add_argument(
            "--output-dir", required=True, help="for the tables and the progress"
        )
    elif parameter.name == "database":
        env_var_names = " and ".join(DATABASE_ENV_VARS.values())
        storage_group = parser.add_mutually_exclusive_group()
        storage_group.add_argument(
            "--jdbc-url", help=f"the login is read from {env_var_names}"
        )
        if Catalog in get_args(parameter.annotation):
            storage_group.add_argument(
                "--table-format", help="load a catalog table, such as parquet"
            )
            parser.add_argument("--buckets", type=int, metavar="N")
        parser.add_argument("--jdbc-connections", type=int, default=8, metavar="N")
    elif parameter.name == "catalog":
        parser.add_argument("--table-format", default=Catalog.table_format)
        parser.add_argument("--buckets", type=int, metavar="N")
    else:
        # A hard-coded date is never a safe default for a scheduled job.
        is_temporal = parameter.annotation in (
            Day,
            Sequence[Day],
            Sequence[TimestampLike],
        )
        required = is_temporal and parameter.default != "today"
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
            **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        )


def _build_service(args: argparse.Namespace) -> TicketService:
    if TOKEN_ENV_VAR not in os.environ:
        raise SystemExit(f"Set {TOKEN_ENV_VAR} to the service's access token.")
    request_options = {name: getattr(args, name) for name in _REQUEST_OPTION_TYPES}
    endpoint = Endpoint(
        args.service_url, os.environ[TOKEN_ENV_VAR], args.proxy, **request_options
    )
    return TicketService(endpoint, args.service_connections, page_size=args.page_size)


def _build_database(args: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[v] for key, v in DATABASE_ENV_VARS.items() if v in os.environ
    }
    return Database(args.jdbc_url, credentials, args.jdbc_connections)
