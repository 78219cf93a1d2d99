"""Command-line interface to list, describe and run jobs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from noticemill.errors import JobError
from noticemill.registry import JOB_GROUPS, JOBS, Job, get_destination_setting
from noticemill.session import build_session
from noticemill.settings import Settings
from noticemill.sources.tables import CATALOG_PREFIX

BOOLEAN_VALUES = {"true": True, "false": False}

# Spark's default in-memory catalog does not persist table metadata after the process exits.
PERSISTENT_CATALOG_CONF = {"spark.sql.catalogImplementation": "hive"}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="noticemill", description="Spark jobs of a plan withdrawal mailing."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="say what a job does and which options it takes"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--source",
        required=True,
        help="folder of the source tables, or catalog:DATABASE",
    )
    run_parser.add_argument(
        "--config", metavar="FILE", help="TOML file with the campaign's settings"
    )
    run_parser.add_argument(
        "--output-dir",
        help="the campaign's shared output folder, unless the settings name it",
    )
    run_parser.add_argument(
        "--database",
        help="the catalog database to publish in, unless the settings name it",
    )
    run_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="yyyy-mm-dd; else the settings' date, else today",
    )
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of this job",
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="save the result as Parquet in this new folder"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    return parser


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters.items()
    return {
        name: parameter
        for name, parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _settings(job: Job, args: argparse.Namespace) -> Settings:
    today = date.today()
    settings = (
        Settings.from_toml(args.config, run_date=today)
        if args.config
        else Settings(run_date=today)
    )
    overrides = {
        name: getattr(args, name) for name in ("run_date", "output_dir", "database")
    }
    settings = replace(
        settings, **{name: value for name, value in overrides.items() if value}
    )
    # Require a destination: in a scratch directory, a daily run, for example, would find no ledger and resend letters.
    destination = get_destination_setting(job)
    if destination and not getattr(settings, destination):
        raise ValueError(
            f"{job.__name__} needs --{destination.replace('_', '-')}, or {destination} in the settings"
        )
    return settings


def _build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Build the job's kwargs: its options, cast to the types of their defaults, and settings if it accepts them."""
    options = _get_job_options(job)
    kwargs: dict[str, object] = {}
    for name, _, value in (option.partition("=") for option in args.option):
        if name not in options:
            raise ValueError(f"{job.__name__} has no option {name!r}")
        option_type = type(options[name].default)
        if option_type is bool and value not in BOOLEAN_VALUES:
            raise ValueError(f"{name} must be true or false")
        kwargs[name] = (
            BOOLEAN_VALUES[value]
            if option_type is bool
            else option_type(value) if option_type in (int, float) else value
        )
    for name, option in options.items():
        if option.default is option.empty and name not in kwargs:
            raise ValueError(f"{job.__name__} needs --option {name}=...")
    if "settings" in inspect.signature(job).parameters:
        kwargs["settings"] = _settings(job, args)
    return kwargs


def _list_jobs() -> None:
    lines = []
    for group, jobs in JOB_GROUPS.items():
        lines += [
            "",
            group,
            *(
                f"  {job.__name__:29} {inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    print("\n".join(lines[1:]))


def _describe_job(job: Job) -> None:
    print(inspect.getdoc(job))
    for name, option in _get_job_options(job).items():
        print(
            f"  --option {name}=...  "
            + ("required" if option.default is option.empty else f"[{option.default}]")
        )


def _run_job(job: Job, args: argparse.Namespace) -> None:
    job_kwargs = _build_job_kwargs(job, args)
    uses_catalog = get_destination_setting(job) == "database" or args.source.startswith(
        CATALOG_PREFIX
    )
    spark = SparkSession.getActiveSession() or build_session(
        PERSISTENT_CATALOG_CONF if uses_catalog else None
    )
    result = job(spark, args.source, **job_kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
        result = spark.read.schema(result.schema).parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"{job.__name__}: {result.count()} rows")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 1 if a job's validation failed, 2 for invalid arguments or settings."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("noticemill").setLevel(logging.INFO)
    try:
        if args.command == "list":
            _list_jobs()
        elif args.command == "describe":
            _describe_job(JOBS[args.job])
        else:
            _run_job(JOBS[args.job], args)
    except (JobError, ValueError, FileNotFoundError) as error:
        print(f"noticemill: {error}", file=sys.stderr)
        return 1 if isinstance(error, JobError) else 2
    return 0
