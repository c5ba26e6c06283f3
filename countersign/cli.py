"""Check that replicated tables hold as many rows as their sources.

The exit status is 0 on success, 1 if the job crashed, 2 if the arguments or settings were refused,
and 3 if a project's run finished but a table did not pass.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from countersign.errors import SetupError
from countersign.jobs import JOBS
from countersign.plans.history.database import import_history, report_projects
from countersign.plans.runs.project import (
    USAGE,
    ProjectArguments,
    diagnose_project,
    diff_project,
    reconcile_project,
)
from countersign.plans.runs.summary import summarise
from countersign.plans.setup.lookups import import_lookups
from countersign.session import build_session
from countersign.sources.audit_database import AuditDatabase
from countersign.sources.project_folder import ProjectFolder
from countersign.stores.state import DatabaseStateStore, FileStateStore
from countersign.stores.versioned import publish

REFUSED, NOT_PASSED = 2, 3

_SHARED_OPTIONS = {
    "project": {},
    "data_dir": {"help": "the estate's folder"},
    "--home": {"required": True, "help": "folder with one subfolder per project"},
    "--hive": {"action": "store_true", "help": "find lake tables in a Hive metastore"},
    "--state": {"required": True, "help": "folder for what the runs store"},
    "--audit-database": {"help": "file that describes an audit database"},
    "--estate": {"required": True, "help": "the estate's folder"},
    "--out": {"help": "store the result here instead of showing its first rows"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = build_parser()
    options, extra_args = parser.parse_known_args(argv)
    if extra_args and options.command != "project":
        parser.error(f"unrecognized arguments: {' '.join(extra_args)}")
    try:
        if options.command == "project":
            return _run_project(options, extra_args)
        result = options.run(_create_session(options.command, options), options)
        if result is not None and options.out:
            publish(result, options.out)
        elif result is not None:
            result.show(truncate=40)
    except SetupError as error:
        print(f"countersign: {error}", file=sys.stderr)
        return REFUSED
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with subcommands for projects, audit databases and each estate job."""
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    parser = argparse.ArgumentParser(prog="countersign", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, run: Callable | None, *shared: str, **kwargs: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, **kwargs)
        command.set_defaults(run=run)
        for option in shared:
            command.add_argument(option, **_SHARED_OPTIONS[option])
        return command

    table_opts = ("--home", "--hive")
    state_opts = ("--state", "--audit-database")
    usage = f"%(prog)s ({USAGE}) --home DIR --state DIR [options]"
    project = add_command(
        "project",
        "Reconcile one project from its text files.",
        None,
        *table_opts,
        *state_opts,
        usage=usage,
    )
    project.add_argument(
        "--advance",
        action="store_true",
        help="move the checkpoint after a window run too",
    )
    project.add_argument(
        "--run-time", type=_parse_timestamp, default=now, help="default: now, in UTC"
    )

    enrol = add_command(
        "enrol",
        "Give a project its first checkpoint.",
        _enroll_project,
        "project",
        *state_opts,
    )
    enrol.add_argument("checkpoint", type=_parse_timestamp)

    summary = "Show in which checkpoint steps a project's replicas differ."
    diagnose = add_command(
        "diagnose", summary, _diagnose, "project", *table_opts, *state_opts, "--out"
    )
    diagnose.add_argument(
        "-f", dest="step_mins", type=int, metavar="MINUTES", help="the length of a step"
    )

    diff = add_command(
        "diff",
        "Compare a project's tables with their replicas by key.",
        _diff,
        "project",
        *table_opts,
        "--out",
    )
    diff.add_argument(
        "keys", nargs="+", type=_parse_table_key, metavar="TABLE:KEY[,KEY...]"
    )

    report = add_command(
        "report",
        "Report each project's record from an audit database.",
        _report,
        "--out",
    )
    history = add_command(
        "import_history",
        "Copy an audit database into an estate.",
        _import_history,
        "--estate",
    )
    for command in (report, history):
        command.add_argument("audit_database", **_SHARED_OPTIONS["--audit-database"])
    summary = "Read the lookup files of all projects into an estate."
    add_command(
        "import_lookups", summary, _import_lookups, "--home", "--estate", "--out"
    )

    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        command = add_command(
            name, doc.split("\n")[0], _run_job, "data_dir", "--out", description=doc
        )
        for parameter in _get_job_parameters(job):
            _add_option(
                command,
                parameter,
                now if parameter.name == "run_time" else parameter.default,
            )
    return parser


def _create_session(name: str, options: argparse.Namespace) -> SparkSession:
    catalog_conf = (
        {"spark.sql.catalogImplementation": "hive"}
        if getattr(options, "hive", False)
        else {}
    )
    return build_session(f"countersign {name}", catalog_conf)


def _run_project(options: argparse.Namespace, arguments: list[str]) -> int:
    spark = _create_session(ProjectArguments.parse(arguments).project, options)
    state = _get_project_state(spark, options)
    results_df = reconcile_project(
        spark, arguments, options.home, state, options.run_time, options.advance
    )
    summarise(results_df).filter("level = 'PROJECT_ROUTE'").drop("level").show(
        truncate=False
    )
    return 0 if results_df.filter("recon_status <> 'PASSED'").isEmpty() else NOT_PASSED


def _get_project_state(
    spark: SparkSession, options: argparse.Namespace
) -> FileStateStore | DatabaseStateStore:
    if options.audit_database is None:
        return FileStateStore(spark, options.state)
    audit_db = AuditDatabase.from_file(spark, options.audit_database)
    return DatabaseStateStore(
        audit_db.database, audit_db.audit_table, audit_db.control_table, options.state
    )


def _enroll_project(spark: SparkSession, options: argparse.Namespace) -> None:
    _get_project_state(spark, options).control.enrol(
        options.project, options.checkpoint
    )


def _diagnose(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    control_df = _get_project_state(spark, options).control.read()
    return diagnose_project(
        ProjectFolder(spark, options.home, options.project),
        control_df,
        options.step_mins,
    )


def _diff(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return diff_project(
        ProjectFolder(spark, options.home, options.project), dict(options.keys)
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return report_projects(AuditDatabase.from_file(spark, options.audit_database))


def _import_history(spark: SparkSession, options: argparse.Namespace) -> None:
    import_history(
        AuditDatabase.from_file(spark, options.audit_database), options.estate
    )


def _import_lookups(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return import_lookups(spark, options.home, options.estate)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.command]
    return job(
        spark,
        options.data_dir,
        **{p.name: getattr(options, p.name) for p in _get_job_parameters(job)},
    )


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    command: argparse.ArgumentParser, parameter: inspect.Parameter, default: object
) -> None:
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_parse_timestamp if arg_type is datetime else arg_type,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        default=default,
        help="default: %(default)s",
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise argparse.ArgumentTypeError("give a wall-clock time without a zone")
    return timestamp


def _parse_table_key(text: str) -> tuple[str, list[str]]:
    table, _, key = text.rpartition(":")
    if not table or not key:
        raise argparse.ArgumentTypeError(
            "give a table and its key columns as TABLE:KEY[,KEY...]"
        )
    return table, key.split(",")
