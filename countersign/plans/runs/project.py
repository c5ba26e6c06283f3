"""Reconciliation and diagnostics for one project, using its config folder and separately stored tables."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.errors import SetupError
from countersign.functions.expressions import is_in
from countersign.functions.scopes import DateWindow
from countersign.functions.verdicts import RESULT_COLUMNS
from countersign.operators.checkpoints import HAS_CHECKPOINT, with_checkpoints
from countersign.operators.manifest import TABLE_KEY, Manifest
from countersign.operators.resolve import normalize_project_settings, resolve_tables
from countersign.operators.separate import END_OF_TIME, SeparateCounter
from countersign.plans.runs.run import Run, reconcile_to_checkpoint, reconcile_window
from countersign.plans.separate.keys import KeyedTablePair, diff_tables
from countersign.plans.separate.steps import diagnose_steps
from countersign.sources.project_folder import ProjectFolder
from countersign.stores.state import StateStore

USAGE = "PROJECT | PROJECT -f MINUTES | PROJECT INC LOWER UPPER"
MAX_STEP_MINS = 2**31 - 1


@dataclass(frozen=True)
class ProjectArguments:
    """Parsed run arguments: the project name and an optional checkpoint step or date window."""

    project: str
    step_mins: int | None = None
    window: DateWindow | None = None

    @classmethod
    def parse(cls, arguments: Sequence[str]) -> Self:
        """Parse arguments in one of the forms listed in ``USAGE``."""
        match arguments:
            case [project]:
                return cls(project)
            case [project, "-f", minutes]:
                if not (minutes.isdecimal() and 1 <= int(minutes) <= MAX_STEP_MINS):
                    raise SetupError(
                        f"-f takes a positive number of minutes, not {minutes!r}"
                    )
                return cls(project, step_mins=int(minutes))
            case [project, "INC", lower, upper]:
                return cls(project, window=DateWindow.parse(lower, upper))
        raise SetupError(f"expected {USAGE}")


def reconcile_project(
    spark: SparkSession,
    arguments: Sequence[str],
    base_dir: str,
    state_store: StateStore,
    run_time: datetime,
    advance_after_window: bool = False,
    allowed_audit_columns: Collection[str] | None = None,
) -> DataFrame:
    """Reconcile the project in ``<base_dir>/<project>`` and return one result per configured table.

    Invalid arguments, missing files or a missing checkpoint raise ``SetupError`` before anything is
    written. A window run requires no checkpoint and does not advance it by default.
    ``allowed_audit_columns`` is an allowlist for the audit lookup, intended for project folders whose
    owners should not be able to run arbitrary SQL.
    """
    args = ProjectArguments.parse(arguments)
    folder = ProjectFolder(spark, base_dir, args.project)
    settings = folder.settings(args.step_mins)
    run = Run(_build_counter(folder, allowed_audit_columns), state_store, run_time)
    if args.window:
        results = reconcile_window(settings, run, args.window, advance_after_window)
    elif run.checkpointed_projects(settings).isEmpty():
        raise SetupError(
            f"project {args.project} has no checkpoint in the control table"
        )
    else:
        results = reconcile_to_checkpoint(settings, run)
    return results.select(*TABLE_KEY, "route", *RESULT_COLUMNS, "next_checkpoint")


def diagnose_project(
    folder: ProjectFolder, control_df: DataFrame, step_mins: int | None = None
) -> DataFrame:
    """Run ``diagnose_steps`` on a project's tables around its checkpoint in ``control_df``."""
    settings = folder.settings(step_mins)
    project = with_checkpoints(
        normalize_project_settings(settings.recon_projects), control_df
    ).filter(HAS_CHECKPOINT)
    if project.isEmpty():
        raise SetupError(
            f"project {folder.project} has no checkpoint in the control table"
        )
    return diagnose_steps(
        Manifest.pin(resolve_tables(project, settings)), _build_counter(folder)
    )


def diff_project(
    folder: ProjectFolder, keys_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compare the tables in ``keys_by_table`` with their live replica rows using ``diff_tables``."""
    settings = folder.settings()
    counter = _build_counter(folder)
    tables = resolve_tables(
        normalize_project_settings(settings.recon_projects), settings
    )
    tables = (
        tables.filter(is_in("table_name", keys_by_table))
        .withColumn("audit_column", F.lit(None))
        .collect()
    )
    if unknown_tables := set(keys_by_table) - {table.table_name for table in tables}:
        raise SetupError(
            f"project {folder.project} does not list {sorted(unknown_tables)}"
        )
    pairs = []
    for table in tables:
        sides = counter.open_sides(table, END_OF_TIME)
        if errors := [side.error for side in sides if side.error]:
            raise SetupError(f"table {table.table_name} cannot be read: {errors[0]}")
        key_columns = keys_by_table[table.table_name]
        side_dfs = (
            counter.spaces[side.side].rows_of(side.selection, split_by=key_columns)
            for side in sides
        )
        pairs.append(KeyedTablePair(table.table_name, key_columns, *side_dfs))
    return diff_tables(folder.spark, pairs)


def _build_counter(
    folder: ProjectFolder, allowed_audit_columns: Collection[str] | None = None
) -> SeparateCounter:
    return SeparateCounter(
        folder.table_spaces(),
        allowed_audit_columns,
        value_pattern=folder.source.get("AUDIT_VALUE_PATTERN"),
        same_cutoff=folder.source.get("SAME_CUTOFF") == "Y",
    )
