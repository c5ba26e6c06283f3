"""The control table, which stores one checkpoint row per project."""

from datetime import datetime
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from countersign.errors import SetupError
from countersign.functions.expressions import cast_to_schema, literal
from countersign.functions.record_ids import format_run_timestamp
from countersign.sources.jdbc import Database
from countersign.sources.local import create_local_df
from countersign.sources.schemas import CONTROL_SCHEMA
from countersign.stores.scratch import materialize
from countersign.stores.versioned import Version, VersionedTable


class ControlTable(Protocol):
    """Interface for reading and committing project checkpoints."""

    def read(self) -> DataFrame:
        """Read the current state of the table."""

    def read_for_run(self, run_time: datetime) -> DataFrame:
        """Read the checkpoints to use for the run at ``run_time``."""

    def commit(self, updates_df: DataFrame, run_time: datetime) -> None:
        """Apply a run's checkpoint updates idempotently.

        ``updates_df`` has one row per project: ``task_name``, ``checkpoint_value``, ``next_checkpoint``,
        ``db_type`` and ``audit_col_type``. A control row is updated only if its checkpoint still
        equals ``checkpoint_value`` (compare-and-set).
        """


class ParquetControlTable:
    """A control table stored as numbered Parquet versions, each labelled with its run.

    Reads fall back to ``initial`` until the first version is written.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial: DataFrame | None = None
    ) -> None:
        self.table = VersionedTable(spark, folder, CONTROL_SCHEMA)
        self._initial = (
            create_local_df(spark, CONTROL_SCHEMA) if initial is None else initial
        )

    def read(self) -> DataFrame:
        return self._read(self.table.latest())

    def read_for_run(self, run_time: datetime) -> DataFrame:
        """Read the version the run started from, even if the run has since committed new checkpoints."""
        run_versions = self.table.labelled(format_run_timestamp(run_time))
        if not run_versions:
            return self.read()
        return self._read(
            next((v for v in self.table.versions() if v < run_versions[-1]), None)
        )

    def commit(self, updates_df: DataFrame, run_time: datetime) -> None:
        updates_df = updates_df.selectExpr(
            "task_name",
            "checkpoint_value AS last_upd_value",
            "struct(next_checkpoint, db_type, audit_col_type) AS move",
        )
        joined_df = self.read().join(
            updates_df, ["task_name", "last_upd_value"], "left"
        )
        if (
            self.table.labelled(format_run_timestamp(run_time))
            and joined_df.filter("move IS NOT NULL").isEmpty()
        ):
            return
        merged_df = joined_df.selectExpr(
            "task_name",
            "IF(move IS NULL, last_upd_value, move.next_checkpoint) AS last_upd_value",
            f"IF(move IS NULL, recon_datetime, {literal(run_time)}) AS recon_datetime",
            "IF(move IS NULL, source_db_type, move.db_type) AS source_db_type",
            "IF(move IS NULL, audit_col_type, move.audit_col_type) AS audit_col_type",
        )
        self.table.publish(merged_df, format_run_timestamp(run_time))

    def enrol(self, project: str, checkpoint: datetime) -> None:
        """Set a project's initial checkpoint. Raise ``SetupError`` if it already has one."""
        current_df = self.read()
        project_filter = f"task_name = {literal(project)}"
        if not current_df.filter(
            f"{project_filter} AND last_upd_value IS NOT NULL"
        ).isEmpty():
            raise SetupError(f"project {project} has a checkpoint already")
        row = {"task_name": project, "last_upd_value": checkpoint}
        new_row_df = create_local_df(current_df.sparkSession, CONTROL_SCHEMA, [row])
        self.table.publish(
            current_df.filter(f"NOT ({project_filter})").unionByName(new_row_df),
            "enrolled",
        )

    def _read(self, version: Version | None) -> DataFrame:
        return self._initial if version is None else self.table.read(version)


class CommitOutcome(StrEnum):
    """The result of updating one project's checkpoint. Only ``COMMITTED`` means a row changed."""

    NO_ROW = "NO_ROW"
    SEVERAL_ROWS = "SEVERAL_ROWS"
    MOVED = "MOVED"
    COMMITTED = "COMMITTED"


class DatabaseControlTable:
    """A control table in a database. Runs of different projects may commit concurrently."""

    def __init__(self, database: Database, table: str) -> None:
        self._database = database
        self._table = table

    def read(self) -> DataFrame:
        """Return a materialized copy of the table, isolating the run from concurrent writes."""
        return materialize(
            self._database.read(self._table).selectExpr(
                *cast_to_schema(CONTROL_SCHEMA)
            ),
            "control",
        )

    def read_for_run(self, run_time: datetime) -> DataFrame:
        """Read the current table; ``commit`` skips rows that this run has already updated."""
        return self.read()

    def commit(self, updates_df: DataFrame, run_time: datetime) -> None:
        """Apply all eligible updates, then raise if any project had missing or duplicate control rows."""
        committed_df = self.read().filter(f"recon_datetime = {literal(run_time)}")
        outcomes = self.try_commit(
            updates_df.join(committed_df, "task_name", "left_anti"), run_time
        )
        errors = [
            f"{p}: {o}"
            for p, o in outcomes.items()
            if o in (CommitOutcome.NO_ROW, CommitOutcome.SEVERAL_ROWS)
        ]
        if errors:
            raise SetupError(
                f"checkpoints were not saved in {self._table} ({', '.join(sorted(errors))})"
            )

    def try_commit(
        self, updates_df: DataFrame, run_time: datetime
    ) -> dict[str, CommitOutcome]:
        """Apply each update in its own transaction if the project has one row and its checkpoint is unchanged."""
        return {
            update.task_name: self._move(update, run_time)
            for update in updates_df.toLocalIterator()
        }

    def enrol(self, project: str, checkpoint: datetime) -> None:
        """Set a project's initial checkpoint. Raise ``SetupError`` if it already has one."""
        project_filter = self._database.dialect.equals("task_name", project)
        update_sql = f"UPDATE {self._table} SET last_upd_value = ? WHERE {project_filter} AND last_upd_value IS NULL"
        with self._database.transaction() as execute:
            if execute(self._lock(project_filter)) == 0:
                execute(
                    f"INSERT INTO {self._table} (task_name, last_upd_value) VALUES (?, ?)",
                    project,
                    checkpoint,
                )
            elif execute(update_sql, checkpoint) == 0:
                raise SetupError(f"project {project} has a checkpoint already")

    def _move(self, update: Row, run_time: datetime) -> CommitOutcome:
        project_filter = self._database.dialect.equals("task_name", update.task_name)
        update_sql = (
            f"UPDATE {self._table} SET last_upd_value = ?, recon_datetime = ?,"
            f" source_db_type = ?, audit_col_type = ? WHERE {project_filter} AND last_upd_value = ?"
        )
        params = (
            update.next_checkpoint,
            run_time,
            update.db_type,
            update.audit_col_type,
            update.checkpoint_value,
        )
        with self._database.transaction() as execute:
            if (row_count := execute(self._lock(project_filter))) != 1:
                return CommitOutcome.SEVERAL_ROWS if row_count else CommitOutcome.NO_ROW
            return (
                CommitOutcome.COMMITTED
                if execute(update_sql, *params)
                else CommitOutcome.MOVED
            )

    def _lock(self, condition: str) -> str:
        """Build a no-op UPDATE, a portable way to lock and count the matching rows."""
        return f"UPDATE {self._table} SET last_upd_value = last_upd_value WHERE {condition}"
