"""State stores for the three tables that runs write: count snapshots, audit records and checkpoints."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.record_ids import format_run_timestamp
from countersign.sources.estate import AUDIT_RUNS, Dataset
from countersign.sources.jdbc import Database
from countersign.sources.schemas import (
    AUDIT_SCHEMA,
    AUDIT_KEY,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_KEY,
)
from countersign.stores.append_once import AppendOnceTable, DatabaseLog, ParquetLog
from countersign.stores.control import (
    ControlTable,
    DatabaseControlTable,
    ParquetControlTable,
)
from countersign.stores.scratch import new_scratch_dir


class StateStore(Protocol):
    """Interface for run state. Logs are scoped to a run, so a restart never reads the full history."""

    control: ControlTable

    def snapshot(self, run_time: datetime) -> AppendOnceTable:
        """Return the count snapshot log for the run at ``run_time``."""

    def audit(self, run_time: datetime) -> AppendOnceTable:
        """Return the audit log for the run at ``run_time``."""


class FileStateStore:
    """Stores all state in one directory, which the history jobs can read like a dataset."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_control_df: DataFrame | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self.control = ParquetControlTable(
            spark, f"{folder}/control", initial_control_df
        )

    def snapshot(self, run_time: datetime) -> AppendOnceTable:
        return _get_snapshot_log(self._spark, self._folder, run_time)

    def audit(self, run_time: datetime) -> AppendOnceTable:
        run_dir = f"{self._folder}/{AUDIT_RUNS}/run={format_run_timestamp(run_time)}"
        return ParquetLog(self._spark, run_dir, AUDIT_SCHEMA, AUDIT_KEY)


class DatabaseStateStore:
    """Stores audit records and checkpoints in existing database tables, and snapshots in a directory."""

    def __init__(
        self, database: Database, audit_table: str, control_table: str, folder: str
    ) -> None:
        self._database = database
        self._audit_table = audit_table
        self._folder = folder
        self.control = DatabaseControlTable(database, control_table)

    def snapshot(self, run_time: datetime) -> AppendOnceTable:
        return _get_snapshot_log(self._database.spark, self._folder, run_time)

    def audit(self, run_time: datetime) -> AppendOnceTable:
        return DatabaseLog(
            self._database,
            self._audit_table,
            AUDIT_SCHEMA,
            AUDIT_KEY,
            "job_started_at",
            run_time,
        )


def read_current_control(dataset: Dataset) -> DataFrame:
    """Read a dataset's control table, including updates from runs that store state in its directory."""
    return build_dataset_state_store(dataset, dataset.folder).control.read()


def build_dataset_state_store(dataset: Dataset, work_dir: str | None) -> FileStateStore:
    """Build a state store in ``work_dir``, seeding its control table from the dataset.

    If ``work_dir`` is the dataset's own directory, the stored state is visible to all other jobs.
    """
    if work_dir and work_dir.rstrip("/") == dataset.folder.rstrip("/"):
        return FileStateStore(dataset.spark, work_dir, dataset.table("recon_control"))
    state_dir = work_dir or new_scratch_dir(dataset.spark, "state")
    return FileStateStore(dataset.spark, state_dir, read_current_control(dataset))


def _get_snapshot_log(
    spark: SparkSession, folder: str, run_time: datetime
) -> ParquetLog:
    run_dir = f"{folder}/count_snapshots.parquet/run={format_run_timestamp(run_time)}"
    return ParquetLog(spark, run_dir, SNAPSHOT_SCHEMA, SNAPSHOT_KEY)
