"""Readers for a dataset: a directory of Parquet tables describing multiple replication projects."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from countersign.sources import files
from countersign.sources.local import create_local_df
from countersign.sources.schemas import ROW_TABLES, TABLE_SCHEMAS, Side
from countersign.sources.settings import Settings
from countersign.stores.imports import IMPORTS_DIR, ImportedTables
from countersign.stores.versioned import VersionedTable

# Each run adds a subdirectory here. The audit log is the union of these and the dataset's initial records.
AUDIT_RUNS = "audit_runs"


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<name>.parquet`` (a file or directory) with its declared schema.

    Each side's business tables are stacked into one table so that a single scan can read any
    number of them. Partitioning it by ``schema_name`` and ``table_name`` enables partition pruning
    for runs that need only a subset.

    Reads also include job outputs in the directory: audit records, imported business tables, and
    tables published to ``<folder>/<name>``, which take precedence over the original input.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table declared in ``schemas.TABLE_SCHEMAS``. The ``replica_edits`` table is optional."""
        existing = files.find_existing(
            self.spark, self.folder, [name, f"{name}.parquet", AUDIT_RUNS, IMPORTS_DIR]
        )
        schema = TABLE_SCHEMAS[name]
        default_paths = [f"{self.folder}/{name}.parquet"]
        if name in existing and (
            version := VersionedTable(
                self.spark, f"{self.folder}/{name}", schema
            ).latest()
        ):
            paths = [version.path]
        else:
            paths = default_paths if f"{name}.parquet" in existing else []
        if name == "recon_audit" and AUDIT_RUNS in existing:
            paths = [*paths, f"{self.folder}/{AUDIT_RUNS}"]
        has_imports = IMPORTS_DIR in existing and name in (
            "table_catalog",
            *ROW_TABLES.values(),
        )
        if not paths and (has_imports or name == "replica_edits"):
            df = create_local_df(self.spark, schema)
        else:
            reader = self.spark.read.schema(schema)
            df = reader.parquet(
                *(paths or default_paths), recursiveFileLookup=name == "recon_audit"
            )
        return (
            ImportedTables(self.spark, self.folder).overlay(name, df)
            if has_imports
            else df
        )

    def settings(self) -> Settings:
        """Load the settings for all projects."""
        return Settings(*(self.table(field.name) for field in fields(Settings)))

    def rows(self, side: Side) -> DataFrame:
        """Read the stacked business rows for the given side."""
        return self.table(ROW_TABLES[side])


@dataclass(frozen=True)
class StreamingDataset:
    """Reads tables as file streams from a directory with the ``Dataset`` layout."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def table(self, name: str) -> DataFrame:
        """Return a streaming DataFrame that reads each of the table's files once."""
        # By default, the file source ignores files that are much older than the latest file seen.
        options = {"maxFileAge": "36500d", "recursiveFileLookup": name == "recon_audit"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        return (
            self.spark.readStream.schema(TABLE_SCHEMAS[name])
            .options(**options)
            .parquet(self._path(name))
        )

    def rows(self, side: Side) -> DataFrame:
        """Stream the stacked business rows for the given side."""
        return self.table(ROW_TABLES[side])

    def row_count(self, name: str) -> int:
        """Return the table's current row count without reading any columns."""
        path = self._path(name)
        if not files.glob_exists(self.spark, path):
            return 0
        return (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .parquet(path, recursiveFileLookup=name == "recon_audit")
            .count()
        )

    def _path(self, name: str) -> str:
        if name == "recon_audit":
            return f"{self.folder}/{{{name}.parquet,{AUDIT_RUNS}}}"
        path = f"{self.folder}/{name}.parquet"
        # The streaming file source rejects a path to a single file but accepts a glob that matches it.
        return (
            f"{self.folder}/{{{name}.parquet}}"
            if files.is_file(self.spark, path)
            else path
        )
