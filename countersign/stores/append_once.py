"""Append-only tables with idempotent writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countersign.errors import SchemaMismatchError
from countersign.functions.expressions import cast_to_schema
from countersign.sources import files
from countersign.sources.jdbc import Database
from countersign.sources.local import create_local_df
from countersign.stores.scratch import materialize


class AppendOnceTable(ABC):
    """A table that inserts a row only if its key does not exist. Existing rows are immutable."""

    def __init__(
        self, spark: SparkSession, schema: StructType, key: Sequence[str]
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = list(key)

    def append(self, df: DataFrame) -> None:
        """Append the rows whose key is new. ``df`` must not contain duplicate keys."""
        validate_schema(df, self.schema)
        if self.exists():
            df = df.join(self.read(), self.key, "left_anti")
        self.insert(
            df if df.columns == self.schema.names else df.select(self.schema.names)
        )

    @abstractmethod
    def exists(self) -> bool:
        """Return False if the table is known to be empty."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored rows."""

    @abstractmethod
    def insert(self, df: DataFrame) -> None:
        """Insert rows without checks. Keys must be new and columns must be in schema order."""


class ParquetLog(AppendOnceTable):
    """An append-only directory of Parquet files.

    Each append writes to its own subdirectory. In a shared directory, Spark's commit would also
    pick up files that a killed job left under ``_temporary``, duplicating their rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, key: Sequence[str]
    ) -> None:
        super().__init__(spark, schema, key)
        self.folder = folder

    def exists(self) -> bool:
        return files.exists(self.spark, self.folder)

    def read(self) -> DataFrame:
        if not self.exists():
            return create_local_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.folder, recursiveFileLookup=True
        )

    def insert(self, df: DataFrame) -> None:
        df.write.parquet(f"{self.folder}/append-{uuid.uuid4().hex}")


class DatabaseLog(AppendOnceTable):
    """A log in an existing database table, scoped to rows where ``time_column`` equals ``timestamp``.

    Columns are matched by position, so the table's column names may differ from the schema's.
    """

    def __init__(
        self,
        database: Database,
        table: str,
        schema: StructType,
        key: Sequence[str],
        time_column: str,
        timestamp: datetime,
    ) -> None:
        super().__init__(database.spark, schema, key)
        self._database = database
        self._table = table
        self._columns = database.read(table).columns
        if len(self._columns) != len(schema):
            raise SchemaMismatchError(
                f"{table} has {len(self._columns)} columns, not {len(schema)}"
            )
        column = database.dialect.name(self._columns[schema.names.index(time_column)])
        stored_df = database.read(
            table, where=f"{column} = {database.dialect.literal(timestamp)}"
        )
        self._stored = stored_df.toDF(*schema.names).selectExpr(*cast_to_schema(schema))

    def exists(self) -> bool:
        return not self._stored.isEmpty()

    def read(self) -> DataFrame:
        """Return a materialized copy of the rows, so downstream actions do not query the database again.

        Rows are deduplicated by key, since losing an executor just after its commit inserts them twice.
        """
        return materialize(self._stored.dropDuplicates(self.key), "database-rows")

    def insert(self, df: DataFrame) -> None:
        self._database.append(df.toDF(*self._columns), self._table)


def validate_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if column names or types differ from ``schema``, ignoring order."""
    actual = sorted(df.dtypes)
    expected = sorted((field.name, field.dataType.simpleString()) for field in schema)
    if actual != expected:
        raise SchemaMismatchError(
            f"unexpected columns {sorted(set(actual) - set(expected))},"
            f" missing columns {sorted(set(expected) - set(actual))},"
            f" {len(actual)} columns for {len(expected)}"
        )
