"""Versioned Parquet tables with atomic writes.

Plain Parquet cannot be updated in place, and an overwrite deletes the old rows before the new ones
are committed. Each change is therefore written to a new numbered directory, and readers only use
directories that contain Spark's ``_SUCCESS`` marker. Each table expects one writer at a time.
Superseded versions remain until the storage retention policy removes them.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countersign.errors import SetupError
from countersign.functions.expressions import parse_exprs
from countersign.sources import files
from countersign.sources.local import create_local_df

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_VERSION_DIR_PATTERN = re.compile(
    rf"v(?P<number>\d+)-(?P<label>{_LABEL_PATTERN})-[0-9a-f]{{8}}"
)


@dataclass(frozen=True, order=True)
class Version:
    """One directory of a versioned table. The label identifies the change that produced it."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table whose current content is its latest committed version."""

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(self._is_complete, self._attempts())

    def labelled(self, label: str) -> list[Version]:
        """Return the committed versions with this label, newest first."""
        return [
            v for v in self._attempts() if v.label == label and self._is_complete(v)
        ]

    def latest(self) -> Version | None:
        """Return the latest committed version, if there is one."""
        return next(self.versions(), None)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Return an empty DataFrame if there is none."""
        version = version or self.latest()
        if version is None:
            return create_local_df(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(version.path)
        return df.select(self.schema.names) if self.partition_by else df

    def publish(self, df: DataFrame, label: str = "whole") -> Version:
        """Write ``df`` as the next version. If the write fails, readers still see the previous one."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise SetupError(
                f"{label!r} may only hold letters, digits, '_', '.' and '-'"
            )
        number = max((attempt.number for attempt in self._attempts()), default=0) + 1
        path = f"{self.folder}/v{number:08d}-{label}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(path, partitionBy=list(self.partition_by) or None)
        return Version(number, label, path)

    def _attempts(self) -> list[Version]:
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch, files.list_dir(self.spark, self.folder)
        )
        versions = (
            Version(
                int(match["number"]), match["label"], f"{self.folder}/{match.string}"
            )
            for match in matches
            if match
        )
        return sorted(versions, reverse=True)

    def _is_complete(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/_SUCCESS")


class UpsertTable:
    """A merge-on-read table with last-write-wins upserts per key.

    An upsert writes only the changed rows, as a delta. Every ``fold_every`` versions the table is
    compacted into a full snapshot, so a read never merges more than that many versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        fold_every: int = 16,
    ) -> None:
        self._table = VersionedTable(spark, folder, schema, partition_by)
        self._fold_every = fold_every
        self.key = list(key)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._table.latest() is not None

    def read(self) -> DataFrame:
        """Read the current rows."""
        version_dfs = [
            self._table.read(version) for version in self._current_versions()
        ]
        return self._merge(version_dfs) if version_dfs else self._table.read()

    def upsert(self, changes_df: DataFrame) -> DataFrame:
        """Insert or replace the rows for each key in ``changes_df`` and return the stored changes.

        ``changes_df`` is evaluated once. Upserts are idempotent.
        """
        version_count = len(self._current_versions())
        new_version = self._table.publish(
            changes_df, "changes" if version_count else "whole"
        )
        if version_count >= self._fold_every:
            self._table.publish(self.read(), "whole")
        return self._table.read(new_version)

    def _current_versions(self) -> list[Version]:
        versions = []
        for version in self._table.versions():
            versions.append(version)
            if version.label == "whole":
                break
        return versions

    def _merge(self, version_dfs: list[DataFrame]) -> DataFrame:
        """Merge the deltas into the base snapshot. ``version_dfs`` must be ordered newest first.

        Only the deltas are ranked, so the base snapshot is not shuffled as long as they are small.
        """
        *delta_dfs, base_df = version_dfs
        if not delta_dfs:
            return base_df
        changes_df = reduce(
            DataFrame.unionByName,
            (df.selectExpr("*", f"{age} AS age") for age, df in enumerate(delta_dfs)),
        )
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY age) AS nth"
        )
        latest_df = (
            changes_df.selectExpr("*", rank_expr).filter("nth = 1").drop("age", "nth")
        )
        changed_keys_df = changes_df.selectExpr(
            *(f"{name} AS changed_{name}" for name in self.key)
        )
        join_conditions = parse_exprs(
            *(f"{name} <=> changed_{name}" for name in self.key)
        )
        return base_df.join(changed_keys_df, join_conditions, "left_anti").unionByName(
            latest_df
        )


def publish(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of the table in ``folder`` and return the stored rows."""
    table = VersionedTable(df.sparkSession, folder, df.schema, partition_by)
    return table.read(table.publish(df))


def read_published(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the latest version in ``folder``, or return None if nothing has been published."""
    version = VersionedTable(spark, folder, StructType()).latest()
    return None if version is None else spark.read.parquet(version.path)
