"""The table manifest: resolved table metadata, materialized once and with a known size."""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from countersign.errors import SetupError
from countersign.functions.expressions import literal, is_in
from countersign.functions.scopes import DateWindow
from countersign.functions.times import NULL_TIMESTAMP, to_day_number
from countersign.operators.checkpoints import HAS_CHECKPOINT, with_checkpoints
from countersign.operators.resolve import normalize_project_settings, resolve_tables
from countersign.sources.estate import Dataset
from countersign.sources.local import create_local_df
from countersign.sources.schemas import Side
from countersign.stores.scratch import materialize
from countersign.stores.state import read_current_control

TABLE_KEY = ["task_name", "table_name"]
HAS_AUDIT_FIELD = "audit_field IS NOT NULL"

# Manifests with up to this many tables are held in driver memory; larger ones are written to shared storage.
# Both forms read the same sides and push down the same filters.
MAX_INLINE_TABLES = 10_000

# Manifests with up to this many tables (roughly 100 MB of names and settings) are broadcast.
MAX_BROADCAST_TABLES = 250_000

_SOURCE_NAME = ("source_schema", "table_name")
_TARGET_NAME = ("target_schema", "target_table")


class _ReadSpec(NamedTuple):
    """The scan requirements of one listed table on one side."""

    schema: str
    table: str
    audit_field: str | None
    is_unlimited: bool


@dataclass(frozen=True)
class Manifest:
    """One row per listed table, with a surrogate key, ``table_id``, to avoid shuffling names."""

    tables: DataFrame
    size: int
    inline: list[Row] | None = field(default=None, repr=False)

    @classmethod
    def pin(cls, tables_df: DataFrame) -> Self:
        """Materialize the resolved tables so that every later use sees the same rows.

        The result survives executor loss.
        """
        if "table_id" not in tables_df.columns:
            tables_df = tables_df.selectExpr(
                "monotonically_increasing_id() AS table_id", "*"
            )
        head = tables_df.take(MAX_INLINE_TABLES + 1)
        if len(head) > MAX_INLINE_TABLES:
            stored_df = materialize(tables_df, "manifest")
            manifest = cls(stored_df, stored_df.count())
            distinct_count = stored_df.select(TABLE_KEY).distinct().count()
        else:
            # Match a stored manifest's nullable schema so that state key types stay stable across stream restarts.
            local_df = create_local_df(
                tables_df.sparkSession,
                tables_df.schema.toNullable(),
                map(Row.asDict, head),
            )
            manifest = cls(local_df, len(head), head)
            distinct_count = len({(t.task_name, t.table_name) for t in head})
        if distinct_count < manifest.size:
            raise SetupError(
                "a project has more than one settings row or more than one control row"
            )
        return manifest

    @property
    def is_small(self) -> bool:
        """Whether the manifest is small enough to broadcast."""
        return self.size <= MAX_BROADCAST_TABLES

    def entries(self) -> Iterable[Row]:
        """Return the manifest rows for per-table work on the driver. A stored manifest is fetched incrementally."""
        return self.tables.toLocalIterator() if self.inline is None else self.inline

    def with_columns(self, *exprs: str) -> Self:
        """Add derived columns, evaluated once per table instead of once per data row."""
        return replace(self, tables=self.tables.selectExpr("*", *exprs))

    def with_figures(self, metrics_df: DataFrame) -> Self:
        """Add and materialize per-table metrics from one pass over the rows, for use in the next pass."""
        return self.pin(self.complete(metrics_df))

    def uses(self, side: Side) -> bool:
        """Return whether any listed table may have rows on this side."""
        return bool(self._readers[side])

    def narrow(
        self, df: DataFrame, side: Side, window: DateWindow | None = None
    ) -> DataFrame:
        """Filter stacked rows on their raw columns so that predicate pushdown can skip files and row groups.

        A listed table's rows are only dropped if their audit time does not fall within ``window``.
        """
        specs = self._readers[side]
        names_by_column = {
            "schema_name": {s.schema for s in specs},
            "table_name": {s.table for s in specs},
        }
        predicates = [
            is_in(column, sorted(names)) for column, names in names_by_column.items()
        ]
        if window:
            needs_full_scan = is_in(
                "table_name", sorted({s.table for s in specs if s.is_unlimited})
            )
            fields = sorted({s.audit_field for s in specs if s.audit_field})
            predicates.append(
                f"({' OR '.join([needs_full_scan, *(_build_date_predicate(f, side, window) for f in fields)])})"
            )
        return df.filter(" AND ".join(predicates))

    def label(self, metrics_df: DataFrame) -> DataFrame:
        """Join the manifest columns onto ``metrics_df``, which may have any number of rows per ``table_id``."""
        return metrics_df.join(
            F.broadcast(self.tables) if self.is_small else self.tables,
            "table_id",
            "left",
        )

    def complete(self, metrics_df: DataFrame) -> DataFrame:
        """Left join every table to its single row in ``metrics_df``, filling missing counts with 0."""
        count_cols = [
            name
            for name, dtype in metrics_df.dtypes
            if dtype == "bigint" and name != "table_id"
        ]
        joined_df = self.tables.join(metrics_df, "table_id", "left")
        return joined_df.fillna(0, count_cols) if count_cols else joined_df

    @cached_property
    def _readers(self) -> dict[Side, set[_ReadSpec]]:
        specs_by_side = {side: set() for side in Side}
        for entry in self.entries():
            for side, (schema_col, table_col) in (
                (Side.SOURCE, _SOURCE_NAME),
                (entry.target_side, _TARGET_NAME),
            ):
                if entry[schema_col] is not None:
                    is_unlimited = entry.audit_column is None
                    specs_by_side[side].add(
                        _ReadSpec(
                            entry[schema_col],
                            entry[table_col],
                            entry.audit_field,
                            is_unlimited,
                        )
                    )
        return specs_by_side


def load_manifest(dataset: Dataset, predicate: str = "true") -> Manifest:
    """Load the listed tables of all projects, for jobs that do not use checkpoints."""
    settings = dataset.settings()
    tables_df = resolve_tables(
        normalize_project_settings(settings.recon_projects), settings
    )
    return Manifest.pin(
        tables_df.filter(predicate).selectExpr(
            "*", f"{NULL_TIMESTAMP} AS checkpoint_value"
        )
    )


def load_checkpointed_manifest(dataset: Dataset, predicate: str = "true") -> Manifest:
    """Load the listed tables of projects that have a checkpoint, including their ``checkpoint_value``."""
    settings = dataset.settings()
    projects_df = normalize_project_settings(settings.recon_projects)
    projects_df = with_checkpoints(projects_df, read_current_control(dataset)).filter(
        HAS_CHECKPOINT
    )
    return Manifest.pin(resolve_tables(projects_df, settings).filter(predicate))


def _build_date_predicate(audit_field: str, side: Side, window: DateWindow) -> str:
    """Build a predicate matching raw audit values that may fall within ``window``.

    The lake's timestamp strings sort chronologically, so they can be compared without parsing.
    """
    if audit_field == "changed_ymd":
        start = to_day_number(literal(window.lower))
        end_inclusive = to_day_number(literal(window.upper))
        return f"changed_ymd BETWEEN {start} AND {end_inclusive}"
    bounds = window.start, window.end + timedelta(days=1)
    start, end_exclusive = (
        literal(str(bound) if side is Side.LAKE else bound) for bound in bounds
    )
    return f"{audit_field} >= {start} AND {audit_field} < {end_exclusive}"
