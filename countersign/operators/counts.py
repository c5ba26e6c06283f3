"""Compute row counts per listed table from the stacked row tables.

Each side is scanned once, regardless of the number of tables. Partial aggregation limits the
shuffle to one row per task and group, so skew in table sizes does not matter.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from countersign.functions import times
from countersign.functions.expressions import prevent_inlining, parse_exprs, literal
from countersign.functions.scopes import DELETED, DateWindow, last_covered
from countersign.operators.manifest import Manifest
from countersign.operators.resolve import with_catalog_flags
from countersign.operators.rows import FIRST_CHECKPOINT, ManifestRowJoiner
from countersign.sources.estate import Dataset

TABLE_NOT_FOUND = "TABLE_NOT_FOUND"
UNKNOWN_AUDIT_COLUMN = "UNKNOWN_AUDIT_COLUMN"
HAS_UNKNOWN_AUDIT_COLUMN = "audit_column IS NOT NULL AND audit_field IS NULL"

SIDE_COUNTS = (
    "count_if(is_source) AS source_count",
    "count_if(NOT is_source) AS target_count",
)
NET_COUNT = "sum(IF(is_source, 1, -1))"

_QUOTE = literal("'")
_FILTER_DESCRIPTIONS = (
    f"IF(origin_filter, concat('dsn = ', coalesce({_QUOTE} || origin || {_QUOTE}, 'NULL')), NULL)",
    f"concat(delete_column, {literal(f' <> {literal(DELETED)}')})",
)


def count_rows_by_table(
    joiner: ManifestRowJoiner, predicate: str = "in_scope"
) -> DataFrame:
    """Return every listed table with the ``source_count`` and ``target_count`` of rows matching ``predicate``."""
    counts_df = (
        joiner.both("table_id", "is_source", f"{predicate} AS counted")
        .filter("counted")
        .groupBy("table_id")
        .agg(*parse_exprs(*SIDE_COUNTS))
    )
    return joiner.manifest.complete(counts_df)


def count_rows_by_day(joiner: ManifestRowJoiner) -> DataFrame:
    """Count source and target rows per ``table_id`` and ``audit_date``. Days with no rows are omitted."""
    return (
        joiner.both("table_id", "is_source", "CAST(audit_time AS DATE) AS audit_date")
        .filter("audit_date IS NOT NULL")
        .groupBy("table_id", "audit_date")
        .agg(*parse_exprs(*SIDE_COUNTS))
    )


def count_rows_by_step(joiner: ManifestRowJoiner, num_steps: str | int) -> DataFrame:
    """Count source and target rows per ``table_id`` and the ``step_no`` at which they come into scope.

    Step 0 is the stored checkpoint and includes all older rows. Steps at or beyond ``num_steps`` are excluded.
    """
    step_expr = times.steps_to_reach("checkpoint_value", "covered_from", "step_mins")
    return (
        joiner.both(
            "table_id",
            "is_source",
            "in_scope",
            "checkpoint_value",
            "step_mins",
            f"{num_steps} AS steps",
            f"IF(in_scope, NULL, {FIRST_CHECKPOINT}) AS covered_from",
        )
        .selectExpr(
            "*", f"{prevent_inlining(f'IF(in_scope, 0, {step_expr})')} AS step_no"
        )
        .filter("step_no < steps")
        .groupBy("table_id", "step_no")
        .agg(*parse_exprs(*SIDE_COUNTS))
    )


def nullify_unreadable_counts(counts_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Set a side's count to null if its table is missing or the audit column is unknown.

    Missing and empty tables look the same in the stacked rows, so the catalog is needed to distinguish them.
    The error codes are returned in ``source_error`` and ``target_error``.
    """
    columns = []
    for side in ("source", "target"):
        error_expr = f"""CASE
            WHEN NOT {side}_exists THEN '{TABLE_NOT_FOUND}'
            WHEN {HAS_UNKNOWN_AUDIT_COLUMN} THEN '{UNKNOWN_AUDIT_COLUMN}'
        END"""
        columns.append(f"{error_expr} AS {side}_error")
        columns.append(f"IF({error_expr} IS NULL, {side}_count, NULL) AS {side}_count")
    flagged_df = with_catalog_flags(counts_df, catalog_df)
    return flagged_df.selectExpr("* EXCEPT (source_count, target_count)", *columns)


class StackedCounter:
    """Computes a run's row counts from a dataset's stacked row tables."""

    def __init__(self, estate: Dataset) -> None:
        self._estate = estate

    def count(
        self,
        manifest: Manifest,
        window: DateWindow | None,
        write_counts: Callable[[DataFrame], None],
    ) -> None:
        """Write one source row and one target row per table, using the count snapshot schema."""
        predicate = (
            f"audit_column IS NULL OR {window.contains('audit_time')}"
            if window
            else "in_scope"
        )
        counts_df = count_rows_by_table(
            ManifestRowJoiner(manifest, self._estate.rows, dates=window), predicate
        )
        source = _build_evidence_struct(
            "source", "table_name", [_describe_scope("source", window)]
        )
        target = _build_evidence_struct(
            "target",
            "target_table",
            [_describe_scope("target", window), *_FILTER_DESCRIPTIONS],
        )
        counts_df = nullify_unreadable_counts(
            counts_df, self._estate.table("table_catalog")
        )
        write_counts(
            counts_df.selectExpr(
                "task_name",
                "table_name",
                f"inline(array({source}, {target}))",
                "checkpoint_value",
            )
        )


def _describe_scope(side: str, window: DateWindow | None) -> str:
    if window:
        return f"concat(audit_column, ' BETWEEN {window.start} AND {window.end}')"
    cutoff_ymd = f"string({times.to_day_number('checkpoint_value')})"
    cutoff_time = f"string({last_covered(f'{side}_cutoff', 'checkpoint_value')})"
    return f"concat(audit_column, ' <= ', IF(audit_field = 'changed_ymd', {cutoff_ymd}, {cutoff_time}))"


def _build_evidence_struct(
    side: str, table_col: str, filter_descriptions: list[str]
) -> str:
    predicate = f"concat_ws(' AND ', {', '.join(filter_descriptions)})"
    return f"""named_struct(
        'side', '{side.upper()}',
        'relation', concat({side}_schema, '.', {table_col}),
        'predicate', coalesce(nullif({predicate}, ''), 'all rows'),
        'row_count', {side}_count,
        'error', {side}_error)"""
