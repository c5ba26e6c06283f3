"""Reconcile standalone tables at all past and future checkpoints with a single scan per table."""

import math
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row

from countersign.functions.expressions import prevent_inlining, parse_exprs, literal
from countersign.functions.times import add_minutes, steps_to_reach
from countersign.functions.verdicts import COUNT_RESULT_COLUMNS
from countersign.operators.manifest import TABLE_KEY, Manifest
from countersign.operators.ordered import with_preceding_aggregates
from countersign.operators.separate import END_OF_TIME, SeparateCounter, SideCount
from countersign.session import run_concurrently
from countersign.sources.schemas import BIGINT, TIME, Side, schema
from countersign.stores.append_once import ParquetLog
from countersign.stores.scratch import new_scratch_dir

# Time zone offsets are multiples of this many minutes.
_TZ_OFFSET_GRANULARITY_MINS = 15
_STEP_KEY = ["table_id", "step_end"]
_STEP_SCHEMA = schema(
    table_id=BIGINT, step_end=TIME, source_added=BIGINT, target_added=BIGINT
)


def diagnose_steps(manifest: Manifest, counter: SeparateCounter) -> DataFrame:
    """Return added row counts and the reconciliation result for each step that adds source or target rows.

    Steps extend in both directions from each project's checkpoint, showing when a replica diverged and what
    catch-up runs will report. A one-day step gives daily differences. Aggregation is pushed down for database
    tables. Tables without an audit column have no steps, and unreadable tables are logged and skipped.
    """
    spark = manifest.tables.sparkSession
    step_log = ParquetLog(
        spark, new_scratch_dir(spark, "steps"), _STEP_SCHEMA, _STEP_KEY
    )

    def count_batch(tables: Sequence[Row]) -> None:
        pairs = (
            counter.open_sides(table, END_OF_TIME)
            for table in tables
            if table.audit_column
        )
        dfs = [
            _count_by_step(counter, side)
            for pair in pairs
            if all(s.selection for s in pair)
            for side in pair
        ]
        if dfs:
            agg_exprs = (
                f"sum({name}) AS {name}" for name in ("source_added", "target_added")
            )
            step_log.insert(
                reduce(DataFrame.union, dfs)
                .groupBy(_STEP_KEY)
                .agg(*parse_exprs(*agg_exprs))
            )

    run_concurrently(
        spark,
        count_batch,
        batched(manifest.entries(), counter.batch_size),
        counter.parallelism,
    )
    steps_df = step_log.read()
    sum_columns = {"source_before": "source_added", "target_before": "target_added"}
    totals_df = with_preceding_aggregates(
        steps_df, ["table_id"], "step_end", sum_columns, stored=steps_df
    ).selectExpr(
        "*",
        "source_before + source_added AS source_count",
        "target_before + target_added AS target_count",
    )
    return manifest.label(totals_df).selectExpr(
        *TABLE_KEY,
        "step_end AS checkpoint_value",
        "source_added",
        "target_added",
        "source_added - target_added AS step_diff",
        *COUNT_RESULT_COLUMNS,
    )


def get_step_boundaries(checkpoint: datetime, step_mins: int) -> range:
    """Return the offsets, in seconds past the hour, at which a step can end in any time zone."""
    period_secs = 60 * math.gcd(step_mins, _TZ_OFFSET_GRANULARITY_MINS)
    return range(
        (60 * checkpoint.minute + checkpoint.second) % period_secs, 3600, period_secs
    )


def _count_by_step(counter: SeparateCounter, side: SideCount) -> DataFrame:
    backend = counter.spaces[side.side]
    table = side.table
    audit_expr, kind = side.row_filter.audit_value(backend, side.selection.table)
    checkpoint = literal(table.checkpoint_value)
    step_no = steps_to_reach(checkpoint, "covered_from", table.step_mins)
    source_expr, target_expr = (
        ("row_count", "0L") if side.side is Side.SOURCE else ("0L", "row_count")
    )
    return (
        backend.counts_by(
            side.selection,
            audit_expr,
            get_step_boundaries(table.checkpoint_value, table.step_mins),
        )
        .selectExpr(
            "row_count",
            f"{prevent_inlining(side.row_filter.first_checkpoint('value', kind))} AS covered_from",
        )
        .filter("covered_from IS NOT NULL")
        .selectExpr(
            f"{table.table_id}L AS table_id",
            f"{add_minutes(checkpoint, f'{step_no} * {table.step_mins}')} AS step_end",
            f"{source_expr} AS source_added",
            f"{target_expr} AS target_added",
        )
    )
