"""Compute running aggregates over long time series without sorting an entire series in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from countersign.functions.expressions import parse_exprs
from countersign.functions.times import MIN_TIMESTAMP
from countersign.session import estimate_sort_partitions
from countersign.stores.scratch import materialize

# A series or span (time bucket) with more rows than this is split using the next duration in SPAN_SECONDS.
# Timestamps are unique within a series, so the shortest span holds at most a million rows.
SKEW_THRESHOLD_ROWS = 100_000
SPAN_SECONDS = (86_400, 300, 1)

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_preceding_aggregates(
    df: DataFrame,
    series_cols: Sequence[str],
    time_col: str,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and maxima over all strictly earlier rows in each row's series.

    ``sums`` and ``maxima`` map new column names to expressions. With no earlier row, a sum is 0
    and a maximum is null. The maximum of a struct that starts with ``time_col`` gives the previous row.
    ``series_cols`` and ``time_col`` must be non-null and together form a unique key.

    Long series are split into time buckets (spans). Each span is sorted independently, and aggregates
    for earlier spans come from a second window with one row per span. To compute the spans, ``df`` is
    materialized first, unless ``stored`` provides a materialized table with the same series and timestamps.
    The partition count scales with the row count, so many short series cannot overload one task either.
    """
    aggregates = {name: ("sum", expr) for name, expr in (sums or {}).items()}
    aggregates |= {name: ("max", expr) for name, expr in (maxima or {}).items()}
    span_key = ["span", *series_cols]
    if stored is None:
        df = stored = materialize(df, "series")
    bucketed_df, is_split, row_count = _with_spans(df, stored, series_cols, time_col)

    partition_cols = span_key if is_split else series_cols
    num_partitions = estimate_sort_partitions(df.sparkSession, row_count)
    partitioned_df = (
        bucketed_df.repartition(num_partitions, *partition_cols)
        if num_partitions > 1
        else bucketed_df
    )
    window_spec = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {time_col} {_PRECEDING_ROWS_FRAME})"
    local_exprs = (
        f"{agg_func}({expr}) {window_spec} AS local_{name}"
        for name, (agg_func, expr) in aggregates.items()
    )
    result_df = partitioned_df.selectExpr("*", *local_exprs)
    if is_split:
        # The rows are already partitioned and sorted by span, so a sort-merge join avoids reshuffling them.
        result_df = result_df.join(
            _aggregate_preceding_spans(bucketed_df, series_cols, aggregates).hint(
                "merge"
            ),
            span_key,
        )
    else:
        result_df = result_df.selectExpr(
            "*", *(f"NULL AS carried_{name}" for name in aggregates)
        )
    return result_df.selectExpr(
        *df.columns,
        *(
            f"coalesce(local_{name}, 0) + coalesce(carried_{name}, 0) AS {name}"
            for name in sums or {}
        ),
        *(f"greatest(local_{name}, carried_{name}) AS {name}" for name in maxima or {}),
    )


def _with_spans(
    df: DataFrame, stored: DataFrame, series_cols: Sequence[str], time_col: str
) -> tuple[DataFrame, bool, int]:
    """Add ``span``, the start of each row's time bucket in seconds.

    Return the DataFrame, whether any series was split, and the total row count.
    """
    span_key, is_split = ["span", *series_cols], False
    df, stored = (frame.selectExpr("*", "0L AS span") for frame in (df, stored))
    for seconds in SPAN_SECONDS:
        sizes_df = stored.groupBy(span_key).agg(
            *parse_exprs(
                "count(*) AS span_rows", f"count(*) > {SKEW_THRESHOLD_ROWS} AS cut"
            )
        )
        row_count, has_skew = sizes_df.selectExpr(
            "nvl(sum(span_rows), 0)", "bool_or(cut)"
        ).first()
        if not has_skew:
            break
        skewed_df = sizes_df.filter("cut").drop("span_rows")
        skewed_df, is_split = (
            materialize(skewed_df, "crowded-spans").hint("broadcast"),
            True,
        )
        span_expr = f"IF(cut, ({time_col} - {MIN_TIMESTAMP}) DIV INTERVAL '{seconds}' SECOND * {seconds}, span) AS span"
        df, stored = (
            frame.join(skewed_df, span_key, "left").selectExpr(
                "* EXCEPT (span, cut)", span_expr
            )
            for frame in (df, stored)
        )
    return df, is_split, row_count


def _aggregate_preceding_spans(
    bucketed_df: DataFrame,
    series_cols: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """For each span, compute the aggregates over all earlier spans in its series."""
    agg_exprs = (
        f"{agg_func}({expr}) AS {name}" for name, (agg_func, expr) in aggregates.items()
    )
    window_spec = f"OVER (PARTITION BY {', '.join(series_cols)} ORDER BY span {_PRECEDING_ROWS_FRAME})"
    window_exprs = (
        f"{agg_func}({name}) {window_spec} AS carried_{name}"
        for name, (agg_func, _) in aggregates.items()
    )
    return (
        bucketed_df.groupBy("span", *series_cols)
        .agg(*parse_exprs(*agg_exprs))
        .selectExpr("span", *series_cols, *window_exprs)
    )
