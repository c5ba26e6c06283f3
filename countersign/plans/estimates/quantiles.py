"""Quantile-based estimates that use mergeable KLL sketches to avoid a sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from countersign.errors import SetupError
from countersign.functions.expressions import parse_exprs, literal
from countersign.functions.sketches import MERGE_BUCKET
from countersign.functions.times import EPOCH, MICROSECOND, micros_between
from countersign.operators.counts import SIDE_COUNTS
from countersign.operators.manifest import TABLE_KEY, HAS_AUDIT_FIELD, load_manifest
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset

# Quantiles are exact for groups up to this size. Larger groups have a rank error of about 0.1 percent.
SKETCH_SIZE = 2000


def approx_quantiles(
    df: DataFrame,
    group_key: list[str],
    value_column: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return each group's ``size``, ``largest`` value and approximate ``quantiles`` for a non-null bigint column.

    Each quantile is a value that occurs in the group; there is no interpolation.
    """
    ranks_expr = f"array({', '.join(map(literal, probabilities))})"
    return (
        df.groupBy(*group_key, *parse_exprs(MERGE_BUCKET))
        .agg(
            *parse_exprs(
                "count(*) AS size",
                f"max({value_column}) AS largest",
                f"kll_sketch_agg_bigint({value_column}, {SKETCH_SIZE}) AS sketch",
            )
        )
        .groupBy(group_key)
        .agg(
            *parse_exprs(
                "sum(size) AS size",
                "max(largest) AS largest",
                f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(sketch), {ranks_expr}) AS quantiles",
            )
        )
    )


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail replication lag (update time to load time) by project and route.

    The results show how far checkpoints should trail the current time. Rows with no valid update
    time, or loaded before their update time, are excluded.
    """
    dataset = Dataset(spark, data_dir)
    group_key = ["task_name", "route"]
    lags_df = (
        ManifestRowJoiner(
            load_manifest(dataset), dataset.rows, audit_expression="updated_at"
        )
        .target(*group_key, "audit_time", "loaded_at")
        .filter("audit_time <= loaded_at")
        .selectExpr(*group_key, f"{micros_between('audit_time', 'loaded_at')} AS lag")
    )
    return approx_quantiles(lags_df, group_key, "lag", [0.5, 0.95, 0.99]).selectExpr(
        *group_key,
        "size AS lag_rows",
        "quantiles[0] / 1000000 AS p50_seconds",
        "quantiles[1] / 1000000 AS p95_seconds",
        "quantiles[2] / 1000000 AS p99_seconds",
        "largest / 1000000 AS max_seconds",
    )


def plan_balanced_windows(
    spark: SparkSession, data_dir: str, windows: int = 8
) -> DataFrame:
    """Split each table with an audit column into time windows with roughly equal row counts.

    The bounds are approximate, but each window's source and target counts are exact. Lower bounds
    are exclusive and upper bounds inclusive. The first and last windows are open-ended.
    """
    if windows < 2:
        raise SetupError("windows must be at least 2")
    dataset = Dataset(spark, data_dir)
    manifest = load_manifest(dataset, HAS_AUDIT_FIELD)
    # KLL sketches are non-deterministic, so materialize the bounds before using them to count rows.
    manifest = manifest.with_figures(
        _compute_window_bounds(ManifestRowJoiner(manifest, dataset.rows), windows)
    )
    window_no_expr = " + ".join(
        ["1", *(f"int(audit_time > bounds[{i}])" for i in range(windows - 1))]
    )
    counts_df = (
        ManifestRowJoiner(manifest, dataset.rows)
        .both("table_id", "is_source", f"{window_no_expr} AS window_no")
        .groupBy("table_id", "window_no")
        .agg(*parse_exprs(*SIDE_COUNTS))
    )
    return (
        manifest.tables.filter("bounds IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {windows})) AS window_no")
        .join(counts_df, ["table_id", "window_no"], "left")
        .selectExpr(
            *TABLE_KEY,
            "window_no",
            "get(bounds, window_no - 2) AS lower_bound",
            "get(bounds, window_no - 1) AS upper_bound",
            "coalesce(source_count, 0) AS source_count",
            "coalesce(target_count, 0) AS target_count",
        )
    )


def _compute_window_bounds(joiner: ManifestRowJoiner, windows: int) -> DataFrame:
    """Compute each table's inner window bounds as quantiles of its source audit timestamps."""
    timestamps_df = (
        joiner.source("table_id", "audit_time")
        .filter("audit_time IS NOT NULL")
        .selectExpr("table_id", f"{micros_between(EPOCH, 'audit_time')} AS micros")
    )
    probabilities = [i / windows for i in range(1, windows)]
    return approx_quantiles(
        timestamps_df, ["table_id"], "micros", probabilities
    ).selectExpr(
        "table_id",
        f"transform(quantiles, micros -> {EPOCH} + micros * {MICROSECOND}) AS bounds",
    )
