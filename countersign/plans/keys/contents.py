"""Detect data discrepancies that can exist even when row counts match."""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.digests import sides_differ
from countersign.functions.expressions import parse_exprs
from countersign.functions.times import micros_between
from countersign.operators.content import (
    CONTENT_EXPRS,
    CONTENT_COLUMNS,
    build_edited_row_reader,
)
from countersign.operators.counts import SIDE_COUNTS
from countersign.operators.manifest import (
    TABLE_KEY,
    HAS_AUDIT_FIELD,
    load_checkpointed_manifest,
    load_manifest,
)
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset


def reconcile_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's in-scope rows by row count, then key checksum, then content checksum.

    Checksums are sums of hashes, so they are order-independent, duplicates do not cancel out, and
    the check shuffles no more than a count does. Content covers all three audit columns and the
    payload with edits applied.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_checkpointed_manifest(dataset)
    checksum_columns = {"keys": ["row_id"], "content": ["row_id", *CONTENT_EXPRS]}
    mismatch_exprs = (
        f"{sides_differ(columns)} AS other_{name}"
        for name, columns in checksum_columns.items()
    )
    comparison_df = (
        ManifestRowJoiner(manifest, build_edited_row_reader(dataset))
        .both("table_id", "is_source", "in_scope", "row_id", *CONTENT_COLUMNS)
        .filter("in_scope")
        .groupBy("table_id")
        .agg(*parse_exprs(*SIDE_COUNTS, *mismatch_exprs))
    )
    return manifest.complete(comparison_df).selectExpr(
        *TABLE_KEY,
        "source_count",
        "target_count",
        """CASE
            WHEN source_count <> target_count THEN 'COUNT_DIFFERS'
            WHEN other_keys THEN 'KEYS_DIFFER'
            WHEN other_content THEN 'CONTENT_DIFFERS'
            ELSE 'SAME'
        END AS finding""",
    )


def detect_clock_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replicas where most keys' audit timestamps differ from the source by a constant offset.

    A misconfigured replication time zone causes this. Checks then fail at every checkpoint even though
    no rows are lost, and resending rows does not fix it. Each key's latest timestamps are compared.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_manifest(dataset, HAS_AUDIT_FIELD)
    latest_time_template = "max(audit_time) FILTER (WHERE {})"
    shift_expr = micros_between(
        latest_time_template.format("is_source"),
        latest_time_template.format("NOT is_source"),
    )
    shifts_df = (
        ManifestRowJoiner(manifest, dataset.rows)
        .both("table_id", "row_id", "is_source", "audit_time")
        .groupBy("table_id", "row_id")
        .agg(*parse_exprs(f"{shift_expr} AS shift"))
        .filter("shift IS NOT NULL")
        .groupBy("table_id", "shift")
        .count()
        .groupBy("table_id")
        .agg(
            *parse_exprs(
                "max_by(shift, count) / 1000000 AS shift_seconds",
                "max(count) AS shifted_keys",
                "sum(count) AS compared_keys",
            )
        )
        .filter(
            "shift_seconds <> 0 AND shifted_keys * 2 > compared_keys AND shifted_keys > 1"
        )
    )
    return manifest.label(shifts_df).select(
        *TABLE_KEY, "shift_seconds", "shifted_keys", "compared_keys"
    )
