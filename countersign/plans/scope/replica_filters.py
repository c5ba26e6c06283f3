"""Report which replica rows a target count includes and which filters exclude the rest."""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_aliased_exprs
from countersign.operators.manifest import TABLE_KEY, load_checkpointed_manifest
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset
from countersign.sources.schemas import Side
from countersign.stores.exports import export_by_project
from countersign.stores.scratch import new_scratch_dir


def target_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each database replica's rows by the first filter that excludes them, if any.

    The categories sum to ``all_rows``. Useful when a target count is lower than the table's size
    suggests.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_checkpointed_manifest(dataset, f"target_side = '{Side.DATABASE}'")
    category_predicates = {
        "all_rows": "true",
        "other_origin_rows": "NOT from_origin",
        "deleted_rows": "from_origin AND NOT not_deleted AND has_marker",
        "null_marker_rows": "from_origin AND NOT not_deleted AND NOT has_marker",
        "out_of_scope_rows": "from_origin AND not_deleted AND NOT in_scope",
        "counted_rows": "from_origin AND not_deleted AND in_scope",
    }
    flag_exprs = (
        "from_origin",
        "not_deleted",
        "delete_marker IS NOT NULL AS has_marker",
        "in_scope",
    )
    counts = (
        ManifestRowJoiner(manifest, dataset.rows)
        .target("table_id", *flag_exprs, live_only=False)
        .groupBy("table_id")
        .agg(*parse_aliased_exprs(category_predicates, "count_if({})"))
    )
    return manifest.complete(counts).select(*TABLE_KEY, *category_predicates)


def export_counted_target_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the replica rows included in each target count, without shuffling them."""
    dataset = Dataset(spark, data_dir)
    work_dir = work_dir or new_scratch_dir(spark, "export")
    target_rows = ManifestRowJoiner(
        load_checkpointed_manifest(dataset), dataset.rows
    ).target(
        *TABLE_KEY, "route", "row_id", "audit_time", "loaded_at", "payload", "in_scope"
    )
    counted_rows = target_rows.filter("in_scope").drop("in_scope")
    return export_by_project(counted_rows, f"{work_dir}/counted_target_rows")
