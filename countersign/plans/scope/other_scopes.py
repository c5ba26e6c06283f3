"""Count reconciliation with alternative scopes: full load, custom audit expression and origin tag."""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs
from countersign.functions.scopes import not_deleted
from countersign.functions.verdicts import DIFF_COUNT, RECON_STATUS
from countersign.operators.counts import (
    SIDE_COUNTS,
    nullify_unreadable_counts,
    count_rows_by_table,
)
from countersign.operators.manifest import (
    TABLE_KEY,
    load_checkpointed_manifest,
    load_manifest,
)
from countersign.operators.resolve import with_catalog_flags
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset
from countersign.sources.schemas import Side


def reconcile_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare full table counts after a load or reload, including rows with a null audit value."""
    dataset = Dataset(spark, data_dir)
    counts = count_rows_by_table(
        ManifestRowJoiner(load_manifest(dataset), dataset.rows, audit_times=False),
        "true",
    )
    return (
        with_catalog_flags(counts, dataset.table("table_catalog"))
        .selectExpr(
            *TABLE_KEY,
            "route",
            "IF(source_exists, source_count, NULL) AS source_count",
            "IF(target_exists, target_count, NULL) AS target_count",
        )
        .selectExpr(
            "*",
            DIFF_COUNT,
            "try_divide(target_count, source_count) AS loaded_share",
            RECON_STATUS,
        )
    )


def reconcile_by_audit_expression(
    spark: SparkSession,
    data_dir: str,
    expression: str = "coalesce(updated_at, created_at)",
) -> DataFrame:
    """Reconcile tables whose audit column is ``updated_at``, using ``expression`` instead of that column.

    The default also includes rows that were never updated; ``gained_rows`` counts them in the source.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_checkpointed_manifest(dataset, "audit_field = 'updated_at'")
    counts = (
        ManifestRowJoiner(manifest, dataset.rows, audit_expression=expression)
        .both(
            "table_id",
            "is_source",
            "in_scope",
            "is_source AND updated_at IS NULL AS gained",
        )
        .filter("in_scope")
        .groupBy("table_id")
        .agg(*parse_exprs(*SIDE_COUNTS, "count_if(gained) AS gained_rows"))
    )
    return nullify_unreadable_counts(
        manifest.complete(counts), dataset.table("table_catalog")
    ).selectExpr(
        *TABLE_KEY,
        "source_count",
        "target_count",
        "IF(source_error IS NULL, gained_rows, NULL) AS gained_rows",
        DIFF_COUNT,
        RECON_STATUS,
    )


def reconcile_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each origin tag in a shared replica against the sources configured with that tag.

    Tags that match no source, such as misspelled ones, are reported as UNCLAIMED.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_manifest(dataset, "origin_filter")
    target_key = ["target_schema", "target_table"]

    source_rows = ManifestRowJoiner(manifest, dataset.rows, audit_times=False).source(
        "table_id"
    )
    source_counts = (
        manifest.complete(source_rows.groupBy("table_id").count())
        .filter("origin IS NOT NULL")
        .selectExpr(
            *target_key,
            "origin AS dsn",
            "1 AS claims",
            "count AS sent",
            "0 AS received",
        )
    )

    tag_counts = (
        manifest.narrow(dataset.rows(Side.DATABASE), Side.DATABASE)
        .groupBy(
            *parse_exprs("schema_name AS target_schema", "table_name AS target_table"),
            "dsn",
        )
        .agg(
            *parse_exprs(
                "count(*) AS all_rows",
                f"count_if({not_deleted('delete_marker')}) AS kept_rows",
            )
        )
    )
    targets = manifest.tables.groupBy(target_key).agg(
        *parse_exprs("count(delete_column) > 0 AS filtered")
    )
    target_counts = tag_counts.join(targets, target_key).selectExpr(
        *target_key,
        "coalesce(dsn, '') AS dsn",
        "0 AS claims",
        "0 AS sent",
        "IF(filtered, kept_rows, all_rows) AS received",
    )

    total_exprs = (
        "sum(claims) AS claims",
        "sum(sent) AS source_count",
        "sum(received) AS target_count",
    )
    return (
        source_counts.unionByName(target_counts)
        .groupBy(*target_key, "dsn")
        .agg(*parse_exprs(*total_exprs))
        .selectExpr(
            "*",
            """CASE
                WHEN claims = 0 THEN 'UNCLAIMED'
                WHEN source_count = target_count THEN 'PASSED'
                ELSE 'FAILED'
            END AS origin_status""",
        )
    )
