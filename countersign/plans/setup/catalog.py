"""Catalog statistics and reconciliation coverage checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs, is_in
from countersign.functions.times import NULL_TIMESTAMP
from countersign.operators.resolve import normalize_project_settings, resolve_tables
from countersign.sources.estate import Dataset
from countersign.sources.schemas import Side

CATALOG_KEY = ["side", "schema_name", "table_name"]


def get_catalog_table_stats(dataset: Dataset, *sides: Side) -> DataFrame:
    """Return ``row_count`` and ``last_loaded_at`` for each catalog table on the given sides."""
    side_dfs = (
        dataset.rows(side).selectExpr(
            f"'{side}' AS side",
            "schema_name",
            "table_name",
            f"{NULL_TIMESTAMP if side is Side.SOURCE else 'loaded_at'} AS loaded_at",
        )
        for side in sides
    )
    agg_exprs = ("count(*) AS row_count", "max(loaded_at) AS last_loaded_at")
    stats_df = reduce(
        DataFrame.unionByName,
        (df.groupBy(CATALOG_KEY).agg(*parse_exprs(*agg_exprs)) for df in side_dfs),
    )
    catalog_df = dataset.table("table_catalog").filter(is_in("side", sides)).distinct()
    return catalog_df.join(stats_df, CATALOG_KEY, "left").fillna(0, ["row_count"])


def unlisted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog tables that are not a configured source or target, with their row counts.

    These tables are never reconciled. Names are matched exactly, so the result includes tables listed
    in the wrong case, as well as copies in the unused lake zone.
    """
    dataset = Dataset(spark, data_dir)
    settings = dataset.settings()
    configured_df = resolve_tables(
        normalize_project_settings(settings.recon_projects), settings
    ).selectExpr(
        f"""stack(2, '{Side.SOURCE}', source_schema, table_name,
                     target_side, target_schema, target_table) AS (side, schema_name, table_name)"""
    )
    return get_catalog_table_stats(dataset, *Side).join(
        configured_df, CATALOG_KEY, "left_anti"
    )


def compare_lake_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-table row counts between the two raw zones of each lake database that has both.

    Run this before switching a project between zones. A count is null if the table is missing from
    that zone.
    """
    zone_tables_df = (
        get_catalog_table_stats(Dataset(spark, data_dir), Side.LAKE)
        .filter("endswith(schema_name, '_RAW') OR endswith(schema_name, '_RAW_ATT')")
        .selectExpr(
            r"regexp_replace(schema_name, r'_RAW(_ATT)?\z', '') AS db_name",
            "table_name",
            "endswith(schema_name, '_RAW') AS in_first",
            "row_count",
        )
    )
    return (
        zone_tables_df.groupBy("db_name", "table_name")
        .agg(
            *parse_exprs(
                "max(row_count) FILTER (WHERE in_first) AS first_count",
                "max(row_count) FILTER (WHERE NOT in_first) AS second_count",
            )
        )
        .selectExpr(
            "*",
            """CASE
                WHEN second_count IS NULL THEN 'ONLY_FIRST'
                WHEN first_count IS NULL THEN 'ONLY_SECOND'
                WHEN first_count = second_count THEN 'EQUAL'
                ELSE 'DIFFERENT'
            END AS zone_status""",
            """count(first_count) OVER (PARTITION BY db_name) > 0
               AND count(second_count) OVER (PARTITION BY db_name) > 0 AS has_both_zones""",
        )
        .filter("has_both_zones")
        .drop("has_both_zones")
    )
