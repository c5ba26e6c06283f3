"""Resolve manually maintained settings into one row per listed table, with its audit column, route and target."""

from functools import reduce

from pyspark.sql import DataFrame

from countersign import defaults
from countersign.functions.expressions import (
    parse_exprs,
    normalize_keyword,
    is_in,
    trim_to_null,
)
from countersign.functions.scopes import CutoffPrecision
from countersign.functions.times import MINUTES_PER_DAY
from countersign.sources.schemas import Side
from countersign.sources.settings import Settings

# Source and target system names used in the settings. HIVE refers to the data lake.
SOURCE_SYSTEMS = ("ORACLE", "SQLSERVER", "MYSQL", "AS400DB2", "TERADATA")
DATABASE_TARGETS = ("ORACLE", "SQLSERVER", "AZURE_SQLDB")
LAKE_TARGET = "HIVE"

# The columns of the stacked row tables that can serve as an audit column.
AUDIT_FIELDS = ("created_at", "updated_at", "changed_ymd")


def normalize_project_settings(projects_df: DataFrame) -> DataFrame:
    """Normalize each project's settings and derive its lake schema, cutoff precision and step size."""
    source_system = normalize_keyword(trim_to_null("db_type"))
    zone_suffix = f"IF({trim_to_null('db_name_att')} IS NULL, '_RAW', '_RAW_ATT')"
    return projects_df.selectExpr(
        "task_name",
        f"{trim_to_null('db_type')} AS db_type",
        f"{source_system} AS source_system",
        f"{trim_to_null('schema_name')} AS source_schema",
        f"{trim_to_null('audit_col_type')} AS audit_col_type",
        f"{normalize_keyword(trim_to_null('target_type'))} AS target_type",
        f"{trim_to_null('db_name')} AS lake_db",
        f"concat({trim_to_null('db_name')}, {zone_suffix}) AS lake_schema",
        f"{trim_to_null('target_schema')} AS database_schema",
        f"{trim_to_null('tbl_nm_prefix')} AS name_prefix",
        f"{trim_to_null('tbl_nm_suffix')} AS name_suffix",
        f"{trim_to_null('delete_column_name')} AS delete_column",
        f"{trim_to_null('enable_dsn')} <=> 'Y' AS origin_filter",
        f"{trim_to_null('dsn_condition')} AS origin",
        f"IF({source_system} = 'TERADATA', '{CutoffPrecision.DAY}', '{CutoffPrecision.EXACT}') AS source_cutoff",
        f"""CASE
            WHEN {source_system} = 'AS400DB2' THEN {MINUTES_PER_DAY}
            WHEN frequency_mins >= 1 THEN frequency_mins
            ELSE {defaults.STEP_MINS}
        END AS step_mins""",
    )


def get_listed_tables(settings: Settings) -> DataFrame:
    """Return each distinct listed table with its ``audit_column``, ``mapped_name`` and ``mapped_route``.

    The table list and its three lookups share a key, so one aggregation over their union replaces
    three joins. For duplicate keys, the highest ``line_no`` takes precedence, even if its value is blank.
    """
    sources_by_kind = {
        "listed": (settings.table_lists, "table_name"),
        "audit_column": (settings.audit_column_map, "audit_column"),
        "mapped_name": (settings.target_name_map, "target_table"),
        "mapped_route": (settings.route_map, "target_system"),
    }
    entry_dfs = (
        df.selectExpr(
            "task_name",
            f"{trim_to_null('table_name')} AS table_name",
            "line_no",
            f"'{kind}' AS kind",
            f"{trim_to_null(value_col)} AS value",
        )
        for kind, (df, value_col) in sources_by_kind.items()
    )
    last_value_exprs = (
        f"max_by(value, line_no) FILTER (WHERE kind = '{k}') AS {k}"
        for k in sources_by_kind
    )
    return (
        reduce(DataFrame.unionByName, entry_dfs)
        .groupBy("task_name", "table_name")
        .agg(*parse_exprs(*last_value_exprs))
        .filter("listed IS NOT NULL")
    )


def route_targets(tables_df: DataFrame) -> DataFrame:
    """Add each table's ``route`` and the ``route_setting`` it was derived from.

    The route lookup only applies to projects configured with multiple target systems.
    """
    return tables_df.selectExpr(
        "*",
        f"IF(contains(target_type, ','), {normalize_keyword('mapped_route')}, target_type) AS route_setting",
        f"""CASE
            WHEN route_setting = 'AZURE_SQLDB' THEN 'SQLSERVER'
            WHEN {is_in("route_setting", DATABASE_TARGETS)} THEN route_setting
            ELSE '{LAKE_TARGET}'
        END AS route""",
    )


def resolve_tables(projects_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per listed table for ``projects_df``, the output of ``normalize_project_settings``.

    Database targets use the table name prefix (or the suffix if there is no prefix) and the origin and
    delete filters. Lake targets use none of these, and compare timestamps at second precision.
    """
    is_lake = f"route = '{LAKE_TARGET}'"
    base_name = "coalesce(mapped_name, table_name)"
    affixed_name = f"coalesce(concat(name_prefix, {base_name}), concat({base_name}, name_suffix), {base_name})"
    when_clauses = " ".join(
        f"WHEN '{field.upper()}' THEN '{field}'" for field in AUDIT_FIELDS
    )
    return route_targets(
        get_listed_tables(settings).join(projects_df, "task_name")
    ).selectExpr(
        """* EXCEPT (listed, mapped_name, mapped_route, lake_schema, database_schema,
                     name_prefix, name_suffix, origin_filter, delete_column)""",
        f"CASE {normalize_keyword('audit_column')} {when_clauses} END AS audit_field",
        f"IF({is_lake}, '{Side.LAKE}', '{Side.DATABASE}') AS target_side",
        f"IF({is_lake}, lake_schema, database_schema) AS target_schema",
        f"IF({is_lake}, {base_name}, {affixed_name}) AS target_table",
        f"IF({is_lake}, '{CutoffPrecision.SECOND}', source_cutoff) AS target_cutoff",
        f"IF({is_lake}, false, origin_filter) AS origin_filter",
        f"IF({is_lake}, NULL, delete_column) AS delete_column",
    )


def with_catalog_flags(tables_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add ``source_exists`` and ``target_exists``, indicating whether each side's table is in the catalog."""
    entries_df = catalog_df.selectExpr(
        "array(side, schema_name, table_name) AS entry"
    ).distinct()
    join_keys = {
        "source_exists": f"array('{Side.SOURCE}', source_schema, table_name)",
        "target_exists": "array(target_side, target_schema, target_table)",
    }
    for flag, join_key in join_keys.items():
        joined_df = tables_df.join(
            entries_df, parse_exprs(f"entry = {join_key}"), "left"
        )
        tables_df = joined_df.selectExpr(
            "* EXCEPT (entry)", f"entry IS NOT NULL AS {flag}"
        )
    return tables_df
