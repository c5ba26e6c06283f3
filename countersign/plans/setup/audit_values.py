"""Data quality checks for audit columns. Checkpoint filters miss rows with invalid audit values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from countersign.defaults import RUN_TIME
from countersign.functions.expressions import parse_exprs, literal
from countersign.functions.times import parse_day_number
from countersign.operators.manifest import TABLE_KEY, HAS_AUDIT_FIELD, load_manifest
from countersign.operators.resolve import AUDIT_FIELDS
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset
from countersign.stores.scratch import new_scratch_dir
from countersign.stores.versioned import publish


def audit_column_fitness(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Profile each source table's candidate audit columns and flag those with the most usable rows.

    Rows are pre-aggregated by timestamp to distribute the exact distinct count across all tasks.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_manifest(dataset)
    candidate_exprs = (
        parse_day_number(f) if f == "changed_ymd" else f for f in AUDIT_FIELDS
    )
    profiles_df = (
        ManifestRowJoiner(manifest, dataset.rows, audit_times=False)
        .source(
            "table_id",
            f"posexplode(array({', '.join(candidate_exprs)})) AS (field_no, value)",
        )
        .groupBy(
            "table_id",
            "field_no",
            *parse_exprs(f"IF(value <= {literal(run_time)}, value, NULL) AS time"),
        )
        .count()
        .groupBy("table_id", "field_no")
        .agg(
            *parse_exprs(
                "sum(count) AS all_rows",
                "sum(count) FILTER (WHERE time IS NOT NULL) AS usable_rows",
                "count(time) AS distinct_times",
                "min(time) AS earliest_time",
                "max(time) AS latest_time",
            )
        )
    )
    field_literals = ", ".join(map(literal, AUDIT_FIELDS))
    return (
        manifest.tables.selectExpr(
            "*", f"posexplode(array({field_literals})) AS (field_no, column_name)"
        )
        .join(profiles_df, ["table_id", "field_no"], "left")
        .fillna(0, ["all_rows", "usable_rows", "distinct_times"])
        .selectExpr(
            *TABLE_KEY,
            "column_name",
            "all_rows",
            "usable_rows",
            "distinct_times",
            "earliest_time",
            "latest_time",
            "column_name <=> audit_field AS is_configured",
            "usable_rows > 0 AND usable_rows = max(usable_rows) OVER (PARTITION BY table_id) AS is_best",
        )
    )


def quarantine_bad_audit_values(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Quarantine full records whose audit value is missing, malformed or later than ``run_time``.

    Checkpoint counts silently skip these rows or assign them to the wrong window. The result identifies
    each quarantined row and includes the ``raw_value`` for malformed ones.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = work_dir or new_scratch_dir(spark, "quarantine")
    string_exprs = {
        "created_at": "coalesce(created_text, string(created_at))",
        "updated_at": "coalesce(updated_text, string(updated_at))",
        "changed_ymd": "string(changed_ymd)",
    }
    when_clauses = " ".join(
        f"WHEN '{field}' THEN {expr}" for field, expr in string_exprs.items()
    )
    raw_value_expr = f"CASE audit_field {when_clauses} END"
    rows_df = ManifestRowJoiner(
        load_manifest(dataset, HAS_AUDIT_FIELD), dataset.rows
    ).both(
        *TABLE_KEY,
        "IF(is_source, 'SOURCE', 'TARGET') AS side",
        f"""CASE
            WHEN audit_time IS NOT NULL THEN 'FUTURE'
            WHEN {raw_value_expr} IS NULL THEN 'MISSING'
            ELSE 'MALFORMED'
        END AS reason""",
        f"IF(audit_time IS NULL, {raw_value_expr}, NULL) AS raw_value",
        "audit_time",
        "row_id",
        "stored_schema",
        "stored_table",
        *(f"{expr} AS {field}" for field, expr in string_exprs.items()),
        "dsn",
        "delete_marker",
        "loaded_at",
        "payload",
    )
    invalid_df = rows_df.filter(
        f"audit_time IS NULL OR audit_time > {literal(run_time)}"
    )
    quarantine_df = publish(
        invalid_df.hint("rebalance"), f"{work_dir}/bad_audit_values"
    )
    return quarantine_df.select(*TABLE_KEY, "side", "row_id", "reason", "raw_value")
