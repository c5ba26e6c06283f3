"""Maintenance jobs that load or correct the audit log, or rebuild the control table from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from countersign.functions.expressions import parse_exprs
from countersign.functions.verdicts import (
    DIFF_COUNT,
    JOB_STATUS,
    RECON_STATUS,
    RESULT_COLUMNS,
)
from countersign.operators.history import (
    CHECK_GROUPING,
    CHECK_KEY,
    PRECEDENCE,
    PROJECT,
    check_records,
    past_checks,
    past_runs,
)
from countersign.operators.resolve import normalize_project_settings
from countersign.sources.estate import Dataset
from countersign.sources.schemas import AUDIT_SCHEMA, CONTROL_SCHEMA, INT
from countersign.stores.append_once import ParquetLog, validate_schema
from countersign.stores.scratch import materialize, new_scratch_dir
from countersign.stores.state import build_dataset_state_store
from countersign.stores.versioned import publish

DELIVERED_AUDIT_SCHEMA = StructType([*AUDIT_SCHEMA, StructField("delivery_no", INT)])

# Checks are hashed into a fixed number of buckets so the bucket list can be broadcast at any log size.
CHECK_BUCKETS = 2**20

_CHECK_KEY_HASH = f"xxhash64({', '.join(CHECK_KEY)})"
_PASSTHROUGH_COLUMNS = [
    name
    for name in AUDIT_SCHEMA.names
    if name not in ("diff_count", "job_status", "recon_status")
]


def append_audit_batch(
    batch_df: DataFrame, delivery_no: int, table_dir: str
) -> DataFrame:
    """Append records with a new ``recon_id`` to the audit table in ``table_dir`` and return the table.

    Batches may overlap or be retried. Each batch is deduplicated by id, keeping the record with the
    highest counts, and tagged with ``delivery_no``. A batch with a different schema is rejected.

    New ids are computed from the id column alone and materialized, so Spark knows their size and a
    retry shuffles no full records.
    """
    validate_schema(batch_df, AUDIT_SCHEMA)
    table = ParquetLog(
        batch_df.sparkSession, table_dir, DELIVERED_AUDIT_SCHEMA, ["recon_id"]
    )
    if table.exists():
        batch_ids_df = batch_df.select(table.key)
        existing_ids_df = (
            table.read().select(table.key).join(batch_ids_df, table.key, "left_semi")
        )
        new_ids_df = materialize(
            batch_ids_df.distinct()
            .join(existing_ids_df, table.key, "left_anti")
            .toDF("new_id"),
            "new-ids",
        )
        # Wrap the join key in an array. Otherwise the join would share its shuffle with the
        # deduplication, and Spark could not split the partition of a skewed id.
        batch_df = batch_df.join(
            new_ids_df, parse_exprs("array(recon_id) = array(new_id)"), "left_semi"
        )
    table.insert(_deduplicate_batch(batch_df, delivery_no))
    return table.read()


def regrade_audit_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a corrected audit log with one record per check and recomputed statuses.

    Records whose id does not identify a project are quarantined. Returns the result of each check,
    with its original record count in ``copies``.

    Full records are shuffled only if their bucket contains a duplicated check. All other records
    are already unique and are corrected without a shuffle.
    """
    work_dir = work_dir or new_scratch_dir(spark, "regrade")
    audit_df = Dataset(spark, data_dir).table("recon_audit")
    publish(
        audit_df.filter(f"{PROJECT} IS NULL").hint("rebalance"),
        f"{work_dir}/foreign_audit_records",
    )

    records_df = check_records(audit_df)
    duplicate_buckets_df = F.broadcast(
        materialize(_find_buckets_with_duplicates(records_df), "repeat-buckets")
    )
    bucket_condition = F.expr(f"pmod({_CHECK_KEY_HASH}, {CHECK_BUCKETS}) = bucket")
    deduplicated_df = materialize(
        _deduplicate_checks(
            records_df.join(duplicate_buckets_df, bucket_condition, "left_semi")
        ),
        "merged-checks",
    )
    unique_df = _recompute_statuses(
        records_df.join(duplicate_buckets_df, bucket_condition, "left_anti").select(
            _PASSTHROUGH_COLUMNS
        )
    )
    published_df = publish(
        unique_df.select(AUDIT_SCHEMA.names).union(
            deduplicated_df.select(AUDIT_SCHEMA.names)
        ),
        f"{work_dir}/regraded_audit",
    )
    return (
        check_records(published_df)
        .join(duplicate_buckets_df, bucket_condition, "left_anti")
        .selectExpr(*CHECK_KEY, "1L AS copies", *RESULT_COLUMNS)
        .union(deduplicated_df.select(*CHECK_KEY, "copies", *RESULT_COLUMNS))
    )


def restore_control_from_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each project's highest fully counted checkpoint into the control table.

    Checkpoints never move backwards, and the other columns of existing rows are preserved.
    """
    dataset = Dataset(spark, data_dir)
    control = build_dataset_state_store(dataset, work_dir).control
    projects_df = normalize_project_settings(dataset.table("recon_projects"))
    max_checkpoints_df = (
        past_runs(past_checks(dataset.table("recon_audit")))
        .filter("fully_counted AND checkpoint_value IS NOT NULL")
        .groupBy("task_name")
        .agg(*parse_exprs("max(checkpoint_value) AS reached"))
        .join(
            projects_df.selectExpr("task_name", "db_type", "audit_col_type AS label"),
            "task_name",
        )
    )
    merged_df = (
        control.read()
        .selectExpr("*", "true AS stored")
        .join(max_checkpoints_df, "task_name", "full")
        .selectExpr(
            "task_name",
            """CASE
                WHEN stored IS NULL THEN 'INSERTED'
                WHEN greatest(last_upd_value, reached) <=> last_upd_value THEN 'KEPT'
                ELSE 'UPDATED'
            END AS action""",
            "last_upd_value AS previous_value",
            "greatest(last_upd_value, reached) AS last_upd_value",
            "recon_datetime",
            "IF(stored, source_db_type, db_type) AS source_db_type",
            "IF(stored, audit_col_type, label) AS audit_col_type",
        )
    )
    merged_df = materialize(merged_df, "restored-control")
    if not merged_df.filter("action <> 'KEPT'").isEmpty():
        control.table.publish(merged_df.select(CONTROL_SCHEMA.names), "restored")
    return merged_df.select("task_name", "action", "previous_value", "last_upd_value")


def _find_buckets_with_duplicates(records_df: DataFrame) -> DataFrame:
    """Return each ``bucket`` that may contain duplicate records of a check. Only hashes are shuffled."""
    duplicate_hashes_df = (
        records_df.groupBy(F.expr(f"{_CHECK_KEY_HASH} AS check_hash"))
        .count()
        .filter("count > 1")
    )
    return duplicate_hashes_df.selectExpr(
        f"pmod(check_hash, {CHECK_BUCKETS}) AS bucket"
    ).distinct()


def _deduplicate_checks(records_df: DataFrame) -> DataFrame:
    """Keep the highest-precedence record of each check and recompute its statuses.

    ``copies`` is the check's original record count, or 1 if it has no start time.
    """
    value_columns = ", ".join(
        name
        for name in _PASSTHROUGH_COLUMNS
        if name not in ("job_started_at", "source_table")
    )
    top_record_expr = f"max_by(struct({value_columns}), struct({PRECEDENCE})) AS held"
    checks_df = records_df.groupBy(CHECK_GROUPING).agg(
        *parse_exprs(top_record_expr, "greatest(count(job_started_at), 1) AS copies")
    )
    return _recompute_statuses(
        checks_df.selectExpr(
            *CHECK_KEY, "copies", "table_name AS source_table", "held.*"
        )
    )


def _recompute_statuses(records_df: DataFrame) -> DataFrame:
    remark_expr = "nullif(remark, 'NULL') AS remark"
    return records_df.selectExpr(
        "* EXCEPT (remark)", remark_expr, DIFF_COUNT, JOB_STATUS, RECON_STATUS
    )


def _deduplicate_batch(batch_df: DataFrame, delivery_no: int) -> DataFrame:
    value_columns = ", ".join(name for name in AUDIT_SCHEMA.names if name != "recon_id")
    return (
        batch_df.groupBy("recon_id")
        .agg(
            *parse_exprs(
                f"max_by(struct({value_columns}), struct(target_count, source_count)) AS record"
            )
        )
        .selectExpr("recon_id", "record.*", f"{delivery_no} AS delivery_no")
    )
