"""Replica repair exports: source rows to resend and surplus replica rows to delete."""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs
from countersign.operators.content import load_repairable_manifest
from countersign.operators.counts import SIDE_COUNTS
from countersign.operators.manifest import TABLE_KEY, load_checkpointed_manifest
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset
from countersign.stores.exports import export_by_project
from countersign.stores.scratch import materialize, new_scratch_dir


def find_rows_to_resend(joiner: ManifestRowJoiner) -> DataFrame:
    """Return the in-scope source rows that have no live replica row with the same key and audit time.

    ``action`` is INSERT if the key is absent from the replica, otherwise UPDATE.

    Missing versions are computed from keys and audit times only, then materialized so Spark knows
    their size. If there are few, Spark filters the scan without shuffling the payloads. If there are
    many, both joins read plain files, which lets adaptive query execution split skewed keys.
    """
    missing = materialize(_find_missing_versions(joiner), "replica-gaps")
    missing_versions = missing.filter("NOT whole_key").selectExpr(
        "table_id AS gap_table", "row_id AS gap_row", "audit_time AS gap_time"
    )
    missing_keys = missing.filter("whole_key").select("table_id", "row_id", "whole_key")
    join_condition = parse_exprs(
        "table_id = gap_table", "row_id = gap_row", "audit_time <=> gap_time"
    )
    return (
        joiner.source(
            "table_id", *TABLE_KEY, "row_id", "audit_time", "payload", "in_scope"
        )
        .filter("in_scope")
        .join(missing_versions, join_condition, "left_semi")
        .join(missing_keys, ["table_id", "row_id"], "left")
        .selectExpr(
            *TABLE_KEY,
            "row_id",
            "IF(whole_key, 'INSERT', 'UPDATE') AS action",
            "audit_time",
            "payload",
        )
    )


def export_resend_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the source rows to resend, partitioned by project.

    Rerunning overwrites the export. See ``find_rows_to_resend`` for how rows are selected.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = work_dir or new_scratch_dir(spark, "export")
    joiner = ManifestRowJoiner(load_checkpointed_manifest(dataset), dataset.rows)
    return export_by_project(
        find_rows_to_resend(joiner).hint("rebalance", "task_name"),
        f"{work_dir}/resend_rows",
    )


def export_surplus_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export, by project, the live replica rows to delete when applying ``export_resend_rows``.

    For each key and audit time counted in a replica, delete ``surplus_rows`` rows and retain ``keep_rows``.
    ``dsn`` is the origin tag the rows must match, if the project filters on one. ``kind`` is DUPLICATE if the
    source has that version, STALE if it has only the key, and ORPHAN otherwise.

    A stale row is retained if deleting it would leave its key with no rows, i.e. the source version is neither
    replicated nor due to be resent yet. Tables whose rows are indistinguishable from another table's are skipped.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = work_dir or new_scratch_dir(spark, "export")
    manifest = load_repairable_manifest(dataset)
    key = ["table_id", "row_id"]
    version_flags = (
        "any(is_source AND in_scope) AS wanted",
        "any(NOT is_source AND in_scope) AS counted",
    )
    versions = (
        ManifestRowJoiner(manifest, dataset.rows)
        .both(*key, "audit_time", "is_source", "in_scope")
        .groupBy(*key, "audit_time")
        .agg(*parse_exprs(*SIDE_COUNTS, *version_flags))
    )
    surplus = materialize(
        versions.filter("counted AND target_count > source_count"), "surplus-versions"
    )
    key_flags = (
        "any(source_count > 0) AS at_source",
        "any(wanted OR least(source_count, target_count) > 0) AS served",
    )
    keys = (
        versions.join(surplus, key, "left_semi")
        .groupBy(key)
        .agg(*parse_exprs(*key_flags))
    )
    deletes = manifest.label(
        surplus.join(materialize(keys, "surplus-keys"), key).filter(
            "served OR NOT at_source"
        )
    )
    deletes = deletes.selectExpr(
        *TABLE_KEY,
        "target_schema",
        "target_table",
        "IF(origin_filter, origin, NULL) AS dsn",
        "row_id",
        "audit_time",
        "CASE WHEN source_count > 0 THEN 'DUPLICATE' WHEN at_source THEN 'STALE' ELSE 'ORPHAN' END AS kind",
        "target_count - source_count AS surplus_rows",
        "source_count AS keep_rows",
    )
    return export_by_project(
        deletes.hint("rebalance", "task_name"), f"{work_dir}/surplus_rows"
    )


def _find_missing_versions(joiner: ManifestRowJoiner) -> DataFrame:
    """Return the in-scope source versions missing from the replica; ``whole_key`` rows mark missing keys."""
    version_key = ["table_id", "row_id", "audit_time"]
    flag_exprs = ("is_source AND in_scope AS wanted", "NOT is_source AS delivered")
    return (
        joiner.both(*version_key, *flag_exprs)
        .groupingSets([version_key, version_key[:2]], *version_key)
        .agg(
            *parse_exprs(
                "grouping(audit_time) = 1 AS whole_key",
                "any(wanted) AND NOT any(delivered) AS gap",
            )
        )
        .filter("gap")
        .drop("gap")
    )
