"""Repair mismatched keys in copies of the replicas and verify the result with a recount."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from countersign.defaults import RUN_TIME
from countersign.functions.digests import sides_differ
from countersign.functions.expressions import (
    cast_to_schema,
    parse_exprs,
    literal,
    parse_aliased_exprs,
)
from countersign.functions.scopes import matches_origin, not_deleted
from countersign.operators.content import (
    CONTENT_EXPRS,
    CONTENT_COLUMNS,
    build_edited_row_reader,
    load_repairable_manifest,
)
from countersign.operators.counts import NET_COUNT, SIDE_COUNTS, count_rows_by_table
from countersign.operators.manifest import TABLE_KEY, Manifest
from countersign.operators.rows import ManifestRowJoiner, RowReader
from countersign.session import run_concurrently
from countersign.sources.estate import Dataset
from countersign.sources.schemas import (
    BIGINT,
    REPLICA_SIDES,
    ROW_TABLES,
    TABLE_SCHEMAS,
    TEXT,
    Side,
    schema,
)
from countersign.stores.scratch import materialize, new_scratch_dir
from countersign.stores.versioned import VersionedTable

INSERT_MARKER = "I"
REPAIR_REPORT_SCHEMA = schema(
    task_name=TEXT,
    table_name=TEXT,
    repaired_keys=BIGINT,
    removed_rows=BIGINT,
    added_rows=BIGINT,
    source_count=BIGINT,
    count_before=BIGINT,
    count_after=BIGINT,
    recon_status=TEXT,
)

_COPIED_COLUMNS = [
    name
    for name in TABLE_SCHEMAS[ROW_TABLES[Side.SOURCE]].names
    if name not in ("schema_name", "table_name")
]


def repair_replicas(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Write repaired copies of both replicas and report each table's repairs and recount.

    A key that is in scope on either side is repaired if its source rows and live replica rows differ in content.
    Those replica rows are replaced by the source rows, with ``loaded_at`` set to ``run_time``. All other rows are
    unchanged, as are tables whose rows cannot be distinguished from another table's. The recount can still fail
    if the source and target cutoff rules differ.

    The repair is atomic: the report references the copies and is committed last. The next repair in the same
    ``work_dir`` starts from the result of ``get_repaired_replicas``.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = work_dir or new_scratch_dir(spark, "repairs")
    manifest = load_repairable_manifest(dataset)
    previous_replicas = get_repaired_replicas(spark, work_dir)
    read_replica = (
        previous_replicas.rows
        if previous_replicas
        else build_edited_row_reader(dataset)
    )

    def read_rows(side: Side) -> DataFrame:
        return dataset.rows(side) if side is Side.SOURCE else read_replica(side)

    keys = materialize(
        _find_mismatched_keys(ManifestRowJoiner(manifest, read_rows)), "differing-keys"
    )
    repair_id = uuid.uuid4().hex
    inserts_df = materialize(
        _get_rows_to_insert(manifest, read_rows, keys), "added-rows"
    )
    repaired_replicas = Dataset(spark, f"{work_dir}/replicas-{repair_id}")

    def write_replica(side: Side) -> None:
        repaired_df = _repair_replica(
            manifest, read_rows, keys, inserts_df, side, run_time
        )
        repaired_df.write.parquet(
            f"{repaired_replicas.folder}/{ROW_TABLES[side]}.parquet"
        )

    run_concurrently(spark, write_replica, REPLICA_SIDES)
    report_table = _get_report_table(spark, work_dir)
    return report_table.read(
        report_table.publish(
            _report(manifest, read_rows, keys, repaired_replicas), repair_id
        )
    )


def get_repaired_replicas(spark: SparkSession, work_dir: str) -> Dataset | None:
    """Return the dataset with both replicas from the last completed repair, or None if there is none."""
    latest_version = _get_report_table(spark, work_dir).latest()
    return latest_version and Dataset(
        spark, f"{work_dir}/replicas-{latest_version.label}"
    )


def _get_report_table(spark: SparkSession, work_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{work_dir}/repairs", REPAIR_REPORT_SCHEMA)


def _find_mismatched_keys(joiner: ManifestRowJoiner) -> DataFrame:
    """Find in-scope keys with a content mismatch (``differs``) or an in-scope row count mismatch (``shortfall``).

    ``shortfall`` is negative if the replica has extra rows. It can be nonzero even for identical rows if the
    source and target cutoff rules differ. Payloads are hashed during the scan, and each key's rows are
    partially aggregated before the shuffle.
    """
    columns = ("table_id", "row_id", "is_source", "in_scope", *CONTENT_COLUMNS)
    # Null for a key that is out of scope on both sides.
    shortfall_expr = f"{NET_COUNT} FILTER (WHERE in_scope)"
    differs_expr = f"{shortfall_expr} IS NOT NULL AND {sides_differ(CONTENT_EXPRS)}"
    return (
        joiner.source(*columns)
        .union(joiner.target(*columns))
        .groupBy("table_id", "row_id")
        .agg(
            *parse_exprs(
                *SIDE_COUNTS,
                f"{shortfall_expr} AS shortfall",
                f"{differs_expr} AS differs",
            )
        )
        .filter("differs OR shortfall <> 0")
    )


def _get_rows_to_insert(
    manifest: Manifest, read_rows: RowReader, keys: DataFrame
) -> DataFrame:
    """Return the source rows of the keys to repair, using one scan for both replicas.

    Table names are left out of the join, which uses ``table_id`` instead.
    """
    source_df = ManifestRowJoiner(manifest, read_rows, audit_times=False).source(
        "table_id", *_COPIED_COLUMNS
    )
    return source_df.join(keys.filter("differs"), ["table_id", "row_id"], "left_semi")


def _repair_replica(
    manifest: Manifest,
    read_rows: RowReader,
    keys: DataFrame,
    inserts_df: DataFrame,
    side: Side,
    run_time: datetime,
) -> DataFrame:
    """Return one replica with the live rows of mismatched keys replaced by their source rows.

    The keys are materialized before the join, so Spark broadcasts a small key set and otherwise
    splits skewed partitions.
    """
    side_filter = f"target_side = '{side}'"
    replaced_keys_df = manifest.label(keys.filter("differs")).filter(side_filter)
    replaced_keys_df = replaced_keys_df.selectExpr(
        "target_schema",
        "target_table",
        "row_id AS key",
        "origin_filter",
        "origin",
        "delete_column",
    )
    join_conditions = [
        "schema_name = target_schema",
        "table_name = target_table",
        "row_id = key",
    ]
    if side is Side.DATABASE:
        join_conditions.append(
            f"NOT origin_filter OR {matches_origin('dsn', 'origin')}"
        )
        join_conditions.append(
            f"delete_column IS NULL OR {not_deleted('delete_marker')}"
        )
    unchanged_df = read_rows(side).join(
        materialize(replaced_keys_df, "replaced-keys"),
        parse_exprs(*join_conditions),
        "left_anti",
    )

    replacements_df = manifest.label(inserts_df).filter(side_filter)
    replacements_df = replacements_df.selectExpr(
        *_COPIED_COLUMNS,
        "target_schema AS schema_name",
        "target_table AS table_name",
        "origin AS dsn",
        f"'{INSERT_MARKER}' AS delete_marker",
        f"{literal(run_time)} AS loaded_at",
    )
    return unchanged_df.unionByName(
        replacements_df.selectExpr(*cast_to_schema(TABLE_SCHEMAS[ROW_TABLES[side]]))
    )


def _report(
    manifest: Manifest,
    read_rows: RowReader,
    keys: DataFrame,
    repaired_replicas: Dataset,
) -> DataFrame:
    """Build the per-table repair report by recounting the repaired replicas.

    The original replicas are not rescanned: their count is the source count minus the total ``shortfall``.
    """

    def read_repaired(side: Side) -> DataFrame:
        return read_rows(side) if side is Side.SOURCE else repaired_replicas.rows(side)

    repair_metrics = {
        "repaired_keys": "count(*)",
        "removed_rows": "sum(target_count)",
        "added_rows": "sum(source_count)",
    }
    agg_exprs = [
        *parse_aliased_exprs(repair_metrics, "{} FILTER (WHERE differs)"),
        *parse_exprs("sum(shortfall) AS shortfall"),
    ]
    return (
        count_rows_by_table(ManifestRowJoiner(manifest, read_repaired))
        .join(keys.groupBy("table_id").agg(*agg_exprs), "table_id", "left")
        .fillna(0, [*repair_metrics, "shortfall"])
        .selectExpr(
            *TABLE_KEY,
            *repair_metrics,
            "source_count",
            "source_count - shortfall AS count_before",
            "target_count AS count_after",
            "IF(target_count = source_count, 'PASSED', 'FAILED') AS recon_status",
        )
    )
