"""Read row content and select the replicas that can be repaired without affecting another table's rows."""

from pyspark.sql import DataFrame

from countersign.functions.expressions import parse_exprs
from countersign.functions.times import parse_timestamp
from countersign.operators.checkpoints import HAS_CHECKPOINT, with_checkpoints
from countersign.operators.counts import HAS_UNKNOWN_AUDIT_COLUMN
from countersign.operators.manifest import Manifest
from countersign.operators.resolve import (
    normalize_project_settings,
    resolve_tables,
    with_catalog_flags,
)
from countersign.operators.rows import RowReader
from countersign.sources.estate import Dataset
from countersign.sources.schemas import Side
from countersign.stores.scratch import materialize
from countersign.stores.state import read_current_control

# Non-key business columns, for ``ManifestRowJoiner``. The lake's timestamp strings are parsed into timestamps.
CONTENT_EXPRS = {
    "created": f"coalesce(created_at, {parse_timestamp('created_text')})",
    "updated": f"coalesce(updated_at, {parse_timestamp('updated_text')})",
    "changed_ymd": "changed_ymd",
    "payload": "payload",
}
CONTENT_COLUMNS = [f"{expr} AS {name}" for name, expr in CONTENT_EXPRS.items()]


def build_edited_row_reader(dataset: Dataset) -> RowReader:
    """Return a row reader that applies the latest ``replica_edits`` entry to each replica row's payload.

    The latest edits are materialized so that Spark knows their size and, when they are small enough,
    broadcasts them instead of shuffling the replica rows.
    """
    key_template = "struct(schema_name, table_name, row_id, {} AS dsn) AS edited"
    edits_df = dataset.table("replica_edits").groupBy(
        "side", *parse_exprs(key_template.format("dsn"))
    )
    edits_df = materialize(
        edits_df.agg(*parse_exprs("max_by(struct(payload), edit_id) AS edit")), "edits"
    )

    def read_edited_rows(side: Side) -> DataFrame:
        df = dataset.rows(side)
        if side is Side.SOURCE:
            return df
        keyed_df = df.selectExpr(
            "*", key_template.format("dsn" if side is Side.DATABASE else "string(NULL)")
        )
        joined_df = keyed_df.join(edits_df.filter(f"side = '{side}'"), "edited", "left")
        return joined_df.selectExpr(
            *df.columns[:-1], "IF(edit IS NULL, payload, edit.payload) AS payload"
        )

    return read_edited_rows


def load_repairable_manifest(dataset: Dataset) -> Manifest:
    """Load the listed tables that have a checkpoint and exclusively own their replica rows.

    Both sides must be readable, and an origin filter requires a non-null origin. A table that shares its
    target must filter on an origin that no other table with that target filters on.
    """
    settings = dataset.settings()
    projects_df = with_checkpoints(
        normalize_project_settings(settings.recon_projects),
        read_current_control(dataset),
    )
    tables_df = with_catalog_flags(
        resolve_tables(projects_df, settings), dataset.table("table_catalog")
    )
    is_unique_template = (
        "count(*) OVER (PARTITION BY target_side, target_schema, target_table{}) = 1"
    )
    has_unique_origin = (
        f"origin IS NOT NULL AND {is_unique_template.format(', origin_filter, origin')}"
    )
    tables_df = tables_df.selectExpr(
        "*",
        f"IF(origin_filter, {has_unique_origin}, {is_unique_template.format('')}) AS owns_rows",
    )
    is_readable = (
        f"source_exists AND target_exists AND NOT ({HAS_UNKNOWN_AUDIT_COLUMN})"
    )
    return Manifest.pin(
        tables_df.filter(f"{HAS_CHECKPOINT} AND {is_readable} AND owns_rows")
    )
