"""Count reconciliation at the row key level.

Source and target rows share one aggregation instead of being joined. Each task partially aggregates
its rows before the shuffle, so a heavily skewed key costs no more than any other.
"""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs
from countersign.operators.counts import NET_COUNT, SIDE_COUNTS
from countersign.operators.manifest import TABLE_KEY, load_checkpointed_manifest
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset

# SQL predicate for each mismatch cause. Every mismatched key satisfies exactly one.
MISMATCH_CAUSES = {
    "out_of_scope_rows": "net > 0 AND live_out_of_scope",
    "marked_rows": "net > 0 AND NOT live_out_of_scope AND marked",
    "lost_rows": "net > 0 AND NOT live_out_of_scope AND NOT marked",
    "duplicated_rows": "net < 0 AND counted_at_source",
    "stale_rows": "net < 0 AND NOT counted_at_source AND at_source",
    "orphan_rows": "net < 0 AND NOT at_source",
}


def row_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that are missing, short, duplicated or orphaned in a replica at its checkpoint.

    The per-key differences sum to the table's count difference. Filtered and out-of-scope rows are
    treated as absent.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_checkpointed_manifest(dataset)
    mismatches = (
        ManifestRowJoiner(manifest, dataset.rows)
        .both("table_id", "row_id", "is_source", "in_scope")
        .filter("in_scope")
        .groupBy("table_id", "row_id")
        .agg(*parse_exprs(*SIDE_COUNTS))
        .filter("source_count <> target_count")
    )
    return manifest.label(mismatches).selectExpr(
        *TABLE_KEY,
        "row_id",
        "source_count",
        "target_count",
        """CASE
            WHEN target_count = 0 THEN 'MISSING'
            WHEN source_count = 0 THEN 'ORPHAN'
            WHEN target_count < source_count THEN 'SHORT'
            ELSE 'DUPLICATED'
        END AS kind""",
    )


def explain_count_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each table's count difference by ``MISMATCH_CAUSES``.

    A key has too few replica rows when they are out of scope, soft-deleted or lost. It has too many
    when it is duplicated, its source row has moved out of scope (stale), or it has no source row
    (orphan). ``masked`` flags tables that pass only because these differences cancel out.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_checkpointed_manifest(dataset)
    flag_columns = ("is_source", "in_scope", "from_origin", "not_deleted")
    cause_counts = (
        ManifestRowJoiner(manifest, dataset.rows)
        .both("table_id", "row_id", *flag_columns, live_only=False)
        .filter("from_origin")
        .groupBy("table_id", "row_id")
        .agg(
            *parse_exprs(
                f"{NET_COUNT} FILTER (WHERE in_scope AND not_deleted) AS net",
                "any(NOT is_source AND not_deleted AND NOT in_scope) AS live_out_of_scope",
                "any(NOT not_deleted) AS marked",
                "any(is_source AND in_scope) AS counted_at_source",
                "any(is_source) AS at_source",
            )
        )
        .filter("net <> 0")
        .groupBy("table_id")
        .agg(
            *parse_exprs(
                "sum(net) AS diff_count",
                "count(*) AS differing_keys",
                *(
                    f"sum(abs(net)) FILTER (WHERE {predicate}) AS {name}"
                    for name, predicate in MISMATCH_CAUSES.items()
                ),
            )
        )
    )
    return manifest.complete(cause_counts).selectExpr(
        *TABLE_KEY,
        "diff_count",
        *MISMATCH_CAUSES,
        "diff_count = 0 AND differing_keys > 0 AS masked",
    )
