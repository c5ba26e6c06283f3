"""Compare how different systems' cutoff rules treat rows near a checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs
from countersign.functions.scopes import CutoffPrecision
from countersign.operators.manifest import (
    TABLE_KEY,
    HAS_AUDIT_FIELD,
    load_checkpointed_manifest,
)
from countersign.operators.rows import ManifestRowJoiner, in_scope, scope_limit_columns
from countersign.sources.estate import Dataset
from countersign.sources.schemas import Side


def compare_cutoff_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows each cutoff rule includes at the checkpoint, per table with an audit column.

    If the counts differ, two systems can report a mismatch for identical tables. ``number_rows`` is
    populated only for tables whose audit column is a numeric date.
    """
    dataset = Dataset(spark, data_dir)
    rules = {rule.lower(): rule for rule in CutoffPrecision}
    manifest = load_checkpointed_manifest(dataset, HAS_AUDIT_FIELD).with_columns(
        *(
            f"{rule.last_covered('checkpoint_value')} AS {name}_limit"
            for name, rule in rules.items()
        )
    )
    counts = (
        ManifestRowJoiner(manifest, dataset.rows)
        .source(
            "table_id", "audit_time", "in_scope", *(f"{name}_limit" for name in rules)
        )
        .groupBy("table_id")
        .agg(
            *parse_exprs(
                "count(*) AS all_rows",
                "count_if(audit_time IS NULL) AS null_rows",
                "count_if(in_scope) AS own_rule_rows",
                *(
                    f"count_if(audit_time <= {name}_limit) AS {name}_rows"
                    for name in rules
                ),
            )
        )
    )
    return manifest.complete(counts).selectExpr(
        *TABLE_KEY,
        "all_rows",
        "null_rows",
        *(f"{name}_rows" for name in rules),
        "IF(audit_field = 'changed_ymd', own_rule_rows, NULL) AS number_rows",
    )


def lake_cutoff_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the lake results that would change if the lake used the source's cutoff rule.

    A FALSE_ALARM fails only because the lake compares timestamps at second precision. A FALSE_PASS
    passes only for that reason.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_checkpointed_manifest(
        dataset, f"{HAS_AUDIT_FIELD} AND target_side = '{Side.LAKE}'"
    )
    manifest = manifest.with_columns(
        *scope_limit_columns("source", "checkpoint_value", "source_cutoff")
    )
    counts = (
        ManifestRowJoiner(manifest, dataset.rows)
        .both(
            "table_id",
            "is_source",
            "in_scope",
            f"{in_scope('source')} AS by_source_rule",
        )
        .groupBy("table_id")
        .agg(
            *parse_exprs(
                "count_if(is_source AND in_scope) AS source_count",
                "count_if(NOT is_source AND in_scope) AS lake_rule_count",
                "count_if(NOT is_source AND by_source_rule) AS source_rule_count",
            )
        )
    )
    return manifest.complete(counts).selectExpr(
        *TABLE_KEY,
        "source_count",
        "lake_rule_count",
        "source_rule_count",
        """IF(source_rule_count = source_count,
              IF(lake_rule_count = source_count, 'PASSED', 'FALSE_ALARM'),
              IF(lake_rule_count = source_count, 'FALSE_PASS', 'FAILED')) AS finding""",
    )
