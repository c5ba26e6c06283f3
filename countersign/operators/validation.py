"""Configuration checks, expressed as SQL predicates on resolved projects and tables."""

import logging
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame

from countersign.functions.expressions import is_in
from countersign.operators.checkpoints import HAS_CHECKPOINT
from countersign.operators.counts import HAS_UNKNOWN_AUDIT_COLUMN, UNKNOWN_AUDIT_COLUMN
from countersign.operators.manifest import Manifest
from countersign.operators.resolve import DATABASE_TARGETS, LAKE_TARGET, SOURCE_SYSTEMS

logger = logging.getLogger(__name__)

PROJECT_CHECKS = {
    "NO_CHECKPOINT": f"NOT {HAS_CHECKPOINT}",
    "UNKNOWN_DB_TYPE": f"db_type IS NULL OR NOT {is_in('source_system', SOURCE_SYSTEMS)}",
    "ORIGIN_UNSET": "origin_filter AND origin IS NULL",
}
LOOKUP_CHECKS = {
    UNKNOWN_AUDIT_COLUMN: HAS_UNKNOWN_AUDIT_COLUMN,
    "UNKNOWN_ROUTE": f"NOT {is_in('route_setting', (*DATABASE_TARGETS, LAKE_TARGET))}",
}


def find_problems(
    df: DataFrame, table_name_expr: str, checks: Mapping[str, str]
) -> DataFrame:
    """Return a row of ``task_name``, ``table_name`` and ``problem`` for each validation failure."""
    return df.selectExpr(
        "task_name",
        f"{table_name_expr} AS table_name",
        f"explode({_build_problem_array(checks)}) AS problem",
    )


def build_validated_manifest(tables_df: DataFrame) -> Manifest:
    """Log configuration problems in resolved tables and materialize a manifest of those with a checkpoint."""
    problems_expr = _build_problem_array(PROJECT_CHECKS | LOOKUP_CHECKS)
    manifest = Manifest.pin(tables_df.selectExpr("*", f"{problems_expr} AS problems"))
    problem_counts = Counter(
        (entry.task_name, problem)
        for entry in manifest.entries()
        for problem in entry.problems
    )
    for (task_name, problem), table_count in sorted(problem_counts.items()):
        logger.warning(
            "project %s: %s affects %d of its tables", task_name, problem, table_count
        )
    return (
        Manifest.pin(manifest.tables.filter(HAS_CHECKPOINT))
        if problem_counts
        else manifest
    )


def _build_problem_array(checks: Mapping[str, str]) -> str:
    elements = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return f"array_compact(array({elements}))"
