"""Resolve and validate manually maintained project settings."""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import trim_to_null
from countersign.operators.checkpoints import with_checkpoints
from countersign.operators.manifest import TABLE_KEY
from countersign.operators.resolve import (
    normalize_project_settings,
    resolve_tables,
    with_catalog_flags,
)
from countersign.operators.validation import (
    LOOKUP_CHECKS,
    PROJECT_CHECKS,
    find_problems,
)
from countersign.sources.estate import Dataset
from countersign.stores.scratch import new_scratch_dir
from countersign.stores.state import read_current_control
from countersign.stores.versioned import publish


def classify_table_list_lines(
    table_lists_df: DataFrame, projects_df: DataFrame
) -> DataFrame:
    """Return each line's original text (``raw_line``), trimmed ``table_name`` and ``line_status``."""
    known_projects_df = projects_df.selectExpr("task_name", "true AS has_project")
    return (
        table_lists_df.selectExpr(
            "task_name",
            "line_no",
            "table_name AS raw_line",
            f"{trim_to_null('table_name')} AS table_name",
        )
        .join(known_projects_df, "task_name", "left")
        .selectExpr(
            "* EXCEPT (has_project)",
            """CASE
                WHEN has_project IS NULL THEN 'NO_PROJECT'
                WHEN table_name IS NULL THEN 'BLANK'
                WHEN line_no > min(line_no) OVER (PARTITION BY task_name, table_name) THEN 'REPEATED'
                ELSE 'ACCEPTED'
            END AS line_status""",
        )
    )


def load_table_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write accepted table names and rejected lines, and return the status of every line.

    A line is rejected if its project has no settings, it is blank, or it duplicates an earlier line.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = work_dir or new_scratch_dir(spark, "lists")
    lines_df = classify_table_list_lines(
        dataset.table("table_lists"), dataset.table("recon_projects")
    )
    accepted_df = lines_df.filter("line_status = 'ACCEPTED'").select(
        "task_name", "line_no", "table_name"
    )
    manifest_df = publish(accepted_df, f"{work_dir}/manifest")
    rejected_df = publish(
        lines_df.filter("line_status <> 'ACCEPTED'"), f"{work_dir}/rejected_lines"
    )
    return manifest_df.selectExpr("*", "'ACCEPTED' AS line_status").unionByName(
        rejected_df.drop("raw_line")
    )


def resolve_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed table's audit column, route and target without counting rows (dry run)."""
    settings = Dataset(spark, data_dir).settings()
    return resolve_tables(
        normalize_project_settings(settings.recon_projects), settings
    ).select(
        *TABLE_KEY,
        "source_schema",
        "audit_column",
        "route",
        "target_schema",
        "target_table",
    )


def validate_project_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settings, control table and catalog issues that would fail a run or produce misleading results.

    Project-level issues have an empty ``table_name``.
    """
    dataset = Dataset(spark, data_dir)
    settings = dataset.settings()
    projects_df = normalize_project_settings(settings.recon_projects)

    nonblank_lines_df = settings.table_lists.filter(
        f"{trim_to_null('table_name')} IS NOT NULL"
    )
    project_metadata_df = with_checkpoints(
        projects_df, read_current_control(dataset)
    ).join(nonblank_lines_df.groupBy("task_name").count(), "task_name", "left")
    project_checks = {"NO_TABLES": "count IS NULL", **PROJECT_CHECKS}

    tables_df = with_catalog_flags(
        resolve_tables(projects_df, settings), dataset.table("table_catalog")
    )
    target_window = "PARTITION BY target_side, target_schema, target_table"
    table_metadata_df = tables_df.selectExpr(
        "*", f"count(target_schema) OVER ({target_window}) AS users"
    )
    table_checks = {
        "SOURCE_MISSING": "NOT source_exists",
        "TARGET_MISSING": "NOT target_exists",
        "SHARED_TARGET": "users > 1 AND NOT origin_filter",
        **LOOKUP_CHECKS,
    }
    return find_problems(project_metadata_df, "''", project_checks).unionByName(
        find_problems(table_metadata_df, "table_name", table_checks)
    )
