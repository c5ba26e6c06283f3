"""Build and parse run and audit record ids: ``RECON_<project>[_<table>]_<yyyyMMddHHmmss>``."""

from datetime import datetime

PREFIX = "RECON_"
TIMESTAMP_DIGITS = 14


def format_run_timestamp(started_at: datetime) -> str:
    """Format a run's start time for use in ids."""
    return started_at.strftime("%Y%m%d%H%M%S")


def run_id(task_name: str, started_at: datetime) -> str:
    """Build the id of a project run."""
    return f"concat('{PREFIX}', {task_name}, '_{format_run_timestamp(started_at)}')"


def record_id(task_name: str, table_name: str, started_at: datetime) -> str:
    """Build the id of a table's audit record."""
    return f"concat('{PREFIX}', {task_name}, '_', {table_name}, '_{format_run_timestamp(started_at)}')"


def extract_project_name(id_expr: str, table_name: str) -> str:
    """Extract the project name from a record id, or null if it is not a valid id for this table.

    Project and table names may both contain underscores, so the id is sliced by length instead of split.
    """
    digits = f"substr({id_expr}, -{TIMESTAMP_DIGITS})"
    name_length = f"length({id_expr}) - length({table_name}) - {len(PREFIX) + TIMESTAMP_DIGITS + 2}"
    return f"""CASE
        WHEN startswith({id_expr}, '{PREFIX}')
         AND {name_length} > 0
         AND endswith({id_expr}, concat('_', {table_name}, '_', {digits}))
         AND {digits} RLIKE '^[0-9]{{{TIMESTAMP_DIGITS}}}'
        THEN substr({id_expr}, {len(PREFIX) + 1}, {name_length})
    END"""
