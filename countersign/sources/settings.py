"""Manually maintained settings that define what to reconcile."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Settings:
    """Raw project settings, table lists and the three lookup tables, before cleaning.

    Each DataFrame has the schema of the same name in ``schemas.TABLE_SCHEMAS``.
    """

    recon_projects: DataFrame
    table_lists: DataFrame
    audit_column_map: DataFrame
    target_name_map: DataFrame
    route_map: DataFrame
