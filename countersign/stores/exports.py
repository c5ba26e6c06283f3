"""Exports of business rows."""

from pyspark.sql import DataFrame

from countersign.stores.versioned import publish


def export_by_project(df: DataFrame, folder: str) -> DataFrame:
    """Replace the export in ``folder``, partitioned by project, and return the stored rows.

    ``task_name`` is also kept in the data files, so each partition can be shared on its own.
    """
    return publish(
        df.selectExpr("*", "task_name AS project"), folder, ["project"]
    ).drop("project")
