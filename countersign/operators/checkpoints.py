"""Look up project checkpoints and compute their next values."""

from pyspark.sql import DataFrame

from countersign.functions.times import add_minutes, steps_to_reach, whole_steps_between

HAS_CHECKPOINT = "checkpoint_value IS NOT NULL"

# Checkpoints divide time into end-inclusive intervals. Interval 0 ends at the stored checkpoint.
INTERVAL_NO = steps_to_reach("checkpoint_value", "audit_time", "step_mins")


def with_checkpoints(projects_df: DataFrame, control_df: DataFrame) -> DataFrame:
    """Add each project's ``checkpoint_value``, which is null if the control row is missing or has no value."""
    checkpoints_df = control_df.selectExpr(
        "task_name", "last_upd_value AS checkpoint_value"
    )
    return projects_df.join(checkpoints_df, "task_name", "left")


def checkpoint_after(steps: str | int) -> str:
    """Return a SQL expression for the stored checkpoint offset by ``steps``, which may be negative."""
    return add_minutes("checkpoint_value", f"({steps}) * step_mins")


def with_next_checkpoint(projects_df: DataFrame) -> DataFrame:
    """Add ``next_checkpoint``, one step after the stored checkpoint, regardless of the current time or the data."""
    return projects_df.selectExpr("*", f"{checkpoint_after(1)} AS next_checkpoint")


def count_due_runs(now: str) -> str:
    """Return a SQL expression counting a project's checkpoints at or before ``now``, including the stored one."""
    elapsed_steps = whole_steps_between("checkpoint_value", now, "step_mins")
    return f"IF(checkpoint_value > {now}, 0, {elapsed_steps} + 1)"
