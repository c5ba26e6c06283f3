"""Default arguments shared by the jobs."""

from datetime import datetime

from countersign.errors import SetupError

# Jobs take the run time as an argument and never read the system clock, so reruns are deterministic.
# This default is the morning after the sample data's quarter ends; the CLI passes the current time.
RUN_TIME = datetime(2024, 4, 1, 6)

# Minutes to advance a checkpoint per run when the project has no valid frequency configured.
STEP_MINS = 240


def resolve_start_time(run_time: datetime | None, work_dir: str | None) -> datetime:
    """Return the run's start time. It identifies persisted runs, so it is required when ``work_dir`` is set."""
    if run_time is None and work_dir is not None:
        raise SetupError("a run that keeps its state in work_dir needs a run_time")
    return run_time or RUN_TIME
