"""Expressions that derive a reconciliation result from ``source_count`` and ``target_count``.

A null count means that side could not be read. Counts must match exactly.
"""

# Positive when the replica has fewer rows than the source.
DIFF_COUNT = "source_count - target_count AS diff_count"
JOB_STATUS = (
    "IF(source_count IS NULL OR target_count IS NULL, 'ERROR', 'SUCCESS') AS job_status"
)
RECON_STATUS = "IF(source_count = target_count, 'PASSED', 'FAILED') AS recon_status"

COUNT_RESULT_COLUMNS = ("source_count", "target_count", DIFF_COUNT, RECON_STATUS)

# Column names of a computed reconciliation result.
RESULT_COLUMNS = (
    "source_count",
    "target_count",
    "diff_count",
    "job_status",
    "recon_status",
)
