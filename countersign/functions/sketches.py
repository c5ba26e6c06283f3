"""Two-stage aggregation of sketches."""

# Each scan task builds one sketch per group, and a single task cannot merge a million of them.
# Pre-aggregating by this bucket distributes the work and leaves a few sketches per group to merge.
MERGE_BUCKET = "spark_partition_id() % 256 AS lane"
