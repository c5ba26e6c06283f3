"""Batch jobs, grouped by topic. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Jobs that persist data also take ``work_dir``. Rerunning one with the same directory resumes from
the state saved there. If it is omitted, each call gets a new directory under ``spark.checkpoint.dir``.

Each job has a DuckDB reference query in a ``.sql`` file of the same name. The tests compare their results.
"""
