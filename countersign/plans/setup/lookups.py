"""Import manually maintained lookup files from multiple projects."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs
from countersign.sources import files
from countersign.sources.project_folder import LOOKUP_FILES, build_lookup_tables
from countersign.sources.properties import read_entries
from countersign.stores.scratch import materialize, new_scratch_dir
from countersign.stores.versioned import publish


def import_lookups(
    spark: SparkSession, home: str, work_dir: str | None = None
) -> DataFrame:
    """Import the three lookup files from each project directory in ``home`` into the dataset in ``work_dir``.

    Overwrites all three lookup tables; nothing is written if any file is malformed. Returns each name's
    ``mapped_value``, taken from its last entry, and an ``entries`` count that reveals overridden lines.
    """
    work_dir = work_dir or new_scratch_dir(spark, "lookups")
    pattern = f"{home}/*/{{{','.join(LOOKUP_FILES.values())}}}"
    entries_df = materialize(
        read_entries(spark, [pattern] if files.glob_exists(spark, pattern) else []),
        "entries",
    )
    published_dfs = (
        publish(lookup_df, f"{work_dir}/{name}")
        .toDF("task_name", "line_no", "table_name", "value")
        .selectExpr("*", f"'{name}' AS map_name")
        for name, lookup_df in build_lookup_tables(
            entries_df, "split_part(file, '/', -2)"
        ).items()
    )
    return (
        reduce(DataFrame.union, published_dfs)
        .groupBy("task_name", "map_name", "table_name")
        .agg(
            *parse_exprs(
                "nullif(max_by(value, line_no), '') AS mapped_value",
                "count(*) AS entries",
            )
        )
    )
