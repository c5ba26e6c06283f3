"""Create small DataFrames from Python values, such as settings and counts returned by a database."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing values with null.

    Converting through Arrow produces a relation that has known size statistics and needs no Python worker.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
