"""Helpers for processing text on the executors in size-bounded batches."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import countersign
from countersign.llm.arrays import iter_batch_slices
from countersign.sources.files import write_bytes
from countersign.stores.scratch import new_scratch_dir

# Intermediate arrays take about 40x the size of a text batch. A text is never split across batches.
TEXT_BATCH_BYTES = 2 << 20
_ROW_BYTES = 128

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting dots and other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def utf8_column(name: str) -> Column:
    """Cast a column to UTF-8 bytes aliased as ``text``, treating null as empty."""
    return (
        F.coalesce(column(name).cast("string"), F.lit("")).cast("binary").alias("text")
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(countersign.__file__).parent
    archive = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(path.relative_to(package_dir.parent)), path.read_bytes()
                )
        archive_path = f"{new_scratch_dir(spark, 'library')}.zip"
        write_bytes(spark, archive_path, archive.getvalue())
        spark.sparkContext.addPyFile(archive_path)
    _shipped_contexts.add(spark.sparkContext)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Split record batches containing a ``utf8_column`` by size, yielding ``(texts, rows)`` for each slice."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        for batch_slice in iter_batch_slices(sizes, batch_bytes):
            rows = batch[batch_slice]
            yield rows["text"].to_pylist(), rows


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields sequences of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (to_batch(columns, arrow_schema) for columns in func(batches))
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def with_text_results(
    docs: DataFrame,
    input_cols: Sequence[Column],
    schema: str,
    func: Callable[[list[bytes], pa.RecordBatch], Sequence],
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each batch from ``iter_text_batches``.

    Only ``input_cols`` are serialized to the Python workers. A new column replaces any column of the same name.
    """
    ship_package(docs.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def compute_results(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text_batch in iter_text_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays), batch_bytes
        ):
            yield to_batch(func(*text_batch), arrow_schema).to_struct_array()
        _release_unused_memory()

    passthrough_cols = [
        column(name)
        for name in docs.columns
        if name.lower() not in map(str.lower, arrow_schema.names)
    ]
    # inline() blocks predicate pushdown, so filtering on a result column does not evaluate the UDF twice.
    return docs.select(
        *passthrough_cols, F.inline(F.array(compute_results(F.struct(*input_cols))))
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and Arrow and glibc would retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
