"""Key-level diff of separately stored tables against their replicas, for arbitrary schemas."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, MapType, StructField

from countersign.errors import SetupError
from countersign.functions.digests import sides_differ
from countersign.functions.expressions import (
    to_lossless_json,
    parse_exprs,
    quote_identifier,
    literal,
)
from countersign.operators.counts import SIDE_COUNTS
from countersign.session import run_concurrently
from countersign.sources.schemas import BIGINT, TEXT, schema
from countersign.stores.append_once import ParquetLog
from countersign.stores.scratch import materialize, new_scratch_dir

DIFF_SCHEMA = schema(
    table_name=TEXT,
    row_key=TEXT,
    source_count=BIGINT,
    target_count=BIGINT,
    kind=TEXT,
    changed_columns=TEXT,
)

_DIFF_KIND_EXPR = """CASE
    WHEN target_count = 0 THEN 'MISSING'
    WHEN source_count = 0 THEN 'ORPHAN'
    WHEN source_count <> target_count THEN 'COUNT_DIFFERS'
    ELSE 'CHANGED'
END AS kind"""


@dataclass(frozen=True)
class KeyedTablePair:
    """A source table and its replica. The ``key`` columns may contain duplicates and nulls."""

    name: str
    key: Sequence[str]
    source: DataFrame
    replica: DataFrame


def diff_tables(spark: SparkSession, pairs: Iterable[KeyedTablePair]) -> DataFrame:
    """Return mismatched keys, classified as MISSING, ORPHAN, COUNT_DIFFERS or CHANGED (with the changed columns).

    All source columns are compared. The comparison is null-safe and accounts for duplicates. Replica-only
    columns, such as tags, are ignored. ``row_key`` concatenates the key values with ``|``.

    Rows are reduced to a key and a hash and partially aggregated before the shuffle, so wide rows and skewed
    keys are cheap. Only the changed keys are then compared column by column. This requires a second scan,
    which is cheaper than shuffling a hash for every column of every key.
    """
    diff_log = ParquetLog(
        spark,
        new_scratch_dir(spark, "differences"),
        DIFF_SCHEMA,
        ["table_name", "row_key"],
    )
    run_concurrently(spark, lambda pair: diff_log.insert(_diff_pair(pair)), pairs)
    return diff_log.read()


def _diff_pair(pair: KeyedTablePair) -> DataFrame:
    columns = sorted(pair.source.columns)
    for df, required_columns in ((pair.source, pair.key), (pair.replica, columns)):
        if missing_columns := {name.lower() for name in required_columns} - {
            name.lower() for name in df.columns
        }:
            raise SetupError(
                f"a side of table {pair.name} lacks the columns {sorted(missing_columns)}"
            )
    key_fields = ", ".join(
        f"{quote_identifier(name)} AS k{i}" for i, name in enumerate(pair.key)
    )
    column_exprs = [
        f"{quote_identifier(name)} AS c{i}" for i, name in enumerate(columns)
    ]
    source, replica = (
        df.selectExpr(
            f"{is_source} AS is_source", f"struct({key_fields}) AS key", *column_exprs
        )
        for df, is_source in ((pair.source, True), (pair.replica, False))
    )
    # The union coerces each column to a common type, so equal values hash identically on both sides.
    rows = source.union(replica)
    values = [_to_hashable_expr(field) for field in rows.schema.fields[2:]]

    diffs = rows.groupBy("key").agg(
        *parse_exprs(*SIDE_COUNTS, f"{sides_differ(values)} AS differs")
    )
    diffs = materialize(
        diffs.filter("differs OR source_count <> target_count").selectExpr(
            "*", _DIFF_KIND_EXPR
        ),
        "keys",
    )
    changes_sql = ", ".join(
        f"IF({sides_differ([value])}, {literal(n)}, NULL)"
        for n, value in zip(columns, values)
    )
    # Recount the rows of changed keys here to avoid joining back to all mismatched keys.
    value_diffs = (
        rows.join(diffs.filter("kind = 'CHANGED'"), "key", "left_semi")
        .groupBy([f"key.k{i}" for i in range(len(pair.key))])
        .agg(
            *parse_exprs(
                *SIDE_COUNTS,
                "'CHANGED' AS kind",
                f"concat_ws(',', {changes_sql}) AS changed_columns",
            )
        )
    )
    count_diffs = diffs.filter("kind <> 'CHANGED'").select(
        "key.*", "source_count", "target_count", "kind"
    )
    key_parts = ", ".join(f"nvl(string(k{i}), '')" for i in range(len(pair.key)))
    return value_diffs.unionByName(count_diffs, allowMissingColumns=True).selectExpr(
        f"{literal(pair.name)} AS table_name",
        f"concat_ws('|', {key_parts}) AS row_key",
        *DIFF_SCHEMA.names[2:],
    )


def _to_hashable_expr(field: StructField) -> str:
    """Return a hashable SQL expression for ``field``, serializing nested types to JSON.

    Spark's hash functions reject maps and ignore nulls inside other nested types.
    """
    if isinstance(field.dataType, AtomicType):
        return field.name
    is_map = isinstance(field.dataType, MapType)
    return to_lossless_json(
        f"array({f'array_sort(map_entries({field.name}))' if is_map else field.name})"
    )
