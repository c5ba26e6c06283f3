"""Read the data rows of manifest tables in a unified schema for source, database and lake."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.functions import scopes, times
from countersign.functions.expressions import prevent_inlining
from countersign.operators.manifest import Manifest
from countersign.sources.schemas import REPLICA_SIDES, Side

# Returns the rows of all tables on one side as a single DataFrame, e.g. ``Dataset.rows``.
RowReader = Callable[[Side], DataFrame]

# Salt buckets per table for the shuffle join used when the manifest is too large to broadcast.
# Adaptive query execution (AQE) splits any partitions that are still skewed.
SALT_BUCKETS = 32

# The earliest checkpoint at which a row is in scope; null if it never is.
FIRST_CHECKPOINT = f"""CASE
    WHEN unlimited THEN {times.MIN_TIMESTAMP}
    WHEN by_number THEN {scopes.first_checkpoint_for_day_number("changed_ymd")}
    ELSE {scopes.first_checkpoint("cutoff", "audit_time")}
END"""

_NULL_TEXT_COLUMNS = ("string(NULL) AS created_text", "string(NULL) AS updated_text")
_NULL_TAG_COLUMNS = ("string(NULL) AS dsn", "string(NULL) AS delete_marker")
_SIDE_COLUMNS = {
    Side.SOURCE: (
        "created_at",
        "updated_at",
        *_NULL_TEXT_COLUMNS,
        *_NULL_TAG_COLUMNS,
        f"{times.NULL_TIMESTAMP} AS loaded_at",
    ),
    Side.DATABASE: ("created_at", "updated_at", *_NULL_TEXT_COLUMNS),
    Side.LAKE: (
        f"{times.NULL_TIMESTAMP} AS created_at",
        f"{times.NULL_TIMESTAMP} AS updated_at",
        "created_at AS created_text",
        "updated_at AS updated_text",
        *_NULL_TAG_COLUMNS,
    ),
}


def union_side_rows(read_rows: RowReader, sides: Sequence[Side]) -> DataFrame:
    """Union the rows of the given sides into one schema, filling missing columns with null.

    ``side``, ``stored_schema`` and ``stored_table`` identify a row's table. The lake stores
    timestamps as strings, so they are returned in ``created_text`` and ``updated_text``.
    """
    side_dfs = (
        read_rows(side).selectExpr(
            "* EXCEPT (schema_name, table_name, created_at, updated_at)",
            f"'{side}' AS side",
            "schema_name AS stored_schema",
            "table_name AS stored_table",
            f"{_hash_table_name(side, 'schema_name', 'table_name')} AS stored_hash",
            *_SIDE_COLUMNS[side],
        )
        for side in sides
    )
    return reduce(DataFrame.unionByName, side_dfs)


def scope_limit_columns(prefix: str, checkpoint: str, cutoff: str) -> tuple[str, str]:
    """Build manifest columns for the last in-scope timestamp and day number, used by ``in_scope(prefix)``."""
    return (
        f"{scopes.last_covered(cutoff, checkpoint)} AS {prefix}_last_time",
        f"{times.to_day_number(checkpoint)} AS {prefix}_last_number",
    )


def in_scope(prefix: str) -> str:
    """Build a non-null predicate for rows within the ``scope_limit_columns`` with this prefix.

    If a table has no audit column, all its rows are in scope. A row is out of scope if the audit
    column is unknown or its value is null.
    """
    within_limit = f"IF(by_number, changed_ymd <= {prefix}_last_number, audit_time <= {prefix}_last_time)"
    return f"(unlimited OR coalesce({within_limit}, false))"


class ManifestRowJoiner:
    """Joins batch or streaming rows to every manifest entry that references their table.

    Callers pass the expressions they need, and all other columns are pruned. Expressions can
    reference the columns of ``union_side_rows``, the manifest columns, and:

    * ``is_source``;
    * ``from_origin`` and ``not_deleted``: whether the row passes each replica filter;
    * ``audit_time``: the table's audit column as a timestamp, or null if it is invalid;
    * ``in_scope``: whether the table's checkpoint covers the row, under its side's cutoff rule.

    ``audit_expression`` overrides the audit column with an expression over ``created_at`` and
    ``updated_at``, which are exposed as timestamps on every side. ``audit_times=False`` omits
    ``audit_time`` and ``in_scope``, which avoids parsing the lake's timestamp strings. ``dates``
    is a pruning hint: the scan may skip timestamped rows outside that date window.
    """

    def __init__(
        self,
        manifest: Manifest,
        read_rows: RowReader,
        audit_times: bool = True,
        audit_expression: str | None = None,
        dates: scopes.DateWindow | None = None,
    ) -> None:
        self.manifest = manifest
        self._read = read_rows
        self._audit_times = audit_times
        self._audit_expression = audit_expression
        self._dates = dates
        self._replica_sides = (
            list(filter(manifest.uses, REPLICA_SIDES)) or REPLICA_SIDES
        )

    def source(self, *columns: str) -> DataFrame:
        """Return the source rows."""
        return self._select([Side.SOURCE], columns, live_only=False)

    def target(self, *columns: str, live_only: bool = True) -> DataFrame:
        """Return the replica rows, applying the origin and soft-delete filters by default."""
        return self._select(self._replica_sides, columns, live_only)

    def both(self, *columns: str, live_only: bool = True) -> DataFrame:
        """Union source and replica rows so that one aggregation can compare them without a join."""
        return self._select([Side.SOURCE, *self._replica_sides], columns, live_only)

    def _select(
        self, sides: Sequence[Side], columns: Sequence[str], live_only: bool
    ) -> DataFrame:
        df = self._matched(sides)
        derived_columns = [
            f"any_origin OR {scopes.matches_origin('dsn', 'origin')} AS from_origin",
            f"any_marker OR {scopes.not_deleted('delete_marker')} AS not_deleted",
        ]
        if self._audit_times:
            df = self._with_audit_time(df)
            derived_columns.append(f"{in_scope('own')} AS in_scope")
        df = df.selectExpr("*", *derived_columns)
        if live_only and Side.DATABASE in sides:
            df = df.filter("from_origin AND not_deleted")
        return df.selectExpr(*columns)

    def _matched(self, sides: Sequence[Side]) -> DataFrame:
        rows_df = union_side_rows(
            lambda side: self.manifest.narrow(self._read(side), side, self._dates),
            sides,
        )
        lookup_df = self._readers({side is Side.SOURCE for side in sides})
        # Joining on one hash is twice as fast as joining on schema and table name. The names are
        # still compared; the coalesce only keeps Catalyst from adding them to the join key.
        table_condition = """stored_hash = listed_hash
            AND coalesce(stored_schema = listed_schema AND stored_table = listed_table, false)"""
        if self.manifest.is_small:
            return rows_df.join(F.broadcast(lookup_df), F.expr(table_condition))
        salted_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS salt"
        )
        salt_condition = (
            f"salt = pmod(hash(row_id, updated_at, updated_text), {SALT_BUCKETS})"
        )
        return rows_df.join(
            salted_df.hint("merge"), F.expr(f"{table_condition} AND {salt_condition}")
        )

    def _readers(self, source_flags: set[bool]) -> DataFrame:
        """Build a lookup of precomputed values, with one row per manifest table and role (source or target)."""
        target_hash_cases = " ".join(
            f"WHEN target_side = '{side}' THEN {_hash_table_name(side, 'target_schema', 'target_table')}"
            for side in REPLICA_SIDES
        )
        source_hash = _hash_table_name(Side.SOURCE, "source_schema", "table_name")
        cutoff = "IF(is_source, source_cutoff, target_cutoff)"
        is_source_expr = (
            f"explode(array({', '.join(map(str, sorted(source_flags)))})) AS is_source"
        )
        return self.manifest.tables.selectExpr("*", is_source_expr).selectExpr(
            "*",
            f"CASE WHEN is_source THEN {source_hash} {target_hash_cases} END AS listed_hash",
            "IF(is_source, source_schema, target_schema) AS listed_schema",
            "IF(is_source, table_name, target_table) AS listed_table",
            "is_source OR NOT origin_filter AS any_origin",
            "is_source OR delete_column IS NULL AS any_marker",
            "audit_column IS NULL AS unlimited",
            "audit_field <=> 'created_at' AS by_creation",
            "audit_field <=> 'updated_at' AS by_update",
            "audit_field <=> 'changed_ymd' AS by_number",
            f"{cutoff} AS cutoff",
            *scope_limit_columns("own", "checkpoint_value", cutoff),
        )

    def _with_audit_time(self, df: DataFrame) -> DataFrame:
        if self._audit_expression is None:
            column_template = "CASE WHEN by_update THEN updated_{0} WHEN by_creation THEN created_{0} END"
            timestamp_expr = f"coalesce({column_template.format('at')}, {times.parse_timestamp(column_template.format('text'))})"
            audit_time_expr = f"IF(by_number, {times.parse_day_number('changed_ymd')}, {timestamp_expr})"
        else:
            timestamp_columns = (
                f"coalesce({prefix}_at, {times.parse_timestamp(f'{prefix}_text')}) AS {prefix}_at"
                for prefix in ("created", "updated")
            )
            df = df.selectExpr("* EXCEPT (created_at, updated_at)", *timestamp_columns)
            audit_time_expr = f"CAST({self._audit_expression} AS TIMESTAMP_NTZ)"
        return df.selectExpr("*", f"{prevent_inlining(audit_time_expr)} AS audit_time")


def _hash_table_name(side: Side, schema: str, table: str) -> str:
    """Build a hash expression for a schema and table name. The same name hashes differently on each side."""
    return f"(xxhash64({schema}, {table}) ^ {list(Side).index(side)})"
