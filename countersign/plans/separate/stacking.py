"""Import standalone tables into a dataset so that all diagnostic jobs can run on them."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegralType

from countersign.defaults import RUN_TIME
from countersign.errors import SetupError
from countersign.functions.expressions import (
    cast_to_schema,
    to_lossless_json,
    quote_identifier,
    literal,
    is_in,
)
from countersign.sources.estate import Dataset
from countersign.sources.schemas import ROW_TABLES, TABLE_SCHEMAS, Side
from countersign.stores.imports import ImportedTables
from countersign.stores.scratch import new_scratch_dir

TABLE_SPEC_FORMAT = "NAME:KEY[,KEY...][:ROLE=COLUMN...]"
# Business tables in the sample dataset.
TRADE_TABLES = (
    "orders:o_orderkey:created_at=o_orderdate",
    "lineitem:l_orderkey,l_linenumber:updated_at=l_shipdate",
    "events:event_id:updated_at=ts",
    "customer:c_custkey",
)

_DERIVED_COLUMNS = ("row_id", "schema_name", "table_name", "payload")


@dataclass(frozen=True)
class TableImportSpec:
    """Specification of a table to import.

    ``roles`` maps columns of the stacked schema to input columns. Roles are ``created_at``, ``updated_at``
    and ``changed_ymd``, plus ``loaded_at``, ``dsn`` and ``delete_marker`` for replicas.
    """

    side: Side
    schema_name: str
    name: str
    rows: DataFrame
    key: Sequence[str]
    roles: Mapping[str, str] = field(default_factory=dict)


def import_tables(
    dataset: Dataset, tables: Iterable[TableImportSpec], run_time: datetime = RUN_TIME
) -> None:
    """Atomically stack and catalog tables, including empty ones. Each overwrites only its own existing rows.

    A single integer key is used as ``row_id``. Other keys, including null keys, are hashed by value only,
    so a replica imported later gets the same IDs. Columns without a role are serialized to the JSON ``payload``.
    Unmapped roles default to null, except ``loaded_at``, which defaults to ``run_time``.
    """
    stacked_dfs = {
        (spec.side, spec.schema_name, spec.name): _to_stacked_rows(spec, run_time)
        for spec in tables
    }
    ImportedTables(dataset.spark, dataset.folder).replace(stacked_dfs)


def stack_separate_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = TRADE_TABLES,
    schema_name: str = "trade",
    side: Side = Side.SOURCE,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Import Parquet tables from ``data_dir`` into the dataset in ``work_dir`` and return the stored rows.

    Table specs have the format NAME:KEY[,KEY...][:ROLE=COLUMN...], e.g. ``orders:id:updated_at=changed``.
    """
    dataset = Dataset(spark, work_dir or new_scratch_dir(spark, "estate"))
    specs = []
    for raw_spec in tables:
        name, *parts = raw_spec.split(":")
        if not parts or not all("=" in role for role in parts[1:]):
            raise SetupError(f"{raw_spec!r} is not of the form {TABLE_SPEC_FORMAT}")
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        roles = dict(p.split("=", 1) for p in parts[1:])
        specs.append(
            TableImportSpec(side, schema_name, name, df, parts[0].split(","), roles)
        )
    import_tables(dataset, specs, run_time)
    table_filter = is_in("table_name", (spec.name for spec in specs))
    return dataset.rows(side).filter(
        f"schema_name = {literal(schema_name)} AND {table_filter}"
    )


def _to_stacked_rows(spec: TableImportSpec, run_time: datetime) -> DataFrame:
    schema = TABLE_SCHEMAS[ROW_TABLES[spec.side]]
    if invalid_roles := [
        role
        for role in spec.roles
        if role in _DERIVED_COLUMNS or role not in schema.names
    ]:
        raise SetupError(f"table {spec.name} cannot have the roles {invalid_roles}")
    if missing_columns := {*spec.key, *spec.roles.values()} - set(spec.rows.columns):
        raise SetupError(
            f"table {spec.name} lacks the columns {sorted(missing_columns)}"
        )
    payload_columns = (
        quote_identifier(name)
        for name in spec.rows.columns
        if name not in spec.roles.values()
    )
    column_exprs = {
        "row_id": _build_row_id_expr(spec),
        "schema_name": literal(spec.schema_name),
        "table_name": literal(spec.name),
        "payload": to_lossless_json(f"struct({', '.join(payload_columns)})"),
        "loaded_at": literal(run_time),
        **{role: quote_identifier(column) for role, column in spec.roles.items()},
    }
    projected_df = spec.rows.selectExpr(
        *(f"{column_exprs.get(name, 'NULL')} AS {name}" for name in schema.names)
    )
    return projected_df.selectExpr(*cast_to_schema(schema))


def _build_row_id_expr(spec: TableImportSpec) -> str:
    key_columns = [quote_identifier(name) for name in spec.key]
    # Cast to string before hashing because a replica may store the same key in wider types.
    hash_expr = f"xxhash64(to_json(array({', '.join(f'string({column})' for column in key_columns)})))"
    match [spec.rows.schema[name].dataType for name in spec.key]:
        case [IntegralType() | DecimalType(scale=0)]:
            return f"coalesce(try_cast({key_columns[0]} AS BIGINT), {hash_expr})"
    return hash_expr
