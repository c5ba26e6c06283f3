"""Schema definitions for a dataset's tables."""

from enum import StrEnum

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIME = TimestampNTZType()


class Side(StrEnum):
    """The system that stores a business table: the source, the target database or the data lake."""

    SOURCE = "SOURCE"
    DATABASE = "DATABASE"
    LAKE = "LAKE"


REPLICA_SIDES = (Side.DATABASE, Side.LAKE)
ROW_TABLES = {
    Side.SOURCE: "source_rows",
    Side.DATABASE: "db_target_rows",
    Side.LAKE: "lake_rows",
}


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_row_schema(
    timestamp_type: DataType, **extra_columns: DataType
) -> StructType:
    return schema(
        row_id=BIGINT,
        schema_name=TEXT,
        table_name=TEXT,
        created_at=timestamp_type,
        updated_at=timestamp_type,
        changed_ymd=INT,
        **extra_columns,
        payload=TEXT,
    )


def _build_list_schema(**extra_columns: DataType) -> StructType:
    return schema(task_name=TEXT, line_no=BIGINT, table_name=TEXT, **extra_columns)


PROJECT_SCHEMA = schema(
    task_name=TEXT,
    db_type=TEXT,
    schema_name=TEXT,
    audit_col_type=TEXT,
    target_type=TEXT,
    db_name=TEXT,
    db_name_att=TEXT,
    target_schema=TEXT,
    tbl_nm_prefix=TEXT,
    tbl_nm_suffix=TEXT,
    delete_column_name=TEXT,
    enable_dsn=TEXT,
    dsn_condition=TEXT,
    frequency_mins=INT,
)

CONTROL_SCHEMA = schema(
    task_name=TEXT,
    last_upd_value=TIME,
    recon_datetime=TIME,
    source_db_type=TEXT,
    audit_col_type=TEXT,
)

AUDIT_SCHEMA = schema(
    recon_id=TEXT,
    job_id=TEXT,
    lake_db=TEXT,
    source_schema=TEXT,
    source_table=TEXT,
    target_db=TEXT,
    target_table=TEXT,
    job_started_at=TIME,
    recon_started_at=TIME,
    check_type=TEXT,
    source_count=BIGINT,
    target_count=BIGINT,
    diff_count=BIGINT,
    recorded_at=TIME,
    remark=TEXT,
    file_kind=TEXT,
    file_count=BIGINT,
    source_total=BIGINT,
    target_total=BIGINT,
    job_status=TEXT,
    audit_column=TEXT,
    audit_col_type=TEXT,
    checkpoint_value=TIME,
    recon_status=TEXT,
)

SNAPSHOT_SCHEMA = schema(
    run_id=TEXT,
    run_kind=TEXT,
    task_name=TEXT,
    table_name=TEXT,
    side=TEXT,
    relation=TEXT,
    predicate=TEXT,
    row_count=BIGINT,
    error=TEXT,
    checkpoint_value=TIME,
)

SNAPSHOT_KEY = ["run_id", "table_name", "side"]
# recon_id alone is not unique: project "a" with table "b_c" collides with project "a_b" with table "c".
AUDIT_KEY = ["recon_id", "source_table"]

TABLE_SCHEMAS = {
    "source_rows": _build_row_schema(TIME),
    "db_target_rows": _build_row_schema(
        TIME, dsn=TEXT, delete_marker=TEXT, loaded_at=TIME
    ),
    "lake_rows": _build_row_schema(TEXT, loaded_at=TIME),
    "recon_projects": PROJECT_SCHEMA,
    "table_lists": _build_list_schema(),
    "audit_column_map": _build_list_schema(audit_column=TEXT),
    "target_name_map": _build_list_schema(target_table=TEXT),
    "route_map": _build_list_schema(target_system=TEXT),
    "table_catalog": schema(side=TEXT, schema_name=TEXT, table_name=TEXT),
    "recon_control": CONTROL_SCHEMA,
    "recon_audit": AUDIT_SCHEMA,
    "replica_edits": schema(
        edit_id=BIGINT,
        side=TEXT,
        schema_name=TEXT,
        table_name=TEXT,
        row_id=BIGINT,
        dsn=TEXT,
        payload=TEXT,
    ),
}
