"""Helpers for building small test datasets row by row."""

import itertools
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from countersign.sources.schemas import TABLE_SCHEMAS

CHECKPOINT = datetime(2024, 3, 20, 12)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)

_DEFAULT_SETTINGS = {
    "db_type": "ORACLE",
    "schema_name": "live",
    "target_type": "ORACLE",
    "target_schema": "copy",
    "db_name": "lake",
}


class DatasetBuilder:
    """Test dataset builder. Each append writes one file, so a stream picks up its rows together."""

    def __init__(self, data_dir: Path) -> None:
        self.folder = str(data_dir)
        self._numbers = itertools.count(1)
        for name in TABLE_SCHEMAS:
            (data_dir / f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def add(self, name: str, rows: Iterable[Mapping]) -> None:
        """Append rows to the named table. Omitted columns are null."""
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        temp_path = Path(self.folder, f"{name}.parquet", ".arriving")
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"part-{next(self._numbers):04d}.parquet"))

    def project(
        self,
        tables: Mapping[str, str | None],
        name: str = "shop",
        checkpoint: datetime | None = CHECKPOINT,
        **settings: object,
    ) -> None:
        """Add a project and its catalog entries. ``tables`` maps table names to audit columns."""
        self.add(
            "recon_projects", [{"task_name": name, **_DEFAULT_SETTINGS, **settings}]
        )
        self.add("recon_control", [{"task_name": name, "last_upd_value": checkpoint}])
        config_lines = [
            {
                "task_name": name,
                "line_no": line_no,
                "table_name": table,
                "audit_column": column,
            }
            for line_no, (table, column) in enumerate(tables.items(), start=1)
        ]
        self.add("table_lists", config_lines)
        self.add("audit_column_map", config_lines)
        schemas = {"SOURCE": "live", "DATABASE": "copy", "LAKE": "lake_RAW"}
        entries = [
            {"side": s, "schema_name": schemas[s], "table_name": t}
            for s in schemas
            for t in tables
        ]
        self.add("table_catalog", entries)

    def source(
        self, table: str, *timestamps: datetime | None, **columns: object
    ) -> None:
        """Add one source row per ``updated_at`` timestamp, with row IDs starting at 1."""
        self.add("source_rows", _make_rows("live", table, timestamps, columns))

    def replica(
        self, table: str, *timestamps: datetime | None, **columns: object
    ) -> None:
        """Add one database target row per ``updated_at`` timestamp, with row IDs starting at 1."""
        self.add(
            "db_target_rows",
            _make_rows("copy", table, timestamps, {"loaded_at": CHECKPOINT} | columns),
        )

    def lake(
        self,
        table: str,
        *timestamps: datetime | str | None,
        zone: str = "lake_RAW",
        **columns: object,
    ) -> None:
        """Add one lake row per ``updated_at`` timestamp (stored as a string), with row IDs starting at 1."""
        timestamp_strings = [None if ts is None else str(ts) for ts in timestamps]
        self.add(
            "lake_rows",
            _make_rows(
                zone, table, timestamp_strings, {"loaded_at": CHECKPOINT} | columns
            ),
        )

    def catalog(self, side: str, schema: str, *tables: str) -> None:
        """Add tables to the catalog."""
        self.add(
            "table_catalog",
            ({"side": side, "schema_name": schema, "table_name": t} for t in tables),
        )

    def both(self, table: str, *timestamps: datetime | None, **columns: object) -> None:
        """Add matching rows to the source and the database target."""
        self.source(table, *timestamps, **columns)
        self.replica(table, *timestamps, **columns)


def make_audit_record(
    started_at: datetime,
    source_count: int | None,
    target_count: int | None,
    project: str = "shop",
    table: str = "orders",
    **columns: object,
) -> dict:
    """Build a legacy audit record, marked PASSED regardless of the counts."""
    record_id = f"RECON_{project}_{table}_{started_at:%Y%m%d%H%M%S}"
    defaults = {
        "check_type": "COUNT",
        "diff_count": 0,
        "file_kind": "part-files",
        "file_count": 0,
    }
    return {
        "recon_id": record_id,
        "job_id": record_id,
        "source_table": table,
        "job_started_at": started_at,
        "source_count": source_count,
        "target_count": target_count,
        "remark": "NULL",
        "job_status": "SUCCESS",
        "recon_status": "PASSED",
        **defaults,
        **columns,
    }


def _make_rows(
    schema: str, table: str, timestamps: Iterable, columns: Mapping
) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "schema_name": schema,
            "table_name": table,
            "updated_at": ts,
            **columns,
        }
        for row_id, ts in enumerate(timestamps, start=1)
    ]
