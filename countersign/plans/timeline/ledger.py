"""A persistent ledger of daily row counts, updated incrementally with each load."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from countersign.functions.expressions import parse_exprs
from countersign.functions.verdicts import DIFF_COUNT, RECON_STATUS
from countersign.operators.counts import SIDE_COUNTS
from countersign.operators.manifest import TABLE_KEY, Manifest
from countersign.operators.rows import ManifestRowJoiner, RowReader
from countersign.sources.schemas import BIGINT, INT, TEXT, schema
from countersign.stores.versioned import VersionedTable

LEDGER_SCHEMA = schema(
    task_name=TEXT,
    table_name=TEXT,
    audit_date=DateType(),
    source_count=BIGINT,
    target_count=BIGINT,
    diff_count=BIGINT,
    load_count=INT,
    recon_status=TEXT,
)
_ENTRY_KEY = [*TABLE_KEY, "audit_date"]
_ROW_COLUMNS = (*TABLE_KEY, "date(audit_time) AS audit_date", "is_source")


class DailyLedger:
    """Daily source and target row counts for each table with an audit column.

    Each load ID is committed atomically with its counts in a single version. This makes loads
    idempotent: a replayed load is skipped without being read, even after a restart.
    """

    def __init__(self, manifest: Manifest, path: str) -> None:
        self._manifest = manifest
        self._table = VersionedTable(manifest.tables.sparkSession, path, LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        """Read the ledger. ``load_count`` is the number of replica loads that added rows to an entry."""
        return self._table.read()

    def add_source_load(self, load_id: str, read_rows: RowReader) -> bool:
        """Add the row counts from a source load. Return False if it was already applied."""
        return self._add(f"source-{load_id}", read_rows, is_source=True)

    def add_replica_load(self, load_id: str, read_rows: RowReader) -> bool:
        """Add the active row counts from a database and lake load. Return False if it was already applied."""
        return self._add(f"replica-{load_id}", read_rows, is_source=False)

    def _add(self, label: str, read_rows: RowReader, is_source: bool) -> bool:
        if self._table.labelled(label):
            return False
        joiner = ManifestRowJoiner(self._manifest, read_rows)
        rows_df = (
            joiner.source(*_ROW_COLUMNS) if is_source else joiner.target(*_ROW_COLUMNS)
        )
        load_counts_df = (
            rows_df.filter("audit_date IS NOT NULL")
            .groupBy(_ENTRY_KEY)
            .agg(*parse_exprs(*SIDE_COUNTS, f"{0 if is_source else 1} AS load_count"))
        )
        agg_exprs = (
            f"sum({c}) AS {c}" for c in ("source_count", "target_count", "load_count")
        )
        merged_df = (
            load_counts_df.unionByName(self.read().select(load_counts_df.columns))
            .groupBy(_ENTRY_KEY)
            .agg(*parse_exprs(*agg_exprs))
            .selectExpr(
                "* EXCEPT (load_count)",
                DIFF_COUNT,
                "int(load_count) AS load_count",
                RECON_STATUS,
            )
        )
        self._table.publish(merged_df, label)
        return True
