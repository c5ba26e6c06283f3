"""Unoptimized DuckDB reference queries that the tests compare job results against."""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SHARED_SQL_PATH = PACKAGE_DIR / "operators" / "estate_terms.sql"


def load_statements(sql_dir: Path = PACKAGE_DIR) -> dict[str, str]:
    """Load each ``.sql`` file under ``sql_dir`` as one query over a dataset's tables, keyed by file stem."""
    shared_sql = SHARED_SQL_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(sql_dir.rglob("*.sql"))
        if path != SHARED_SQL_PATH
    }
