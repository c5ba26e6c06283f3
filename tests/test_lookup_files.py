"""Tests for importing lookup files in Java properties format."""

import random
from pathlib import Path

import pytest

from countersign.errors import SetupError
from countersign.plans.setup.lookups import import_lookups
from countersign.plans.setup.settings import resolve_manifest
from tests.comparing import to_multiset

ESCAPED = ["\\", "\\u", "=", " ", "t", "f", "q", "u00e9", "uD83D\\uDE00"]
FRAGMENTS = [
    *"ab=: \t\f#!é\n\r",
    "\r\n",
    "x\\\n  ",
    "x\\\r\n",
    "\n# note\\\n",
    *(f"\\{e}" for e in ESCAPED),
]


def write_lookup(projects_dir: Path, project: str, filename: str, text: str) -> None:
    (projects_dir / project).mkdir(parents=True, exist_ok=True)
    (projects_dir / project / filename).write_bytes(text.encode())


def test_imported_lookups_replace_dataset_lookups(spark, estate, tmp_path):
    estate.project({"a": "old", "b": "old", "c": "old"})
    projects_dir = tmp_path / "projects"
    write_lookup(
        projects_dir,
        "shop",
        "Audit_List.txt",
        "a=x\na:created_at\n! c=x\nb upd\\\n   ated_at\n",
    )
    write_lookup(projects_dir, "100% a+b", "Tables_List_Tgtwise.txt", "a\n")
    assert set(
        to_multiset(import_lookups(spark, str(projects_dir), estate.folder))
    ) == {
        ("shop", "audit_column_map", "a", "created_at", 2),
        ("shop", "audit_column_map", "b", "updated_at", 1),
        ("100% a+b", "route_map", "a", None, 1),
    }
    manifest_df = resolve_manifest(spark, estate.folder).select(
        "table_name", "audit_column"
    )
    assert set(to_multiset(manifest_df)) == {
        ("a", "created_at"),
        ("b", "updated_at"),
        ("c", None),
    }


@pytest.mark.parametrize("line", [r"a=\u12", r"\uD83D=half a character"])
def test_malformed_escape_raises_error_with_filename(spark, tmp_path, work_dir, line):
    write_lookup(tmp_path, "shop", "Audit_List.txt", line)
    with pytest.raises(SetupError, match="shop/Audit_List.txt has a malformed"):
        import_lookups(spark, str(tmp_path), work_dir)
    assert not Path(work_dir).exists()


def test_directory_without_lookups_returns_no_rows(spark, tmp_path):
    assert import_lookups(spark, str(tmp_path)).isEmpty()
