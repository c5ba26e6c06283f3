"""Tests for resolving and validating manually maintained settings."""

import pytest

from countersign.errors import SetupError
from countersign.operators.manifest import load_checkpointed_manifest
from countersign.plans.setup.settings import (
    load_table_lists,
    resolve_manifest,
    validate_project_setup,
)
from countersign.sources.estate import Dataset
from countersign.stores.versioned import read_published
from tests.comparing import to_multiset
from tests.estates import CHECKPOINT


def add_lookup_lines(
    estate, lookup_name: str, value_column: str, *lines: tuple[str, str | None]
) -> None:
    estate.add(
        lookup_name,
        (
            {
                "task_name": "shop",
                "line_no": line_no,
                "table_name": table,
                value_column: value,
            }
            for line_no, (table, value) in enumerate(lines, start=10)
        ),
    )


@pytest.mark.parametrize(
    "prefix, sales, customer",
    [("stg_", "stg_sales", "stg_customer"), (" ", "sales_v2", "customer_v2")],
)
def test_resolves_routes_and_target_names(spark, estate, prefix, sales, customer):
    tables = {
        "orders": "updated_at",
        "lineitem": " Created_At",
        "customer": "",
        "nation": None,
    }
    estate.project(
        tables, target_type="Oracle,Hive", tbl_nm_prefix=prefix, tbl_nm_suffix="_v2"
    )
    add_lookup_lines(
        estate,
        "target_name_map",
        "target_table",
        ("orders", "sales"),
        ("nation", "country"),
    )
    add_lookup_lines(
        estate,
        "route_map",
        "target_system",
        ("orders", "oracle"),
        ("customer", "AZURE_SQLDB"),
    )
    assert set(
        to_multiset(
            resolve_manifest(spark, estate.folder).drop("task_name", "source_schema")
        )
    ) == {
        ("orders", "updated_at", "ORACLE", "copy", sales),
        ("lineitem", "Created_At", "HIVE", "lake_RAW", "lineitem"),
        ("customer", None, "SQLSERVER", "copy", customer),
        ("nation", None, "HIVE", "lake_RAW", "country"),
    }


def test_lookup_is_case_sensitive_and_uses_last_entry_even_if_blank(spark, estate):
    estate.project(
        {"a": "updated_at", "b": "updated_at"}, target_type="HIVE", db_name_att="N"
    )
    add_lookup_lines(
        estate, "audit_column_map", "audit_column", ("a ", " "), ("B", "created_at")
    )
    manifest_df = resolve_manifest(spark, estate.folder).select(
        "table_name", "audit_column", "target_schema"
    )
    assert set(to_multiset(manifest_df)) == {
        ("a", None, "lake_RAW_ATT"),
        ("b", "updated_at", "lake_RAW_ATT"),
    }


def test_rejected_lines_are_stored_verbatim(spark, estate, work_dir):
    estate.project({"orders\r": None, " orders": None, "\t": None, "# note": None})
    load_table_lists(spark, estate.folder, work_dir)
    manifest_df = read_published(spark, f"{work_dir}/manifest").select("table_name")
    rejected_df = read_published(spark, f"{work_dir}/rejected_lines").select(
        "raw_line", "line_status"
    )
    assert set(to_multiset(manifest_df)) == {("orders",), ("# note",)}
    assert set(to_multiset(rejected_df)) == {(" orders", "REPEATED"), ("\t", "BLANK")}


def test_project_passes_validation_until_another_shares_its_target(spark, estate):
    estate.project({"orders": "updated_at"})
    assert validate_project_setup(spark, estate.folder).isEmpty()
    estate.project(
        {"orders": "updated_at"}, name="tagged", enable_dsn="Y", dsn_condition="T"
    )
    assert set(to_multiset(validate_project_setup(spark, estate.folder))) == {
        ("shop", "orders", "SHARED_TARGET")
    }


def test_rejects_duplicate_control_rows_for_project(spark, estate):
    estate.project({"orders": None})
    estate.add("recon_control", [{"task_name": "shop", "last_upd_value": CHECKPOINT}])
    with pytest.raises(SetupError, match="more than one"):
        load_checkpointed_manifest(Dataset(spark, estate.folder))
