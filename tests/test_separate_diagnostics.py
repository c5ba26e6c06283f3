"""Tests for diagnosing when and why separately stored tables differ."""

import json
from collections import Counter

import pytest

from countersign.errors import SetupError
from countersign.plans.keys.mismatches import row_key_mismatches
from countersign.plans.separate.keys import KeyedTablePair, diff_tables
from countersign.plans.separate.stacking import (
    TableImportSpec,
    import_tables,
    stack_separate_tables,
)
from countersign.sources.estate import Dataset
from countersign.sources.schemas import Side
from tests.comparing import to_multiset
from tests.estates import CHECKPOINT, DAY, MICROSECOND


def test_diff_handles_null_and_duplicate_keys(spark):
    def make_df(values: str):
        return spark.sql(
            f"SELECT *, map('k', array(1, NULL)) AS m FROM VALUES {values} t(id, `line no`, b, a)"
        )

    common_rows = "(1, 1, 'x', 'y'), (1, 1, 'x', 'y'), (NULL, NULL, NULL, NULL)"
    source = make_df(
        f"""{common_rows}, (2, NULL, 'x', 'y'), (3, 1, 'x', 'y'), (5, 1, 'x', NULL), (6, 1, 'x', 'y'),
            (7, 1, 'p', 'q'), (7, 1, 'r', 's')"""
    )
    replica = make_df(
        f"""{common_rows}, (3, 1, 'x', 'y'), (3, 1, 'x', 'y'), (4L, 1, 'x', 'y'), (5, 1, NULL, 'x'), (6, 1, 'x ', 'y'),
            (7, 1, 'p', 's'), (7, 1, 'r', 'q')"""
    )
    pair = KeyedTablePair(
        "t", ["id", "line no"], source, replica.selectExpr("'N' AS dsn", "*")
    )
    assert set(to_multiset(diff_tables(spark, [pair]).drop("table_name"))) == {
        ("2|", 1, 0, "MISSING", None),
        ("3|1", 1, 2, "COUNT_DIFFERS", None),
        ("4|1", 0, 1, "ORPHAN", None),
        ("5|1", 1, 1, "CHANGED", "a,b"),
        ("6|1", 1, 1, "CHANGED", "b"),
        ("7|1", 2, 2, "CHANGED", ""),
    }
    with pytest.raises(SetupError, match="lacks the columns"):
        diff_tables(spark, [KeyedTablePair("t", ["id"], source, replica.drop("a"))])


def test_diff_handles_edge_case_keys_and_empty_tables(spark):
    def make_df(values: str):
        return spark.sql(f"SELECT double(id) AS id, a FROM VALUES {values} t(id, a)")

    source = make_df("(NULL, 'x'), (NULL, 'x'), ('NaN', NULL), ('-0.0', 'x')")
    replica = make_df("(NULL, 'x'), (NULL, NULL), ('NaN', ''), ('0.0', 'y')")
    empty = source.limit(0)
    pairs = {
        "full": (source, replica),
        "lost": (source, empty),
        "new": (empty, replica),
        "void": (empty, empty),
    }
    diff_df = diff_tables(
        spark, [KeyedTablePair(name, ["id"], *pair) for name, pair in pairs.items()]
    )
    assert to_multiset(diff_df) == Counter(
        row
        for key, count in {"": 2, "NaN": 1, "0.0": 1}.items()
        for row in (
            ("full", key, count, count, "CHANGED", "a"),
            ("lost", key, count, 0, "MISSING", None),
            ("new", key, 0, count, "ORPHAN", None),
        )
    )


def test_imports_are_readable_by_dataset_jobs_and_overwrite_only_matching_tables(
    spark, estate
):
    estate.project({"orders": "updated_at", "items": None})
    estate.source("orders", CHECKPOINT)
    estate.source("items", None)
    timestamp = f"TIMESTAMP_NTZ '{CHECKPOINT - MICROSECOND}'"
    df = spark.sql(
        f"SELECT *, {timestamp} AS ts, {timestamp} AS due FROM VALUES (1, NULL, ' é '), (NULL, 1, NULL) t(a, b, c)"
    )
    dataset = Dataset(spark, estate.folder)

    def make_spec(side: Side, schema: str, orders_df) -> TableImportSpec:
        return TableImportSpec(
            side, schema, "orders", orders_df, ["a", "b"], {"updated_at": "ts"}
        )

    def collect_mismatches():
        return to_multiset(
            row_key_mismatches(spark, estate.folder).select("table_name", "kind")
        )

    upcast_df = df.filter("a = 1").withColumn("a", df["a"].cast("decimal(20)"))
    import_tables(
        dataset,
        [
            make_spec(Side.SOURCE, "live", df),
            make_spec(Side.DATABASE, "copy", upcast_df),
        ],
    )
    assert collect_mismatches() == {("orders", "MISSING"): 1, ("items", "MISSING"): 1}
    payload = json.loads(dataset.rows(Side.DATABASE).first().payload)
    assert payload == {
        "a": 1,
        "b": None,
        "c": " é ",
        "due": "2024-03-20T11:59:59.999999",
    }

    import_tables(
        dataset,
        [make_spec(Side.SOURCE, schema, df.limit(0)) for schema in ("live", "new")],
    )
    assert collect_mismatches() == {("orders", "ORPHAN"): 1, ("items", "MISSING"): 1}
    catalog_df = dataset.table("table_catalog").filter(
        "side = 'SOURCE' AND table_name = 'orders'"
    )
    assert to_multiset(catalog_df.select("schema_name")) == {("live",): 1, ("new",): 1}


def test_sample_tables_round_trip_through_stacking(spark, sample_estate):
    stacked_df = stack_separate_tables(spark, sample_estate)
    for name, audit_col in {
        "orders": "o_orderdate",
        "lineitem": "l_shipdate",
        "events": "ts",
        "customer": "",
    }.items():
        input_df, table_df = spark.read.parquet(
            f"{sample_estate}/{name}.parquet"
        ), stacked_df.filter(f"table_name = '{name}'")
        parsed_df = table_df.selectExpr(
            "*", f"from_json(payload, '{input_df.schema.toDDL()}') AS row"
        )
        columns = (
            "nvl(created_at, updated_at)" if c == audit_col else f"row.{c}"
            for c in input_df.columns
        )
        assert (
            table_df.count() == input_df.count()
            and parsed_df.selectExpr(*columns).exceptAll(input_df).isEmpty()
        )
