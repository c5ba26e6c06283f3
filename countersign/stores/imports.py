"""Business tables imported into a dataset, each of which can be replaced independently."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from countersign.session import run_concurrently
from countersign.sources.local import create_local_df
from countersign.sources.schemas import ROW_TABLES, TABLE_SCHEMAS, TEXT, Side, schema
from countersign.stores.versioned import VersionedTable

IMPORTS_DIR = "imports"

_CATALOG_KEY = ["side", "schema_name", "table_name"]
_CATALOG_SCHEMA = schema(side=TEXT, schema_name=TEXT, table_name=TEXT, location=TEXT)


class ImportedTables:
    """Stores each table import in a new directory and tracks current locations in a versioned catalog."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._folder = f"{data_dir}/{IMPORTS_DIR}"
        self._catalog = VersionedTable(
            spark, f"{self._folder}/table_catalog", _CATALOG_SCHEMA
        )

    def replace(self, tables: Mapping[tuple[Side, str, str], DataFrame]) -> None:
        """Atomically replace tables keyed by (side, schema, name), each given in its side's row schema."""
        locations = {key: f"rows-{uuid.uuid4().hex}" for key in tables}
        run_concurrently(
            self._spark,
            lambda k: tables[k].write.parquet(f"{self._folder}/{locations[k]}"),
            tables,
        )
        entries = (
            dict(zip(_CATALOG_SCHEMA.names, (*key, location)))
            for key, location in locations.items()
        )
        df = create_local_df(self._spark, _CATALOG_SCHEMA, entries)
        self._catalog.publish(
            self._catalog.read()
            .join(df, _CATALOG_KEY, "left_anti")
            .union(df)
            .hint("rebalance")
        )

    def overlay(self, name: str, base_df: DataFrame) -> DataFrame:
        """Merge imports into a dataset's catalog or row table, replacing tables with the same name."""
        catalog_df = self._catalog.read()
        if name == "table_catalog":
            return base_df.join(catalog_df, _CATALOG_KEY, "left_anti").union(
                catalog_df.select(_CATALOG_KEY)
            )
        entries_df = catalog_df.filter(
            catalog_df["side"] == next(s.value for s in Side if ROW_TABLES[s] == name)
        )
        paths = [
            f"{self._folder}/{entry.location}"
            for entry in entries_df.select("location").collect()
        ]
        if not paths:
            return base_df
        imported_df = self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)
        return imported_df.unionByName(
            base_df.join(entries_df, _CATALOG_KEY[1:], "left_anti")
        )
