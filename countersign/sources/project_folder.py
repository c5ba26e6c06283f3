"""Load a project's settings from its folder of text configuration files."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from countersign.errors import SetupError
from countersign.functions.expressions import literal
from countersign.sources import files
from countersign.sources.jdbc import Database
from countersign.sources.local import create_local_df
from countersign.sources.properties import read_entries, read_properties
from countersign.sources.schemas import PROJECT_SCHEMA, TABLE_SCHEMAS, Side
from countersign.sources.settings import Settings
from countersign.sources.tables import (
    CatalogTables,
    DatabaseTables,
    ParquetTables,
    TableSpace,
)

# Project configuration files. Only the source connection and the table list are required.
SOURCE_CONNECTION_FILE = "{project}_CONNECTION.txt"
TARGET_CONNECTION_FILE = "{project}_TARGET_CONNECTION.txt"
TABLE_LIST_FILE = "Tables_List.txt"
LOOKUP_FILES = {
    "audit_column_map": "Audit_List.txt",
    "target_name_map": "Target_Table_Name_List.txt",
    "route_map": "Tables_List_Tgtwise.txt",
}

# Map each project settings column to its key in the source or target connection file.
SOURCE_KEYS = {
    "db_type": "DB_TYPE",
    "schema_name": "SCHEMA_NAME",
    "audit_col_type": "AUDIT_COL_TYPE",
    "target_type": "TARGET",
    "db_name": "DB_NAME",
    "db_name_att": "DB_NAME_ATT",
}
TARGET_KEYS = {
    "target_schema": "SCHEMA_NAME",
    "tbl_nm_prefix": "TBL_NM_PREFIX",
    "tbl_nm_suffix": "TBL_NM_SUFFIX",
    "delete_column_name": "DELETE_COLUMN_NAME",
    "enable_dsn": "ENABLE_DSN",
    "dsn_condition": "DSN_CONDITION",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into ``line_no`` and ``line`` columns, using ``wholetext`` to preserve line order."""
    # Strip the byte order mark and the trailing newline.
    text_expr = r"regexp_replace(value, r'\A\x{FEFF}|\n\z', '')"
    return (
        spark.read.text(path, wholetext=True)
        .selectExpr(rf"posexplode(split({text_expr}, '\n')) AS (nth, line)")
        .selectExpr("nth + 1L AS line_no", "line")
    )


def build_lookup_tables(
    entries_df: DataFrame, project_expr: str
) -> dict[str, DataFrame]:
    """Split file entries into the three lookup tables, using the SQL ``project_expr`` as ``task_name``."""
    return {
        name: entries_df.filter(f"endswith(file, '/{file_name}')").selectExpr(
            f"{project_expr} AS task_name",
            "line_no",
            "name AS table_name",
            f"value AS {TABLE_SCHEMAS[name].names[-1]}",
        )
        for name, file_name in LOOKUP_FILES.items()
    }


@dataclass(frozen=True)
class ProjectFolder:
    """Reader for the configuration files in ``<home>/<project>``."""

    spark: SparkSession
    home: str
    project: str

    def path(self, file_name: str) -> str:
        """Return the path of a file in the project folder."""
        return f"{self.home}/{self.project}/{file_name.format(project=self.project)}"

    @cached_property
    def source(self) -> dict[str, str]:
        """The source connection properties."""
        return read_properties(self.spark, self._required(SOURCE_CONNECTION_FILE))

    @cached_property
    def target(self) -> dict[str, str]:
        """The target connection properties, or an empty dict if there is no file (lake targets need none)."""
        path = self.path(TARGET_CONNECTION_FILE)
        return (
            read_properties(self.spark, path) if files.exists(self.spark, path) else {}
        )

    def settings(self, frequency_mins: int | None = None) -> Settings:
        """Load the project's settings with the same schemas as a dataset's, excluding credentials."""
        row = {"task_name": self.project, "frequency_mins": frequency_mins}
        row |= {column: self.source.get(key) for column, key in SOURCE_KEYS.items()}
        row |= {column: self.target.get(key) for column, key in TARGET_KEYS.items()}
        table_list_df = read_lines(
            self.spark, self._required(TABLE_LIST_FILE)
        ).selectExpr(
            f"{literal(self.project)} AS task_name", "line_no", "line AS table_name"
        )
        paths = [
            path
            for path in map(self.path, LOOKUP_FILES.values())
            if files.exists(self.spark, path)
        ]
        lookups = build_lookup_tables(
            read_entries(self.spark, paths), literal(self.project)
        )
        return Settings(
            create_local_df(self.spark, PROJECT_SCHEMA, [row]), table_list_df, **lookups
        )

    def table_spaces(self) -> dict[Side, TableSpace]:
        """Return each side's ``TableSpace``. A connection string is a JDBC URL or a Parquet directory."""
        if "CONNECTION_STRING" not in self.source:
            raise SetupError(
                f"{self.path(SOURCE_CONNECTION_FILE)} has no CONNECTION_STRING"
            )
        spaces = {
            Side.SOURCE: self._space(self.source),
            Side.LAKE: CatalogTables(self.spark),
        }
        if "CONNECTION_STRING" in self.target:
            spaces[Side.DATABASE] = self._space(self.target)
        return spaces

    def _space(self, properties: dict[str, str]) -> TableSpace:
        location = properties["CONNECTION_STRING"]
        if location.lower().startswith("jdbc:"):
            database = Database(
                self.spark,
                location,
                properties.get("USERNAME"),
                properties.get("PASSWORD"),
            )
            return DatabaseTables(database)
        return ParquetTables(self.spark, location)

    def _required(self, file_name: str) -> str:
        path = self.path(file_name)
        if not files.exists(self.spark, path):
            raise SetupError(f"project {self.project} needs the file {path}")
        return path
