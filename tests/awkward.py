"""Random edge-case dataset generator. All names and malformed values are synthetic."""

import random
from datetime import datetime, time, timedelta
from pathlib import Path

from countersign.defaults import RUN_TIME
from tests.estates import DAY, HOUR, MICROSECOND, DatasetBuilder, make_audit_record

SECOND = timedelta(seconds=1)

# The project/table pairs ("shop", "a_b") and ("shop_a", "b") produce the same record ID.
TABLE_NAMES = (
    "a_b",
    "b",
    "B",
    "it's ${env:HOME}\\",
    "größe_木_😀",
    "# off",
    "ｚ",
    "empty",
)

FILTER_SETTINGS = {
    "enable_dsn": "Y",
    "dsn_condition": " N ",
    "delete_column_name": "op",
}
PROJECTS = {
    "shop": (datetime(2024, 3, 30, 12), "ORACLE", "oracle ", FILTER_SETTINGS),
    "shop_a": (
        datetime(2024, 3, 31, 4, 17, 43, 500000),
        "MySQL",
        "HIVE",
        {"frequency_mins": 30},
    ),
    "mart": (
        datetime(2024, 2, 28, 8),
        " Teradata",
        "Oracle, Hive",
        {"db_name_att": "N"},
    ),
    "books": (
        datetime(2024, 2, 28),
        "as400db2",
        "AZURE_SQLDB,HIVE",
        {"frequency_mins": 5},
    ),
    "prefixed": (
        datetime(2024, 3, 1),
        None,
        "SqlServer",
        {"tbl_nm_prefix": "a_", "tbl_nm_suffix": "x"},
    ),
    "sharing": (
        datetime(2024, 3, 30, 12),
        "ORACLE",
        "ORACLE",
        {"enable_dsn": "Y", "dsn_condition": "N"},
    ),
    "no origin/ü=%": (
        datetime(2023, 12, 31),
        "POSTGRES",
        "ORACLE",
        {"enable_dsn": "Y"},
    ),
    "ahead": (
        RUN_TIME + HOUR,
        "TERADATA",
        "warehouse",
        FILTER_SETTINGS | {"frequency_mins": 0},
    ),
    "no_lake": (RUN_TIME, "ORACLE", None, {"db_name": " ", "schema_name": None}),
    "no_checkpoint": (None, "ORACLE", "hive", {}),
    "no_tables": (datetime(2024, 3, 1), "ORACLE", "ORACLE", {}),
}
AUDIT_COLUMNS = (
    "updated_at",
    "UPDATED_AT\r",
    " created_at",
    "updated_at",
    "changed_ymd",
    "other",
    "",
    None,
)
ROUTES = ("HIVE", " oracle", "Azure_Sqldb", "warehouse", "", None)

EDGE_CASE_TIMES = (
    datetime(1, 1, 3),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1970, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    RUN_TIME - DAY,
    RUN_TIME,
    RUN_TIME + MICROSECOND,
    datetime(2024, 5, 8),
    datetime(9999, 6, 30, 23, 59, 59, 999999),
    datetime(9999, 6, 30, 23, 59, 59, 999999),
    None,
)
EDGE_CASE_NUMBERS = (
    0,
    -20240301,
    240115,
    20240000,
    20240230,
    20240300,
    20240399,
    20231301,
    99999999,
    None,
)
EDGE_CASE_TEXTS = (
    "",
    "null",
    "2024-03-01",
    "2024-02-30 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01 10:00:00.",
    "2024-03-01 10:00:00.1234567",
    "2024-03-01 10:00:00Z",
    "2024-03-01 10:00:00\n",
    " 2024-03-01 10:00:00",
    "0000-01-01 00:00:00",
    "２０２４-03-01 10:00:00",
)
TIME_OFFSETS = (
    timedelta(),
    timedelta(),
    MICROSECOND,
    -MICROSECOND,
    SECOND / 2,
    SECOND,
    11 * HOUR,
)
DELAYS = (
    timedelta(),
    -SECOND,
    HOUR / 4,
    HOUR,
    5 * HOUR,
    DAY,
    DAY + MICROSECOND,
    3 * DAY,
)


def write_edge_case_dataset(base_dir: Path, seed: int) -> str:
    """Write the dataset generated from ``seed`` and return its directory."""
    builder = DatasetBuilder(base_dir / "estate")
    rng = random.Random(seed)
    _add_settings(builder, rng)
    _add_rows(builder, rng)
    _add_history(builder, rng)
    _add_shifted_table(builder)
    _add_edited_tables(builder, rng)
    return builder.folder


def _add_settings(builder: DatasetBuilder, rng: random.Random) -> None:
    defaults = {
        "schema_name": "live",
        "target_schema": "copy",
        "db_name": "lake",
        "audit_col_type": "T ",
    }
    builder.add(
        "recon_projects",
        (
            {
                "task_name": name,
                "db_type": db_type,
                "target_type": target_type,
                **defaults,
                **overrides,
            }
            for name, (_, db_type, target_type, overrides) in PROJECTS.items()
        ),
    )
    builder.add("recon_projects", [{"task_name": "no_control_row", **defaults}])
    checkpoints = {name: settings[0] for name, settings in PROJECTS.items()} | {
        "retired": RUN_TIME
    }
    builder.add(
        "recon_control",
        (
            {"task_name": name, "last_upd_value": value, "recon_datetime": RUN_TIME}
            for name, value in checkpoints.items()
        ),
    )

    def make_config_lines(count: int, **column_choices: tuple) -> list[dict]:
        return [
            {
                "task_name": project,
                "line_no": line_no,
                "table_name": rng.choice(("", "\t", " "))
                + rng.choice((*TABLE_NAMES, ""))
                + line_ending,
                **{
                    column: rng.choice(choices)
                    for column, choices in column_choices.items()
                },
            }
            for project in (*PROJECTS, "no_control_row", "no_settings")
            if project != "no_tables"
            for line_no, line_ending in enumerate(
                rng.choices(("", "", "\r", " \n"), k=count)
            )
        ]

    builder.add("table_lists", make_config_lines(7))
    builder.add("audit_column_map", make_config_lines(18, audit_column=AUDIT_COLUMNS))
    builder.add(
        "target_name_map", make_config_lines(3, target_table=("b ", "gone", "", None))
    )
    builder.add("route_map", make_config_lines(10, target_system=ROUTES))

    schemas = (
        ("SOURCE", "live"),
        ("DATABASE", "copy"),
        ("DATABASE", "live"),
        ("VIEW", "live"),
    )
    schemas += tuple(
        ("LAKE", name) for name in ("lake_RAW", "lake_RAW_ATT", "other_RAW", "copy")
    )
    catalog = [
        {"side": side, "schema_name": schema, "table_name": table}
        for side, schema in schemas
        for table in TABLE_NAMES
        if rng.random() < 0.93
    ]
    builder.add("table_catalog", catalog + catalog[::9])


def _add_rows(builder: DatasetBuilder, rng: random.Random) -> None:
    def sample_timestamp() -> datetime | None:
        if rng.random() < 0.3:
            return rng.choice(EDGE_CASE_TIMES)
        base_time = rng.choice(
            [settings[0] for settings in PROJECTS.values() if settings[0]]
        )
        base_time += rng.choice((0, 0, 1, 2, 6, 41, -1, -30)) * rng.choice(
            (HOUR / 2, 4 * HOUR, DAY)
        )
        return rng.choice(
            (base_time, base_time, datetime.combine(base_time, time.min))
        ) + rng.choice(TIME_OFFSETS)

    def format_or_corrupt(timestamp: datetime | None) -> str | None:
        return (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.15
            else timestamp and timestamp.isoformat(" ")
        )

    def replicate(row: dict, schema: str) -> list[dict]:
        has_typical_time = row["updated_at"] and row["updated_at"].year == 2024
        fault = rng.choice(
            (
                {},
                {},
                {},
                {},
                {"updated_at": sample_timestamp()},
                {"row_id": -row["row_id"]},
            )
        )
        sent_at = row["updated_at"] if has_typical_time else RUN_TIME
        return [
            row | fault | {"schema_name": schema, "loaded_at": sent_at + delay}
            for delay in rng.choices(DELAYS, k=rng.choice((0, 1, 1, 1, 1, 1, 2)))
        ]

    source_rows, db_rows, lake_rows = [], [], []
    for table in TABLE_NAMES[:-1]:
        for _ in range(rng.choice((3, 40, 120))):
            changed_at = sample_timestamp()
            changed_ymd = (
                changed_at
                and changed_at.year * 10000 + changed_at.month * 100 + changed_at.day
            )
            row = {
                "row_id": rng.randrange(60),
                "schema_name": "live",
                "table_name": table,
                "created_at": sample_timestamp(),
                "updated_at": sample_timestamp(),
                "changed_ymd": (
                    rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.3 else changed_ymd
                ),
                "payload": rng.choice((None, "", '{"note": "größe 木"}', "x" * 30_000)),
            }
            source_rows += [row] * rng.choice((1, 1, 1, 2))
            for target_row in replicate(row, "copy") + replicate(row, "live"):
                dsn = rng.choice(("N", "N", "N", "N", "n", "N ", "", None))
                delete_marker = rng.choice(
                    ("I", "I", "U", "U", "D", "d", "D ", "", None)
                )
                db_rows.append(
                    target_row | {"dsn": dsn, "delete_marker": delete_marker}
                )
            for target_row in (
                replicate(row, "lake_RAW")
                + replicate(row, "lake_RAW_ATT")
                + replicate(row, "copy")
            ):
                lake_rows.append(
                    target_row
                    | {
                        c: format_or_corrupt(target_row[c])
                        for c in ("created_at", "updated_at")
                    }
                )
    for name, rows in (
        ("source_rows", source_rows),
        ("db_target_rows", db_rows),
        ("lake_rows", lake_rows),
    ):
        rng.shuffle(rows)
        for part in range(3):
            builder.add(name, rows[part::3])


def _add_shifted_table(builder: DatasetBuilder) -> None:
    builder.project({"shifted": "updated_at"}, name="abroad")
    timestamps = [datetime(2024, 3, 1) + i * HOUR for i in range(4)]
    builder.source("shifted", *timestamps, None)
    builder.replica(
        "shifted",
        timestamps[0],
        *(ts - 5 * HOUR for ts in timestamps[1:]),
        timestamps[0],
    )


def _add_edited_tables(builder: DatasetBuilder, rng: random.Random) -> None:
    """Add two sources sharing a database target, a lake target, and edits, some of which match no row."""
    timestamps = [datetime(2024, 3, 18, 18) + i * DAY for i in range(5)]
    for dsn in ("E", "W"):
        builder.project(
            {"edited": "updated_at"},
            name=f"origin_{dsn}",
            **FILTER_SETTINGS | {"dsn_condition": dsn},
        )
        for delete_marker in ("I", "D"):
            builder.replica(
                "edited",
                *timestamps[:3],
                *timestamps[:3],
                dsn=dsn,
                delete_marker=delete_marker,
                payload="a",
            )
    builder.project(
        {"edited": "updated_at"},
        name="origin_lake",
        db_type="TERADATA",
        target_type="HIVE",
    )
    builder.source("edited", *timestamps, payload="a")
    builder.lake("edited", *timestamps[:4], payload="a")
    targets = (
        ("DATABASE", "copy", "E"),
        ("DATABASE", "copy", None),
        ("LAKE", "lake_RAW", None),
    )
    edits = (
        {
            "edit_id": edit_id,
            "side": side,
            "schema_name": schema,
            "table_name": "edited",
            "dsn": dsn,
        }
        | {"row_id": rng.randrange(5), "payload": rng.choice(("a", "a ", "", None))}
        for edit_id, (side, schema, dsn) in enumerate(rng.choices(targets, k=15))
    )
    builder.add("replica_edits", edits)


def _add_history(builder: DatasetBuilder, rng: random.Random) -> None:
    records = []
    for project in (
        "shop",
        "shop_a",
        "mart",
        "books",
        "no_checkpoint",
        "no_control_row",
        "retired",
    ):
        started_at = datetime(2023, 11, 1)
        failing_tables = set()
        for run_no in range(45):
            started_at += rng.choice(
                (MICROSECOND, HOUR / 7, 3 * HOUR, DAY, DAY, 4 * DAY)
            )
            started_at += 40 * DAY * (run_no == 20)
            base_checkpoint = datetime(2024, 2, 20) + run_no // 2 * DAY
            run_checkpoint = rng.choice(
                (
                    None,
                    base_checkpoint,
                    base_checkpoint,
                    base_checkpoint,
                    base_checkpoint - 3 * DAY,
                )
            )
            for table in rng.sample(TABLE_NAMES, rng.choice((2, 7, 8, 8))):
                failing_tables ^= {table} if rng.random() < 0.25 else set()
                for _ in range(rng.choice((1, 1, 1, 1, 2, 3))):
                    row_count = run_no + rng.randrange(4)
                    counts = [
                        row_count,
                        row_count + (table in failing_tables) * rng.choice((-2, 1)),
                    ]
                    counts = [
                        None if rng.random() < 0.03 else count for count in counts
                    ]
                    checkpoint = run_checkpoint if rng.random() < 0.9 else None
                    records.append(
                        make_audit_record(
                            started_at,
                            *counts,
                            project,
                            table,
                            checkpoint_value=checkpoint,
                        )
                    )
    for record_id in (
        "LOAD_shop_b_20240101000000",
        "RECON__b_20240101000000",
        "RECON_b_20240101000000",
        "RECON_shop_B_20240101000000",
        "RECON_shop_b_2024010100000",
        "RECON_shop_b_202401010000000",
        "RECON_shop_b_2024010100000x",
        "RECON_shop_b_20240101000000\n",
        "recon_shop_b_20240101000000",
        "RECON___b_20240101000000",
        "",
    ):
        records.append(
            make_audit_record(datetime(2024, 1, 1), 1, 2, table="b", recon_id=record_id)
        )
    rng.shuffle(records)
    for part in range(3):
        builder.add("recon_audit", records[part::3])
