"""End-to-end CLI tests, from project config files to persisted state."""

from datetime import datetime
from pathlib import Path

import pytest

from countersign.cli import main
from countersign.sources.estate import Dataset
from countersign.stores.state import FileStateStore
from countersign.stores.versioned import read_published
from tests.comparing import to_multiset
from tests.estates import CHECKPOINT, DAY, HOUR


def write_files(directory: Path, files: dict[str, str]) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> Path:
    """Create the shop project: orders targets a database replica missing a row; items targets the second lake zone."""
    home = tmp_path_factory.mktemp("projects")
    write_files(
        home / "shop",
        {
            "shop_CONNECTION.txt": f"# source\r\nCONNECTION_STRING = {home}/db\r\nDB_TYPE=Oracle\r\n"
            "SCHEMA_NAME=live\r\nTARGET=SQLSERVER,HIVE\r\nDB_NAME=shop\r\nDB_NAME_ATT=yes\r\n",
            "shop_TARGET_CONNECTION.txt": f"CONNECTION_STRING={home}/db\nSCHEMA_NAME=copy\n"
            "TBL_NM_PREFIX=stg_\nDELETE_COLUMN_NAME=op\nENABLE_DSN=Y\nDSN_CONDITION: a\\=b",
            "Tables_List.txt": "\N{BYTE ORDER MARK}orders\r\n\r\n items \norders\n",
            "Audit_List.txt": "orders=wrong\n# note\norders:CHANGED\nitems IF(id = 0, changed, NULL)\n",
            "Tables_List_Tgtwise.txt": "orders=azure_sqldb\n",
        },
    )
    source_df = spark.range(3).selectExpr(
        "id", f"TIMESTAMP_NTZ '{CHECKPOINT}' - id * INTERVAL 1 DAY AS changed"
    )
    source_df.write.parquet(f"{home}/db/live/orders.parquet")
    source_df.write.parquet(f"{home}/db/live/items.parquet")
    replica_df = source_df.selectExpr("*", "'a=b' AS DSN", "IF(id = 0, 'D', 'I') AS op")
    replica_df.write.parquet(f"{home}/db/copy/stg_orders.parquet")
    for zone, zone_df in (
        ("shop_RAW", source_df.limit(0)),
        ("shop_RAW_ATT", source_df),
    ):
        spark.sql(f"CREATE DATABASE {zone}")
        zone_df.write.saveAsTable(f"{zone}.items", "parquet")
    return home


def test_enrols_and_reconciles_project_and_advances_checkpoint(
    spark, home, work_dir, capsys
):
    assert main(["enrol", "shop", str(CHECKPOINT), "--state", work_dir]) == 0
    assert main(["enrol", "shop", "2020-01-01", "--state", work_dir]) == 2
    assert (
        main(["project", "shop", "-f", "60", "--home", str(home), "--state", work_dir])
        == 3
    )
    assert "mismatched_tables" in capsys.readouterr().out
    audit_df = Dataset(spark, work_dir).table("recon_audit")
    assert to_multiset(
        audit_df.select("target_db", "target_table", "source_count", "target_count")
    ) == {
        ("copy", "stg_orders", 3, 2): 1,
        ("shop", "items", 1, 1): 1,
    }
    control_df = (
        FileStateStore(spark, work_dir)
        .control.read()
        .select("last_upd_value", "source_db_type")
    )
    assert to_multiset(control_df) == {(CHECKPOINT + HOUR, "Oracle"): 1}


def test_diagnoses_failed_project_by_step_and_by_key(spark, home, work_dir):
    main(["enrol", "shop", str(CHECKPOINT), "--state", work_dir])
    path_args = ["--home", str(home), "--out", f"{work_dir}/out"]
    assert (
        main(["diagnose", "shop", "-f", "1440", "--state", work_dir, *path_args]) == 0
    )
    steps_df = read_published(spark, f"{work_dir}/out").filter("step_diff <> 0")
    assert to_multiset(
        steps_df.select("table_name", "checkpoint_value", "step_diff")
    ) == {("orders", CHECKPOINT, 1): 1}
    assert main(["diff", "shop", "orders:id", "items:id,changed", *path_args]) == 0
    assert to_multiset(read_published(spark, f"{work_dir}/out")) == {
        ("orders", "0", 1, 0, "MISSING", None): 1
    }


def test_window_run_does_not_require_checkpoint(spark, home, work_dir):
    window_args = ["INC", "2024-03-19", "2024-03-20"]
    assert (
        main(
            ["project", "--home", str(home), "--state", work_dir, "shop", *window_args]
        )
        == 0
    )
    audit_row = (
        Dataset(spark, work_dir)
        .table("recon_audit")
        .filter("source_table = 'orders'")
        .first()
    )
    assert (audit_row.checkpoint_value, audit_row.source_count) == (
        datetime(2024, 3, 19),
        1,
    )
    assert not Path(work_dir, "control").exists()


def test_window_run_advances_checkpoint_with_advance_flag(spark, home, work_dir):
    main(["enrol", "shop", str(CHECKPOINT), "--state", work_dir])
    window_args = ["INC", "2024-03-19", "2024-03-20"]
    assert (
        main(
            [
                "project",
                "shop",
                *window_args,
                "--advance",
                "--home",
                str(home),
                "--state",
                work_dir,
            ]
        )
        == 0
    )
    assert (
        FileStateStore(spark, work_dir).control.read().first().last_upd_value
        == CHECKPOINT + 4 * HOUR
    )


@pytest.mark.parametrize(
    "arguments, reason",
    [
        ("", "expected PROJECT"),
        ("shop -f", "expected PROJECT"),
        ("shop -f 0", "positive number"),
        ("shop -f soon", "positive number"),
        ("shop INC 2024-03-19 2024-03-20 -f 5", "expected PROJECT"),
        ("shop INC 2024-03-19 yesterday", "not a date"),
        ("unknown", "needs the file"),
        ("shop", "has no checkpoint"),
    ],
)
def test_validation_fails_before_any_write(home, work_dir, capsys, arguments, reason):
    assert (
        main(["project", *arguments.split(), "--home", str(home), "--state", work_dir])
        == 2
    )
    assert reason in capsys.readouterr().err
    assert not Path(work_dir).exists()


def test_dataset_job_accepts_parameters_as_cli_options(spark, estate, work_dir):
    estate.project({"orders": "updated_at"})
    options = ["--delays-mins", "5", "7", "--out", work_dir]
    assert main(["verdicts_by_settle_delay", estate.folder, *options]) == 0
    assert to_multiset(read_published(spark, work_dir).select("delay_mins")) == {
        (5,): 1,
        (7,): 1,
    }
