"""Tests for the warehouse load, datamart and CLI, using a small synthetic dataset with hand-computed results."""

import json
from datetime import date, datetime

import pytest

from forecourt import cli, schemas
from forecourt.dealer import Dealer
from forecourt.jobs.warehouse import QUARANTINE_TABLE, Warehouse
from forecourt.sources.table import Table
from tests.support import assert_same_rows, write_tables

ENTERED = datetime(2025, 9, 1)
CORRECTED = datetime(2025, 9, 2)

TABLES = {
    "customers_raw": [
        (1, " Wulan ", "21/07/1988", ENTERED),
        (2, "pt Angkut", None, ENTERED),
    ],
    "customers_load": [
        (5, 3, "Second offer", None, ENTERED),
        (4, 3, "First offer", None, CORRECTED),
        (3, 2, "Renamed", "2000-01-01", ENTERED),
        (2, None, "No id", None, ENTERED),
    ],
    "sales_raw": [
        ("V1", 1, "ARENA", date(2025, 4, 2), "180.000.000", ENTERED),
        ("v1", 1, "Aréna", date(2025, 4, 2), "180.000.000", CORRECTED),
        ("V2", 2, "arena", date(2025, 4, 30), "170.000.000", ENTERED),
        ("V3", 2, "BORA", date(2025, 4, 9), "410.000.000", ENTERED),
        ("V4", 2, "BORA", date(2025, 2, 9), "400.000.000", ENTERED),
        ("V5", None, None, None, None, None),
    ],
    "after_sales_raw": [
        *(
            (f"T{day}", "V3", 2, "BORA", date(2025, 5, day), "RTN", ENTERED)
            for day in range(1, 6)
        ),
        ("t1", "V1", 1, "ARENA", date(2024, 5, 1), "FIX", CORRECTED),
        ("T6", "V1", 1, "ARENA", date(2025, 6, 1), "FIX", ENTERED),
        ("T7", "V9", 9, "ZETA", date(2024, 6, 1), "FIX", ENTERED),
    ],
    "customer_addresses": [
        (1, 1, "Elm 1", "x", "y", ENTERED, CORRECTED),
        (2, 1, "Oak 2", "x", "y", CORRECTED, None),
    ],
}
EXPECTED_MONTHLY_SALES = [
    (None, "UNCLASSIFIED", None, None),
    ("2025-02", "MEDIUM", "BORA", 400_000_000),
    ("2025-04", "HIGH", "BORA", 410_000_000),
    ("2025-04", "LOW", "ARENA", 350_000_000),
]
EXPECTED_SERVICE_PRIORITY = [
    ("2024", "V9", None, "-", 1, "LOW"),
    ("2025", "V3", "pt Angkut", "-", 5, "MED"),
    ("2025", "V1", "Wulan", "Oak 2", 1, "LOW"),
]


@pytest.fixture
def dealer(spark, tmp_path):
    return Dealer(spark, write_tables(tmp_path, **TABLES))


def test_load_quarantines_rows_by_first_error_without_reserving_their_ids(
    spark, tmp_path
):
    warehouse = Warehouse(spark, "checked_load")
    warehouse.create_if_absent(str(tmp_path))
    rows = {
        1: (None, "x" * 201),
        2: (7, "x" * 201),
        3: (7, "🚗" * 200),
        4: (7, "Later"),
        5: (7, "x" * 201),
    }
    batch_df = spark.createDataFrame(
        [(row_no, *row, None, None) for row_no, row in rows.items()],
        schemas.CUSTOMER_BATCH_SCHEMA,
    )
    warehouse.load("customers_raw", batch_df)
    assert_same_rows(warehouse.table("customers_raw").select("id", "name"), [rows[3]])
    name_expr = "get_json_object(whole_row, '$.name')"
    quarantined_df = warehouse.table(QUARANTINE_TABLE).selectExpr(
        "row_no", "reason", "column_name", name_expr
    )
    errors = [
        (1, "null_key", "id"),
        (2, "too_long", "name"),
        (4, "duplicate_key", "id"),
        (5, "too_long", "name"),
    ]
    assert_same_rows(quarantined_df, [(*error, rows[error[0]][1]) for error in errors])
    with pytest.raises(ValueError, match="7"):
        warehouse.insert("customers_raw", batch_df.filter("row_no = 4"))


def test_warehouse_setup_and_load_are_idempotent(spark, dealer, tmp_path):
    warehouse = Warehouse(spark, "repeated_load")
    warehouse.create_if_absent(str(tmp_path / "warehouse"))
    warehouse.insert("customers_raw", dealer.table("customers_raw"))
    for _ in range(2):
        warehouse.create_if_absent(str(tmp_path / "warehouse"))
        warehouse.insert_new_customers(dealer.table("customers_load"))
        inserted_row = (3, "First offer", None, CORRECTED)
        assert_same_rows(
            warehouse.table("customers_raw"), [*TABLES["customers_raw"], inserted_row]
        )


class TestCommandLine:
    @pytest.fixture
    def run(self, dealer, tmp_path, capsys):
        def run_command(*args):
            cli.main(
                [
                    *map(str, args),
                    "--data-dir",
                    dealer.data_dir,
                    "--report-dir",
                    str(tmp_path / "reports"),
                ]
            )
            return json.loads(capsys.readouterr().out)

        return run_command

    def test_sql_files_can_use_cleaning_views(self, run, tmp_path):
        (tmp_path / "units.sql").write_text(
            "-- Units sold\nSELECT count(*) AS units FROM sales_clean;\n"
        )
        summary = run("sql", "--reports", tmp_path / "units.sql")
        assert summary == {
            "cleaning_steps": 0,
            "report_steps": 1,
            "reports": ["report_1"],
        }

    def test_runs_query_by_name(self, run):
        assert run("query", "sales_clean") == {"rows": 5}
