"""Tests for appending and upserting budget sheets."""

import pytest

from cuadre import schemas
from cuadre.plans.budgets import load_budget_sheets, upsert_budgets, write_budget
from cuadre.sources.sheets import read_budget
from tests.support.builders import budget, make_budgets_df, make_df
from tests.support.compare import assert_same_rows, collect_rows

SHEET = """Fecha,Año,Mes,Rubro,Monto
2026-01-01,,,ocio,90
2026-01-20,2026,01,Ocio,80
2026-02-01,,,Ropa,
2026-02-01,,,Ropa,mucho
,,,Salud,10
"""


@pytest.fixture
def sheet_rows(spark, warehouse):
    existing_rows = [
        budget("2026-01-01", "OCIO", 100),
        budget("2026-01-01", "Luz", 5),
        budget("2026-01-01", None, 1),
    ]
    write_budget(warehouse, make_budgets_df(spark, *existing_rows))
    return read_budget(
        make_df(spark, [{"libro_id": 1, "csv_text": SHEET}], schemas.SHEET_TEXT)
    )


def test_load_appends_valid_rows_and_quarantines_invalid_rows(warehouse, sheet_rows):
    assert load_budget_sheets(warehouse, sheet_rows) == 3
    assert warehouse.read("presupuesto").count() == 6
    quarantined_df = warehouse.read("quarantined_budgets").select(
        "libro_id", "row_no", "reason"
    )
    assert_same_rows(quarantined_df, [(1, 5, "bad_cells"), (1, 6, "no_date")])


def test_upsert_is_idempotent(warehouse, sheet_rows):
    for outcome in ["updated", "unchanged"]:
        files_before = warehouse.read("presupuesto").inputFiles()
        merged_df = upsert_budgets(warehouse, sheet_rows)
        assert (warehouse.read("presupuesto").inputFiles() == files_before) == (
            outcome == "unchanged"
        )
        assert dict(collect_rows(merged_df, "categoria", "outcome")) == {
            "OCIO": outcome,
            "LUZ": "kept",
        }
        stored_df = warehouse.read("presupuesto").select(
            "year_text", "month_text", "categoria", "presupuesto"
        )
        assert_same_rows(
            stored_df, [("2026", "1", "OCIO", 80), ("2026", "1", "LUZ", 5)]
        )
        assert_same_rows(
            warehouse.read("quarantined_budgets").select("origin", "row_no", "reason"),
            [
                ("sheet", 4, "no_amount"),
                ("sheet", 5, "no_amount"),
                ("sheet", 6, "no_date"),
                ("stored", None, "no_category"),
            ],
        )
