"""Query tests on small ledgers with hand-computed results, covering each rule's boundary cases."""

from datetime import date, datetime

import pytest

from cuadre.queries import all_queries
from tests.support.builders import budget, day, entry, export_row, income, upload
from tests.support.compare import assert_same_rows
from tests.support.snapshots import write_snapshot


@pytest.fixture
def check(spark, tmp_path_factory):
    """Return a helper that runs a query by name and compares the selected columns with the expected rows."""

    def assert_query_result(query_name, tables, columns, expected):
        result_df = all_queries()[query_name](
            spark, write_snapshot(tmp_path_factory.mktemp("example"), tables)
        )
        assert_same_rows(result_df.select(*columns.split()), expected)

    return assert_query_result


def ledger(*entries, **extra_tables):
    return {"historico": entries, **extra_tables}


def staged(*uploads):
    rows = [
        row | {"upload_id": event["upload_id"], "row_no": row_no}
        for event, upload_rows in uploads
        for row_no, row in enumerate(upload_rows, start=2)
    ]
    rows_with_ids = [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
    return {
        "upload_events": [event for event, _ in uploads],
        "export_rows": rows_with_ids,
    }


def usd_entry(entry_date, exchange_rate, **overrides):
    return entry(
        entry_date,
        "Viajes",
        1,
        moneda_cambio="usd",
        tipo_cambio=exchange_rate,
        **overrides,
    )


def salary_entry(entry_date, amount=1156.8, days=20):
    """Build a salary entry. The defaults give an hourly rate of 10 soles."""
    return income(entry_date, "Salario", amount, dias_trabajados=days)


# January is uploaded twice, February once, and the third upload is rejected for an invalid date.
RELOAD = staged(
    upload(
        1,
        export_row("2024-01-05", 10),
        export_row("2024-02-01", 20, cuentas="Personal"),
    ),
    upload(
        2,
        export_row("2024-01-05", 10),
        export_row("2024-01-05", 11, descripcion=" C/ Ana cena "),
    ),
    upload(3, export_row("2024-01-05", 99), export_row("ayer", 99)),
) | ledger(
    entry("2024-01-05", "Comida", 10),
    *[entry("2024-01-09", "Comida", 7)] * 2,
    entry("2024-03-01", "Ocio", 1),
)


def test_touched_months(check):
    check("touched_months", RELOAD, "mes upload_id n_rows", [(1, 2, 2), (2, 1, 1)])


def test_incoming_entries_load_timestamp_uses_lima_time(check):
    first_load_ts = datetime(2025, 6, 30, 19)
    second_load_ts = datetime(2025, 7, 1, 19)
    expected = [
        ("historico", 10, None, second_load_ts),
        ("historico", 11, "Ana", second_load_ts),
        ("emocional", 20, None, first_load_ts),
    ]
    check("incoming_entries", RELOAD, "tabla importe_soles valor fecha_carga", expected)


def test_month_versions_compute_months_late_in_local_time(check):
    expected = [
        (1, 1, 1, datetime(2025, 7, 2), False, 17),
        (1, 2, 2, None, True, 18),
        (2, 1, 1, None, True, 16),
    ]
    check(
        "month_versions",
        RELOAD,
        "mes version upload_id valid_to is_current months_late",
        expected,
    )


def test_reload_preview(check):
    expected = [(1, "historico", 3, 2, 24, 21, 1), (2, "emocional", 0, 1, 0, 20, 0)]
    check(
        "reload_preview",
        RELOAD,
        "mes tabla rows_stored rows_incoming soles_stored soles_incoming days_lost",
        expected,
    )


def test_reload_change_feed_excludes_unchanged_rows(check):
    expected = [(7, 2, 0, "removed"), (11, 0, 1, "added")]
    check(
        "reload_change_feed",
        RELOAD,
        "importe_soles n_before n_after change_kind",
        expected,
    )


def test_recoverable_uploads_require_unambiguous_date_format(check):
    tables = staged(
        *(
            upload(upload_id, export_row(date_str, 1))
            for upload_id, date_str in enumerate(
                ["13/1/2024", "1/13/2024", "12/1/2024"], 1
            )
        )
    )
    expected = [(1, "accepted", 0), (2, "accepted", 0), (3, "bad_date", 1)]
    check("recoverable_uploads", tables, "upload_id status n_bad_dates", expected)


def test_upload_reconciliation_pairs_only_adjacent_events(check):
    object_names = [
        "csv/a.csv",
        "xlsx/a.xlsx",
        "xlsx/a.xlsx",
        "xlsx/a.XLSX",
        "csv/a.csv",
        "csv/a.csv",
        "xlsx/.xlsx",
    ]
    events = [
        upload(upload_id, object_name=name)[0]
        for upload_id, name in enumerate(object_names, 1)
    ]
    events += [events[2], upload(7, object_name="csv/.csv")[0] | {"upload_id": 0}]
    expected = [
        ("a", "no_original", None, 1),
        ("a", "no_copy", 2, None),
        ("a", "paired", 3, 5),
    ]
    expected += [("a", "no_original", None, 6), ("", "paired", 7, 0)]
    check(
        "reconcile_upload_notices",
        {"upload_events": events},
        "stem status original_id copy_id",
        expected,
    )


def test_workbook_export_round_trips_text(check):
    texts = [" =1+1 <b>&\r\n🎂 ", "_x000D_ _x005F_x0041_", "x" * 40_000]
    tables = ledger(
        *(
            entry("2024-01-05", "N/A", 1e-7, comentario=text)
            for text in [*texts, "a\x00"]
        ),
        entry(None, "", 1),
    )
    expected = [("2024-01-05 00:00:00", None, 1e-7, text) for text in [*texts, "a�"]]
    check(
        "export_history_workbooks",
        tables,
        "segun_un_periodo categoria pen descripcion",
        expected,
    )


def test_savings_rate_uses_rolling_window_of_twelve_calendar_months(check):
    tables = ledger(
        entry("2023-01-31", "Ocio", 40),
        income("2023-12-01", "Salario", 100),
        entry("2024-01-01", "Ocio", 25),
    )
    expected = [
        (day("2023-01-01"), 1, None, None),
        (day("2023-12-01"), 2, 0.6, None),
        (day("2024-01-01"), 2, 0.75, 40),
    ]
    check(
        "savings_rate_trend",
        tables,
        "fecha months_present savings_rate spent_year_before",
        expected,
    )


def test_budget_burn_uses_max_budget_and_handles_leap_year(check):
    budgets = [budget("2024-02-01", "OCIO", 100), budget("2024-02-15", "ocio", 200)]
    expenses = [
        entry("2024-02-02", "Ocio", 0.1),
        entry("2024-02-10", "ocio", 49.9),
        entry("2024-03-01", "Ocio", 5),
    ]
    expected = [(0.1, 0.001, 1.45), (50, 0.25, 145)]
    columns = "gasto_acumulado_mes porc_consumido projected"
    check(
        "budget_burn_within_month",
        ledger(*expenses, presupuesto=budgets),
        columns,
        expected,
    )


def test_spend_equal_to_budget_is_within_budget(check):
    budgets = [
        budget("2024-01-01", "Ocio", 0.3),
        budget("2024-03-01", "Ocio", 10),
        budget("2025-01-01", "Ocio", 1),
    ]
    expenses = [
        entry("2024-01-05", "Ocio", 0.1),
        entry("2024-01-06", "Ocio", 0.2),
        entry("2024-02-01", "Ocio", 4),
    ]
    expected = [
        (1, "within", 0),
        (2, "unbudgeted", -4),
        (3, "within", 6),
        (1, "over", -1),
    ]
    tables = ledger(*expenses, entry("2025-01-01", "Ocio", 2), presupuesto=budgets)
    check("budget_year_to_date", tables, "mes status variance_ytd", expected)


def test_top_categories_break_ties_by_code_point_and_report_share_of_total_hours(check):
    tables = ledger(
        salary_entry("2024-01-31"),
        entry("2024-01-05", "z", 50),
        *(entry("2024-01-05", category, 10) for category in "aBcDe"),
    )
    expected = [
        (1, "z", 5, 0.5),
        (2, "B", 1, 0.1),
        (3, "D", 1, 0.1),
        (4, "a", 1, 0.1),
        (5, "c", 1, 0.1),
    ]
    check(
        "top_categories_in_hours",
        tables,
        "place categoria horas share_of_hours",
        expected,
    )


def test_rollup_depth_distinguishes_null_groups_from_subtotals(check):
    expected = [
        (0, None, 4, None),
        (1, None, 4, 1),
        (2, None, 4, 1),
        (3, None, 1, 0.25),
        (3, "Ocio", 3, 0.75),
    ]
    expected += [(4, None, 1, 1), (4, "Ocio", 3, 1)]
    tables = ledger(
        entry(None, None, 1), entry(None, "Ocio", 3), entry(None, "Luz", None)
    )
    check("spend_rollup", tables, "depth categoria spent share_of_parent", expected)


def test_tag_spend_assigns_same_rank_to_ties(check):
    tag_amounts = [("Ana", 0.1), ("Ana", 0.2), ("Luis", 0.3), (None, 9)]
    rows = [
        entry("2024-01-05", "Ocio", amount, clave="C/", valor=tag_value)
        for tag_value, amount in tag_amounts
    ]
    tables = ledger(*rows, income(None, "Regalos", 5, clave="C/", valor="Eva"))
    check(
        "tag_spend",
        tables,
        "valor spent received place",
        [("Ana", 0.3, 0, 1), ("Luis", 0.3, 0, 1), ("Eva", 0, 5, 3)],
    )


def test_recurring_expenses_require_three_consecutive_months(check):
    months = "2023-11 2023-12 2024-01 2024-03 2024-04 2024-06 2024-07 2024-08 2024-08".split()
    tables = ledger(
        *(entry(f"{month}-05", "Ocio", 9, nota="Cine") for month in months),
        salary_entry("2024-09-30"),
    )
    expected = [(day("2023-11-01"), 3, 3, False), (day("2024-06-01"), 3, 4, True)]
    check(
        "recurring_expenses", tables, "first_month n_months n_rows is_active", expected
    )


def test_refund_lookback_is_sixty_days_inclusive(check):
    refunds = [
        income("2024-03-01", "Reembolsos", 30, nota="TIENDA"),
        income("2024-03-02", "Reembolsos", 5, nota="tienda"),
    ]
    tables = ledger(
        entry("2024-01-01", "Ropa", 30, nota="Tienda"),
        entry("2024-01-02", "Ropa", 8),
        *refunds,
    )
    check(
        "net_spending",
        tables,
        "fecha spent n_refunds net_spent",
        [(day("2024-01-01"), 38, 1, 8)],
    )


def test_balances_ignore_transfers_and_group_null_accounts(check):
    tables = ledger(
        income("2024-01-01", "Salario", 0, importe_nativo=0.3, cuenta=None),
        entry("2024-01-01", "Ocio", 0, importe_nativo=0.1, cuenta=None),
        entry(
            "2024-06-01",
            None,
            0,
            importe_nativo=50,
            cuenta=None,
            ingreso_gasto="Transferencia",
        ),
        entry("2025-01-01", "Ocio", 0, importe_nativo=-1, cuenta=None),
    )
    check(
        "account_balances",
        tables,
        "inflow outflow balance",
        [(0.3, 0.1, 0.2), (0, -1, 1.2)],
    )


def test_daily_exchange_rates_preserve_precision_and_forward_fill(spark, tmp_path):
    rate_entries = [
        usd_entry("2024-01-01", 4e-10),
        usd_entry("2024-01-03", 0.0000881234567),
    ]
    tables = ledger(
        *rate_entries, usd_entry("2024-01-04", 0.1), usd_entry("2024-01-04", 0.2)
    )
    result = (
        all_queries()["daily_exchange_rates"](spark, write_snapshot(tmp_path, tables))
        .orderBy("fecha")
        .collect()
    )
    assert [(row.rate, row.n_observed) for row in result] == [
        (4e-10, 1),
        (4e-10, 0),
        (0.0000881234567, 1),
        (0.15, 2),
    ]


def test_foreign_balances_are_revalued_at_last_known_rate(check):
    def make_usd_deposit(entry_date, amount_usd, amount_soles):
        return income(
            entry_date,
            "Ahorro",
            amount_soles,
            importe_nativo=amount_usd,
            moneda_nativo="USD",
        )

    tables = ledger(
        make_usd_deposit("2024-01-10", 1, 3),
        make_usd_deposit("2024-03-10", 2, 8),
        usd_entry("2024-02-01", 3.7),
        usd_entry("2024-04-01", 9),
    )
    expected = [(1, None, None, None), (3, 3.7, 11.1, 0.1)]
    check(
        "revalue_foreign_balances",
        tables,
        "balance_native rate value_soles gain_soles",
        expected,
    )


def test_rate_deviation_of_exactly_ten_percent_is_not_an_outlier(check):
    rate_entries = [
        usd_entry("2024-01-05", rate)
        for rate in (1e-9, 2.6999, 2.7, 3, 3.3, 3.3003, 3e30)
    ]
    tables = ledger(
        *rate_entries, usd_entry("2024-02-05", 1), usd_entry("2024-02-05", 9)
    )
    expected = [
        (1e-9, 1e-9 / 3 - 1),
        (2.6999, -0.3001 / 3),
        (3.3003, 0.1001),
        (3e30, 1e30),
    ]
    check("exchange_rate_outliers", tables, "tipo_cambio deviation", expected)


def test_cost_per_kilometre_excludes_months_with_zero_distance(check):
    trips = [
        entry("2024-01-05", None, 150),
        entry("2024-01-06", None, 50),
        entry("2024-02-01", None, 0),
    ]
    expenses = [
        entry("2024-01-05", "Transporte", 80, subcategoria="Combustible"),
        entry("2024-01-09", "Transporte", 20),
    ]
    tables = ledger(
        *expenses,
        entry("2024-02-01", "Transporte", 5),
        kilometraje=[*trips, entry("2024-03-01", None, 7)],
    )
    check(
        "cost_per_kilometre",
        tables,
        "mes km soles_per_km fuel_per_km",
        [(1, 200, 0.5, 0.4), (3, 7, 0, 0)],
    )


def test_neutral_mood_day_counts_in_correlation_but_not_as_good_or_bad(check):
    mood_entries = [
        income("2024-01-01", None, 4),
        income("2024-01-02", None, 3),
        entry("2024-01-02", None, 3),
    ]
    mood_entries += [
        entry("2024-01-03", None, 4),
        income("2024-01-01", None, 1, libro_id=2),
    ]
    tables = ledger(
        entry("2024-01-02", "Ocio", 10),
        entry("2024-01-03", "Ocio", 20),
        emocional=mood_entries,
    )
    expected = [(3, 0, 20, -1), (1, 0, None, None)]
    check(
        "mood_spend_correlation",
        tables,
        "n_days spend_good_days spend_bad_days correlation",
        expected,
    )


def test_months_to_save_is_null_when_monthly_cost_equals_income(check):
    csv_text = (
        "\n" * 4
        + ",,cama,900,1000,,false,,true\n,,luz,0.7,,,true,3.6\n,,agua,5,,,true,mensual"
    )
    goals = [{"libro_id": book_id, "csv_text": csv_text} for book_id in (1, 2)]
    tables = ledger(
        salary_entry("2024-01-31", 100.21),
        salary_entry("2024-01-31", 0.21) | {"libro_id": 2},
        goal_sheets=goals,
    )
    expected = [(1, 1000, 0.21, 10), (1, 1000, 0.21, None)]
    check(
        "goal_affordability",
        tables,
        "n_unpriced essential_one_off monthly_cost months_to_save",
        expected,
    )


def test_quality_profile_counts_multiple_violations_per_row(check):
    invalid_row = entry(
        None, "", -1, ingreso_gasto=None, cuenta=" PERSONAL ", moneda_cambio="pen"
    )
    columns = "n_rows n_undated n_no_amount n_negative n_no_category n_other_direction n_misrouted n_no_rate n_repeats"
    tables = ledger(
        invalid_row,
        invalid_row,
        entry("2024-01-05", " ", None),
        entry("2024-01-05", "Ocio", 0),
    )
    check("ledger_quality_profile", tables, columns, [(4, 2, 1, 2, 2, 2, 2, 2, 1)])


def test_budget_audit_findings(check):
    budgets = [
        budget("2024-01-01", "Ocio", 1),
        budget("2024-01-31", "OCIO", 2, month_text=" 2 "),
        budget(None, "", 0),
    ]
    budgets += [
        budget("2024-01-01", "Ocio ", 3),
        budget("2024-12-01", "Luz", 4, month_text="13"),
    ]
    expected = [
        (1, "duplicate"),
        (2, "duplicate"),
        (2, "period_mismatch"),
        (4, "bad_period"),
    ]
    expected += [
        (0, finding)
        for finding in ("no_date", "no_category", "bad_amount", "bad_period")
    ]
    check("budget_audit", {"presupuesto": budgets}, "presupuesto finding", expected)


def test_payroll_audit_findings(check):
    pension_withholding = entry("2024-03-31", "Jubilación", 100, nota="Aporte AFP")
    tables = ledger(
        salary_entry("2024-01-31", days=31),
        salary_entry("2024-02-29", days=31.5),
        salary_entry("2024-03-31", 100, None),
        pension_withholding,
    )
    expected = [
        (2, "too_many_days", False),
        (3, "no_days", True),
        (3, "withheld_too_much", True),
    ]
    check("payroll_audit", tables, "mes finding is_fallback", expected)


def test_missing_months_considers_auxiliary_tables_and_spans_year_boundary(check):
    tables = ledger(
        entry("2023-10-01", "Ocio", 1),
        entry("2024-02-09", "Ocio", 1),
        emocional=[entry("2023-11-30", None, 1)],
    )
    expected = [
        (day("2023-12-01"), day("2024-01-01"), 2, day("2023-11-30"), day("2024-02-09"))
    ]
    check(
        "missing_months",
        tables,
        "first_missing last_missing n_months last_date_before first_date_after",
        expected,
    )


def test_tag_keys_match_exactly_against_trimmed_dictionary_keys(check):
    tag_sheet = {
        "libro_id": 1,
        "csv_text": "n,nombre,clave\n1,, C/ \n2,Persona,C/\n3,Viaje,V/\n4,Nada, ",
    }
    tables = ledger(
        entry(None, "Ocio", 1, clave="C/"),
        entry(None, "Ocio", 1, clave="c/"),
        tag_sheets=[tag_sheet],
    )
    expected = [
        ("C/", None, 2, 1, "ok"),
        ("V/", "Viaje", 1, 0, "unused"),
        ("c/", None, 0, 1, "undocumented"),
    ]
    check(
        "tag_dictionary_coverage",
        tables,
        "clave nombre n_definitions n_rows status",
        expected,
    )


def test_suspected_duplicates_are_grouped_when_gap_is_at_most_three_days(check):
    tables = ledger(
        *(
            entry(f"2024-01-{day_of_month:02}", "Ocio", 0.1, nota="Café")
            for day_of_month in (1, 4, 7, 7, 11)
        )
    )
    expected = [(date(2024, 1, 1), date(2024, 1, 7), 4, 0.3)]
    check(
        "suspected_duplicate_expenses",
        tables,
        "first_date last_date n_rows excess_soles",
        expected,
    )


def test_unusual_expenses_require_twenty_rows_and_score_above_ten(check):
    amounts = [0.1] * 10 + [0.3] * 8 + [1.2, 1.21]
    rows = [entry(None, "Ocio", amount) for amount in amounts] + [
        entry(None, "Luz", amount) for amount in [*amounts[2:], 1e20]
    ]
    check(
        "unusual_expenses",
        ledger(*rows),
        "importe_soles median_soles mad_soles score",
        [(1.21, 0.2, 0.1, 10.1)],
    )


def test_most_frequent_spelling_is_canonical_with_ties_broken_by_code_point(check):
    tables = ledger(
        *(
            entry(None, category, 2)
            for category in [
                "Educación",
                "Educación",
                " educacion",
                "ocio",
                "Ocio",
                "Luz",
            ]
        )
    )
    check(
        "category_spellings",
        tables,
        "categoria canonical soles",
        [(" educacion", "Educación", 2), ("ocio", "Ocio", 2)],
    )
