"""Test the reports on a small synthetic book with hand-calculated expected values."""

from collections import defaultdict
from datetime import date
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest

from cuadre.reports import queries
from cuadre.reports.budgets import (
    budget_burn,
    budget_burn_within_month,
    budget_rollover,
    budget_vs_actual,
)
from cuadre.reports.income import income_summary, subcategory_share
from cuadre.reports.ordering import newest_first
from cuadre.reports.pay import cost_in_hours, cost_in_hours_as_of, hourly_pay
from cuadre.reports.properties import property_balance, property_return_rate
from cuadre.reports.refunds import match_refunds
from tests.support.builders import (
    budget,
    make_budgets_df,
    entry,
    income,
    make_ledger_df,
)
from tests.support.compare import assert_same_rows, run_reference_sql, collect_rows
from tests.support.tasks import max_mean_rows_per_task, stages_run

PROPERTY_FIELDS = {"subcategoria": "Inmuebles", "clave": "Inm/", "valor": "Depa 1"}
PAYROLL = [
    income("2024-01-31", "Salario", 5000, dias_trabajados=20),
    entry("2024-01-31", "Jubilación", 500, nota="Aporte AFP"),
    income("2025-01-31", "Salario", 6000, dias_trabajados=30),
]
OTHER_ENTRIES = [
    entry("2024-01-05", "Comida", 30),
    entry("2024-01-05", "Comida", 20),
    entry("2024-01-10", "Comida", 150, subcategoria="Mujeres"),
    income("2024-01-15", "Negocios", 1000, **PROPERTY_FIELDS),
    entry("2024-01-20", "Inversiones", 300, **PROPERTY_FIELDS),
    entry("2024-02-03", "Comida", 80),
    entry("2025-01-07", "Comida", 40),
]
BUDGETS = [
    budget("2024-01-01", "COMIDA", 400),
    budget("2025-01-01", "Comida", 200, month_text="1"),
]


@pytest.fixture
def ledger(spark):
    return make_ledger_df(spark, *PAYROLL, *OTHER_ENTRIES)


@pytest.fixture
def budgets(spark):
    return make_budgets_df(spark, *BUDGETS)


def collect_report_rows(report, *columns):
    return collect_rows(
        newest_first(report).drop("libro_id", "anio", "mes", "fecha_carga"), *columns
    )


def test_subcategory_share(ledger):
    assert collect_report_rows(
        subcategory_share(ledger),
        "fecha_trunc",
        "ingreso_total",
        "gasto_mujeres",
        "porc_mujeres",
    ) == [
        (date(2025, 1, 1), 6000, 0, "0%"),
        (date(2024, 2, 1), 0, 0, None),
        (date(2024, 1, 1), 6000, 150, "2.5%"),
    ]
    assert collect_report_rows(
        subcategory_share(ledger, "Inmuebles"), "gasto_inmuebles", "porc_inmuebles"
    )[-1] == (300, "5%")


def test_budget_vs_actual(ledger, budgets):
    assert collect_report_rows(budget_vs_actual(ledger, budgets)) == [
        (date(2025, 1, 1), "Comida", 40, 200),
        (date(2024, 2, 1), "Comida", 80, None),
        (date(2024, 1, 1), "Comida", 200, 400),
        (date(2024, 1, 1), "Inversiones", 300, None),
        (date(2024, 1, 1), "Jubilación", 500, None),
    ]


def test_duplicate_budget_doubles_spend_and_reports_max_budget(spark, ledger):
    budgets = make_budgets_df(spark, *BUDGETS, budget("2024-01-15", "comida", 500))
    assert (1, date(2024, 1, 1), "Comida", 400, 500) in collect_rows(
        budget_vs_actual(ledger, budgets)
    )


def test_budget_burn_accumulates_same_month_across_years_unless_reset(ledger, budgets):
    assert collect_report_rows(budget_burn(ledger, budgets).drop("categoria")) == [
        (date(2025, 1, 7), 240, 200, 1.2, "120%"),
        (date(2024, 1, 10), 200, 400, 0.5, "50%"),
        (date(2024, 1, 5), 50, 400, 0.125, "12.5%"),
    ]
    assert collect_report_rows(budget_burn(ledger, budgets, reset_each_year=True))[0][
        2:
    ] == (40, 200, 0.2, "20%")


def test_hourly_pay(ledger):
    assert collect_report_rows(hourly_pay(ledger)) == [
        (date(2025, 1, 31), 6000, 0, 6000, 30, 21.69, 173.52, 34.58),
        (date(2024, 1, 31), 5000, 500, 4500, 20, 14.46, 115.68, 38.9),
    ]
    assert collect_report_rows(
        hourly_pay(ledger, workday_factor=1, hours_per_day=7.5), "pago_por_hora"
    ) == [(26.67,), (30,)]


def test_cost_in_hours_falls_back_to_latest_rate(ledger):
    costs = dict(
        collect_rows(
            cost_in_hours(ledger, hourly_pay(ledger)), "importe", "costo_en_horas"
        )
    )
    assert costs == {
        40: 1.157,
        80: 2.313,
        500: 12.853,
        300: 7.712,
        150: 3.856,
        30: 0.771,
        20: 0.514,
    }


def test_cost_in_hours_uses_latest_rate_even_if_null(spark):
    ledger = make_ledger_df(
        spark, *PAYROLL[:2], income("2025-01-31", "Salario", 6000), *OTHER_ENTRIES
    )
    costs = dict(
        collect_rows(
            cost_in_hours(ledger, hourly_pay(ledger)), "importe", "costo_en_horas"
        )
    )
    assert (costs[40], costs[80], costs[30]) == (None, None, 0.771)


def test_cost_in_hours_excludes_books_without_payroll(spark):
    ledger = make_ledger_df(
        spark, *OTHER_ENTRIES, *(row | {"libro_id": 2} for row in PAYROLL[::2])
    )
    assert cost_in_hours(ledger, hourly_pay(ledger)).isEmpty()


def test_as_of_costs_ignore_later_raises(ledger):
    costs = collect_rows(
        cost_in_hours_as_of(ledger, hourly_pay(ledger)),
        "importe_soles",
        "rate_month",
        "costo_en_horas",
    )
    assert (80, date(2024, 1, 1), 2.057) in costs


def test_income_summary(ledger):
    assert collect_report_rows(income_summary(ledger)) == [
        (date(2025, 1, 1), 6000, 0, 6000, 6000),
        (date(2024, 2, 1), 0, 0, 0, 2600),
        (date(2024, 1, 1), 6000, 800, 5200, 2600),
    ]


@pytest.mark.parametrize(
    ("category", "expected"),
    [("Negocios", (1000, 300, 700)), ("Reembolsos", (0, 300, -300))],
)
def test_property_balance(spark, category, expected):
    ledger = make_ledger_df(
        spark,
        income("2024-01-15", category, 1000, **PROPERTY_FIELDS),
        *OTHER_ENTRIES[4:],
    )
    assert (
        collect_rows(
            property_balance(ledger), "ingreso_inmueble", "gastos_inmueble", "balance"
        )
        == [expected] * 2
    )


def test_rollover_carries_forward_unspent_budget_and_writes_off_overruns(spark):
    spend_by_date = {
        "2024-11-05": 40,
        "2024-12-05": 999,
        "2025-01-05": 200,
        "2025-02-05": 10,
    }
    ledger = make_ledger_df(
        spark, *(entry(day, "Ocio", amount) for day, amount in spend_by_date.items())
    )
    budgets = make_budgets_df(
        spark,
        *(
            budget(month, "ocio", 100)
            for month in ["2024-11-01", "2025-01-01", "2025-02-01"]
        ),
    )
    result = budget_rollover(ledger, budgets).orderBy("fecha")
    assert collect_rows(result, "carry_in", "carry_out", "overrun") == [
        (0, 60, 0),
        (60, 0, 40),
        (0, 90, 0),
    ]


def test_refund_lookback_window_is_exactly_sixty_days(spark):
    ledger = make_ledger_df(
        spark,
        income("2024-03-01", "Reembolsos", 50, nota="Zapatos"),
        entry("2023-12-31", "Too old", 50, nota="zapatos"),
        entry("2024-01-01", "Ropa", 60, nota="ZAPATOS"),
        entry("2024-01-01", None, 60, nota="zapatos"),
        entry("2024-02-01", "Too small", 49.99, nota="zapatos"),
        entry("2024-03-01", "Larger", 70, nota="zapatos"),
        entry("2024-03-02", "Too late", 50, nota="zapatos"),
    )
    assert collect_rows(match_refunds(ledger))[0][4:] == (
        3,
        date(2024, 1, 1),
        60,
        "Ropa",
    )


def test_return_rate_counts_months_without_entries(spark):
    purchase = entry("2023-12-05", "Inversiones", 1000, **PROPERTY_FIELDS)
    ledger = make_ledger_df(
        spark, purchase, income("2024-02-20", "Negocios", 1210, **PROPERTY_FIELDS)
    )
    assert_same_rows(
        property_return_rate(ledger),
        [(1, "Depa 1", date(2023, 12, 1), 210, date(2024, 2, 1), 0.1)],
    )


def test_return_rate_gives_zero_npv_for_monthly_cash_flows(spark, snapshot):
    balances = defaultdict(dict)
    for book, property_name, month, balance in collect_rows(
        run_reference_sql("property_balance", snapshot),
        "libro_id",
        "valor",
        "fecha_trunc",
        "balance",
    ):
        if property_name is not None and month:
            balances[book, property_name][month] = Fraction(str(balance or 0))

    result = collect_rows(queries.property_return_rate(spark, snapshot))
    assert sorted(row[:2] for row in result) == sorted(balances)
    assert any(row[-1] for row in result)
    for book, property_name, first_month, net_total, payback_month, rate in result:
        months, cash_flows = zip(*sorted(balances[book, property_name].items()))
        balance_signs = [
            (month, running_total > 0)
            for month, running_total in zip(months, accumulate(cash_flows))
            if running_total
        ]
        sign_changes = [
            month
            for (_, was_positive), (month, is_positive) in pairwise(balance_signs)
            if was_positive != is_positive
        ]
        assert (first_month, net_total) == (months[0], float(sum(cash_flows)))
        if len(sign_changes) != 1 or sum(cash_flows) <= 0:
            assert (payback_month, rate) == (None, None)
            continue
        periods = [
            (month.year - first_month.year) * 12 + month.month - first_month.month
            for month in months
        ]
        npv_at_lower_rate, npv_at_higher_rate = (
            sum(
                cash_flow / (1 + Fraction(rate * factor)) ** period
                for cash_flow, period in zip(cash_flows, periods)
            )
            for factor in (1 - 1e-9, 1 + 1e-9)
        )
        assert (
            payback_month == sign_changes[0]
            and npv_at_lower_rate > 0 > npv_at_higher_rate
        )


@pytest.mark.parametrize(
    ("report", "newest_first", "then"),
    [
        (queries.subcategory_share, "fecha_trunc", []),
        (queries.budget_vs_actual, "fecha", ["categoria"]),
        (queries.budget_burn, "fecha", ["categoria"]),
        (queries.hourly_pay, "fecha", []),
        (queries.cost_in_hours, "fecha", []),
        (queries.income_summary, "fecha", []),
        (queries.property_balance, "fecha_trunc", ["valor"]),
    ],
)
def test_rows_are_sorted_by_book_then_descending_date(
    spark, odd_snapshot, report, newest_first, then
):
    sort_keys = [
        (
            book,
            -day.toordinal() if day else 0,
            [(value is not None, value) for value in tiebreakers],
        )
        for book, day, *tiebreakers in collect_rows(
            report(spark, odd_snapshot), "libro_id", newest_first, *then
        )
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("report", [budget_burn, budget_burn_within_month])
def test_daily_spend_aggregation_bounds_rows_per_task(spark, many_books, report):
    budgets = make_budgets_df(spark, budget("2024-01-01", "Comida", 40))
    with stages_run(spark) as stages:
        assert collect_rows(
            report(many_books, budgets), "libro_id", "porc_consumido"
        ) == [(1, 0.25)]
    assert max_mean_rows_per_task(stages) < 2_000
