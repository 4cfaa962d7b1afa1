"""Test exact decimal arithmetic against Python's fractions module."""

from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from cuadre.functions import floating
from cuadre.functions.money import format_percent, rounded_ratio, multiply_exact, total
from cuadre.reports.budgets import budget_burn, budget_vs_actual
from cuadre.reports.pay import cost_in_hours, hourly_pay
from tests.support.builders import (
    budget,
    make_budgets_df,
    entry,
    income,
    make_ledger_df,
)
from tests.support.compare import collect_rows


@pytest.mark.parametrize("places", [2, 3, 4])
def test_ratios_round_half_away_from_zero(spark, places):
    rng = Random(places)
    pairs = [
        (rng.randint(-99_999, 99_999) / 1000, rng.choice([1, -1, 0.4, 8, 3, 0.07, 160]))
        for _ in range(3000)
    ]
    pairs += [
        (1.005, 1),
        (4_999_999_999.99, 1e12),
        (5_000_000_000, 1e12),
        (1e-9, 2e-7),
        (123_456_789_012.345, 1),
    ]
    pairs += [
        (2.0049996, 1),
        (2_000_000_000.0049996, 1),
        (-2_000_000_000.005, 1),
        (1e20, 3),
        (1e20, 7e-6),
    ]

    def expected_ratio(dividend, divisor):
        scaled = Fraction(str(dividend)) / Fraction(str(divisor)) * 10**places
        return int(scaled + Fraction(1 if scaled > 0 else -1, 2)) / 10**places

    df = spark.createDataFrame(
        [(float(a), float(b)) for a, b in pairs], "a double, b double"
    )
    ratios = df.select(rounded_ratio("a", "b", places).cast("double"))
    assert collect_rows(ratios) == [(expected_ratio(*pair),) for pair in pairs]


def test_format_percent(spark):
    cases = {
        (1.0, 8.0): "12.5%",
        (12.0, 1.0): "1200%",
        (0.0, 5.0): "0%",
        (-1.0, 1e6): "0%",
        (-1.0, 3.0): "-33.33%",
        (1e9, 0.01): "10000000000000%",
        (1.0, 0.0): None,
        (None, 1.0): None,
    }
    labels = spark.createDataFrame(list(cases), "part double, whole double").select(
        format_percent("part", "whole")
    )
    assert [label for (label,) in collect_rows(labels)] == list(cases.values())


def test_sums_and_products_preserve_precision(spark):
    amounts = spark.createDataFrame(
        [(1e15,), (0.1,), (0.2,), (1e-9,), (-1e15,), (None,)], "amount double"
    )
    totals = amounts.agg(total("amount").alias("total")).selectExpr(
        "total", "10000000001 AS n"
    )
    products = totals.select("total", multiply_exact("total", "n"))
    assert collect_rows(products) == [
        (Decimal("0.300000001"), Decimal("3000000010.300000001"))
    ]


def test_large_totals_do_not_overflow(spark):
    totals = (
        spark.range(1000)
        .selectExpr("1e20 AS amount")
        .agg(total("amount").alias("spent"))
    )
    report = totals.selectExpr("spent", "3.0 AS budget").select(
        "spent", format_percent("spent", "budget")
    )
    assert collect_rows(report) == [(10**23, "3" * 25 + ".33%")]


def test_reports_are_correct_for_all_books_when_one_has_extreme_values(spark):
    ledger = make_ledger_df(
        spark,
        income("2024-01-31", "Salario", 1.1568e18, dias_trabajados=1e17),
        entry("2024-01-05", "Ocio", 1e20),
        income("2024-01-31", "Salario", 1156.8, dias_trabajados=20, libro_id=2),
        entry("2024-01-05", "Ocio", 50, libro_id=2),
    )
    budgets = make_budgets_df(
        spark, *(budget("2024-01-01", "Ocio", 100, libro_id=book) for book in (1, 1, 2))
    )

    def collect_sorted_by_book(report, *columns):
        return [row[1:] for row in sorted(collect_rows(report, "libro_id", *columns))]

    assert collect_sorted_by_book(
        hourly_pay(ledger), "horas_trabajadas", "pago_por_hora"
    ) == [(5.784e17, 2), (115.68, 10)]
    assert collect_sorted_by_book(
        cost_in_hours(ledger, hourly_pay(ledger)), "costo_en_horas"
    ) == [(5e19,), (5,)]
    assert collect_sorted_by_book(
        budget_vs_actual(ledger, budgets), "gasto_acumulado_mes"
    ) == [(2e20,), (50,)]
    assert collect_sorted_by_book(
        budget_burn(ledger, budgets), "porc_consumido_str"
    ) == [(f"{2 * 10**20}%",), ("50%",)]


def test_floating_decimals_are_exact_at_any_magnitude(spark):
    pairs = [
        (0.1, 0.2),
        (4e-10, 0.0000881234567),
        (1.1e150, 3.3e150),
        (1e-300, 1e300),
        (0.0, 0.0),
        (-3.7, 1000.0),
    ]
    operands = spark.createDataFrame(pairs, "a double, b double")
    operations = (floating.midpoint, floating.difference, floating.product)
    results = operands.select(
        *(
            operation("a", "b").cast("double").alias(operation.__name__)
            for operation in operations
        )
    )
    exact_pairs = [(Fraction(str(a)), Fraction(str(b))) for a, b in pairs]
    assert collect_rows(results) == [
        (float((a + b) / 2), float(a - b), float(a * b)) for a, b in exact_pairs
    ]
