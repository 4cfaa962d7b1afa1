"""Ledger constants and row predicates shared across jobs. String comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_CURRENCY = "PEN"

# Transaction directions. Amounts are unsigned; other directions, such as transfers, are neither income nor expense.
INCOME = "Ingreso"
EXPENSE = "Gastos"

# Categories that do not represent the owner's own income or spending.
THIRD_PARTY_FEES = "Cuotas de terceros"
LOANS = "Préstamos"
REFUNDS = "Reembolsos"


def is_income() -> Column:
    return F.col("ingreso_gasto") == INCOME


def is_expense() -> Column:
    return F.col("ingreso_gasto") == EXPENSE


def is_positive_expense() -> Column:
    """Match expenses with a positive amount, excluding zeros, negative corrections and nulls."""
    return is_expense() & (F.col("importe_soles") > 0)


def is_own_income() -> Column:
    """Match income with a non-null category, excluding money collected on behalf of third parties."""
    return is_income() & (F.col("categoria") != THIRD_PARTY_FEES)


def signed_amount(amount_col: str) -> Column:
    """Return the amount unchanged for income, negated for expenses, and null otherwise."""
    return F.when(is_income(), F.col(amount_col)).when(is_expense(), -F.col(amount_col))


def upper_category() -> Column:
    """Return ``categoria`` uppercased but not trimmed, as the join key between budgets and spending."""
    return F.upper("categoria").alias("categoria")
