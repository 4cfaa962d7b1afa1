"""Entry points that run each report against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.reports import (
    budgets,
    currencies,
    income,
    lifestyle,
    pay,
    properties,
    refunds,
    spending,
)
from cuadre.reports.ordering import newest_first
from cuadre.sources.sheets import read_goal_budget
from cuadre.sources.snapshot import read_table, read_tables


def subcategory_share(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly spending on one subcategory as a share of income."""
    return newest_first(
        income.subcategory_share(read_table(spark, snapshot, "historico"))
    )


def income_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly gross income, deductions and net income, with the year's average."""
    return newest_first(income.income_summary(read_table(spark, snapshot, "historico")))


def savings_rate_trend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly income and spending with the trailing 12-month savings rate."""
    return income.savings_rate_trend(read_table(spark, snapshot, "historico"))


def budget_vs_actual(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare each category's monthly spending with its budget."""
    return newest_first(
        budgets.budget_vs_actual(
            *read_tables(spark, snapshot, "historico", "presupuesto")
        )
    )


def budget_burn(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return cumulative spending and budget utilization per month number."""
    return newest_first(
        budgets.budget_burn(*read_tables(spark, snapshot, "historico", "presupuesto"))
    )


def budget_burn_within_month(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return month-to-date budget utilization by day, with a month-end projection."""
    return budgets.budget_burn_within_month(
        *read_tables(spark, snapshot, "historico", "presupuesto")
    )


def budget_year_to_date(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return year-to-date budget variance, including unspent budgets and unbudgeted spending."""
    return budgets.budget_year_to_date(
        *read_tables(spark, snapshot, "historico", "presupuesto")
    )


def budget_rollover(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the unspent budget carried over from month to month."""
    return budgets.budget_rollover(
        *read_tables(spark, snapshot, "historico", "presupuesto")
    )


def hourly_pay(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each month's net salary per hour worked."""
    return newest_first(pay.hourly_pay(read_table(spark, snapshot, "historico")))


def cost_in_hours(spark: SparkSession, snapshot: str) -> DataFrame:
    """Convert each expense to hours of work, falling back to the latest hourly pay."""
    ledger = read_table(spark, snapshot, "historico")
    return newest_first(pay.cost_in_hours(ledger, pay.hourly_pay(ledger)))


def cost_in_hours_as_of(spark: SparkSession, snapshot: str) -> DataFrame:
    """Convert each expense to hours of work, using the hourly pay as of its month."""
    ledger = read_table(spark, snapshot, "historico")
    return pay.cost_in_hours_as_of(ledger, pay.hourly_pay(ledger))


def top_categories_in_hours(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top five categories per book and year by cost in hours of work."""
    ledger = read_table(spark, snapshot, "historico")
    return pay.top_categories_in_hours(
        pay.cost_in_hours(ledger, pay.hourly_pay(ledger))
    )


def property_balance(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each property transaction with that property's balance for the month."""
    return newest_first(
        properties.property_balance(read_table(spark, snapshot, "historico"))
    )


def property_return_rate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each property's payback month and monthly internal rate of return."""
    return properties.property_return_rate(read_table(spark, snapshot, "historico"))


def spend_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return spending subtotals from the grand total down to subcategories."""
    return spending.spend_rollup(read_table(spark, snapshot, "historico"))


def tag_spend(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return spending and income per tagged person, trip, project or property."""
    return spending.tag_spend(read_table(spark, snapshot, "historico"))


def recurring_expenses(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find charges that recur in three or more consecutive months, such as rent and subscriptions."""
    return spending.recurring_expenses(read_table(spark, snapshot, "historico"))


def match_refunds(spark: SparkSession, snapshot: str) -> DataFrame:
    """Match each refund to its most likely original expense."""
    return refunds.match_refunds(read_table(spark, snapshot, "historico"))


def net_spending(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly spending per category, net of matched refunds."""
    return refunds.net_spending(read_table(spark, snapshot, "historico"))


def account_balances(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each account's daily running balance in its native currency."""
    return currencies.account_balances(read_table(spark, snapshot, "historico"))


def daily_exchange_rates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily exchange rates with missing days forward-filled."""
    return currencies.daily_exchange_rates(read_table(spark, snapshot, "historico"))


def revalue_foreign_balances(spark: SparkSession, snapshot: str) -> DataFrame:
    """Revalue foreign-currency holdings in soles at month end, with the FX gain or loss."""
    return currencies.revalue_foreign_balances(read_table(spark, snapshot, "historico"))


def cost_per_kilometre(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly transport spending per kilometre recorded in the driving log."""
    return lifestyle.cost_per_kilometre(
        *read_tables(spark, snapshot, "kilometraje", "historico")
    )


def mood_spend_correlation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Correlate each book's daily spending with its mood diary."""
    return lifestyle.mood_spend_correlation(
        *read_tables(spark, snapshot, "emocional", "historico")
    )


def goal_affordability(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare each book's goal budget with its net income."""
    sheets, ledger = read_tables(spark, snapshot, "goal_sheets", "historico")
    return lifestyle.goal_affordability(
        read_goal_budget(sheets), income.income_summary(ledger)
    )
