"""Reports that join the ledger to a book's driving log, mood diary and goal budget."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions import floating
from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import period_columns
from cuadre.functions.ledger import is_expense, is_income, signed_amount
from cuadre.functions.money import (
    cast_decimals_to_double,
    to_decimal,
    or_zero,
    ratio,
    multiply_exact,
    total,
    total_or_zero,
)
from cuadre.schemas import BOOK_MONTH_KEYS

# The transport category and its fuel subcategory.
TRANSPORT = "Transporte"
FUEL = "Combustible"


def cost_per_kilometre(driving_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute transport and fuel cost per kilometre for each month with trips. Driving log amounts are in km."""
    monthly_trips = (
        driving_log.filter(all_not_null("fecha") & (F.col("importe_soles") > 0))
        .groupBy("libro_id", *period_columns())
        .agg(F.count("*").alias("n_trips"), total("importe_soles").alias("km"))
    )
    transport_spending = (
        ledger.filter(is_expense() & (F.col("categoria") == TRANSPORT))
        .groupBy("libro_id", *period_columns())
        .agg(
            total("importe_soles").alias("transport_soles"),
            total_or_zero("importe_soles", F.col("subcategoria") == FUEL).alias(
                "fuel_soles"
            ),
        )
    )
    return cast_decimals_to_double(
        monthly_trips.join(transport_spending, BOOK_MONTH_KEYS, "left")
        .withColumns(
            {name: or_zero(name) for name in ["transport_soles", "fuel_soles"]}
        )
        .withColumns(
            {
                "soles_per_km": ratio("transport_soles", "km"),
                "fuel_per_km": ratio("fuel_soles", "km"),
            }
        )
    )


def mood_spend_correlation(diary: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each book's mean spending on good and bad days, and the Pearson correlation of mood and spending.

    The diary records a good mood as income and a bad one as an expense. Only days with diary entries are included.
    """
    daily_moods = (
        diary.filter(
            (is_income() | is_expense()) & all_not_null("fecha", "importe_soles")
        )
        .groupBy("libro_id", "fecha")
        .agg((total(signed_amount("importe_soles")) / F.count("*")).alias("mood"))
    )
    daily_spending = (
        ledger.filter(is_expense())
        .groupBy("libro_id", "fecha")
        .agg(total("importe_soles").alias("spent"))
    )
    daily_metrics = cast_decimals_to_double(
        daily_moods.join(daily_spending, ["libro_id", "fecha"], "left").withColumn(
            "spent", or_zero("spent")
        )
    )

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    correlation = F.try_divide(
        F.covar_pop("mood", "spent"), F.stddev_pop("mood") * F.stddev_pop("spent")
    )
    return daily_metrics.groupBy("libro_id").agg(
        F.count("*").alias("n_days"),
        F.avg(F.when(F.col("mood") > 0, F.col("spent"))).alias("spend_good_days"),
        F.avg(F.when(F.col("mood") < 0, F.col("spent"))).alias("spend_bad_days"),
        F.when(
            (F.count("*") >= 3) & has_variance("mood") & has_variance("spent"),
            correlation,
        ).alias("correlation"),
    )


def goal_affordability(goals: DataFrame, income: DataFrame) -> DataFrame:
    """Compute the one-off and monthly cost of each book's goal, and the months of saving needed to fund it.

    ``income`` is the income summary; the latest year's mean net income is used as the monthly income.
    Each item uses its actual price, falling back to its estimate. ``n_unpriced`` counts items that cannot be priced.
    """
    is_recurring = F.coalesce("recurrente", F.lit(False))
    price = F.coalesce("importe_real", "importe")
    raw_frequency = F.col("frecuencia_anual")
    annual_frequency = F.when(
        raw_frequency.rlike(r"\A *[0-9]+(?:\.[0-9]+)? *\z"), F.trim(raw_frequency)
    )
    costs = goals.groupBy("libro_id").agg(
        F.count_if(price.isNull() | (is_recurring & annual_frequency.isNull())).alias(
            "n_unpriced"
        ),
        or_zero(F.sum(F.when(~is_recurring, price))).alias("one_off_cost"),
        or_zero(F.sum(F.when(~is_recurring & F.col("indispensable"), price))).alias(
            "essential_one_off"
        ),
        total_or_zero(floating.product(price, annual_frequency), is_recurring).alias(
            "yearly_cost"
        ),
    )
    latest_income = (
        income.filter(all_not_null("anio"))
        .groupBy("libro_id")
        .agg(F.max_by("ingreso_neto_promedio", "anio").alias("monthly_income"))
    )
    annual_surplus = multiply_exact("monthly_income", 12) - to_decimal("yearly_cost")
    report = costs.join(latest_income, "libro_id", "left").select(
        "libro_id",
        "n_unpriced",
        "one_off_cost",
        "essential_one_off",
        ratio("yearly_cost", F.lit(12)).alias("monthly_cost"),
        "monthly_income",
        F.when(annual_surplus > 0, 12 * ratio("one_off_cost", annual_surplus)).alias(
            "months_to_save"
        ),
    )
    return cast_decimals_to_double(report)
