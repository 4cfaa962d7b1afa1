"""Detect outliers and suspected duplicate transactions."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions import floating
from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_start
from cuadre.functions.ledger import is_positive_expense
from cuadre.functions.money import (
    cast_decimals_to_double,
    to_decimal,
    ratio,
    multiply_exact,
)
from cuadre.operators.joins import lookup_join
from cuadre.operators.ranking import middle_values
from cuadre.reports.currencies import compute_median_rates, get_rate_observations
from cuadre.runtime import materialize


def suspected_duplicate_expenses(ledger: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Find runs of expenses with the same account, note and amount, each within ``max_gap_days`` of the previous one.

    The results are for review only. Identical rows may be separate purchases, so the ledger is not deduplicated.
    """
    expense_keys = ["libro_id", "cuenta", "nota", "importe_soles"]
    date_window = Window.partitionBy(*expense_keys).orderBy("day")
    duplicates = (
        ledger.filter(is_positive_expense() & all_not_null("fecha", "nota"))
        .withColumn("nota", F.lower("nota"))
        .groupBy(*expense_keys, "fecha")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("day", F.unix_date("fecha"))
        .withColumn(
            "nearby",
            F.sum("n_rows").over(date_window.rangeBetween(-max_gap_days, max_gap_days)),
        )
        .filter(F.col("nearby") > 1)
        .withColumn(
            "after_gap",
            F.datediff("fecha", F.lag("fecha").over(date_window)) > max_gap_days,
        )
        .withColumn("chain", F.count_if("after_gap").over(date_window))
        .groupBy(*expense_keys, "chain")
        .agg(
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("chain")
    )
    return cast_decimals_to_double(
        duplicates.withColumn(
            "excess_soles", multiply_exact("importe_soles", F.col("n_rows") - 1)
        )
    )


def unusual_expenses(
    ledger: DataFrame, min_rows: int = 20, min_score: int = 10
) -> DataFrame:
    """Flag unusually high expenses within each book and category, such as 1250 entered instead of 12.50.

    ``score`` is the distance above the median in median absolute deviations (MAD). Unlike the mean and
    standard deviation, the median and MAD are robust to the outliers being detected.
    """
    group_keys = ["libro_id", "categoria"]
    expenses = ledger.filter(is_positive_expense() & all_not_null("categoria"))
    histogram = materialize(
        expenses.groupBy(*group_keys, "importe_soles").agg(F.count("*").alias("n")),
        "amounts",
    )

    # Work with 2 * median and 4 * MAD, since halving would require extra decimal places.
    middle_sum = to_decimal(to_decimal("low") + to_decimal("high"))
    twice_deviation = to_decimal(
        to_decimal("importe_soles") + to_decimal("importe_soles")
    ) - F.col("twice_median")
    medians = middle_values(histogram, group_keys, "importe_soles").filter(
        F.col("group_rows") >= min_rows
    )
    medians = materialize(
        medians.select(*group_keys, middle_sum.alias("twice_median")), "medians"
    )
    deviations = lookup_join(histogram, medians, group_keys).withColumn(
        "away", F.abs(twice_deviation)
    )
    mad_stats = middle_values(deviations, [*group_keys, "twice_median"], "away").filter(
        F.col("high") > 0
    )
    mad_stats = materialize(
        mad_stats.select(*group_keys, "twice_median", middle_sum.alias("four_mads")),
        "yardsticks",
    )
    outliers = lookup_join(expenses, mad_stats, group_keys).filter(
        multiply_exact(twice_deviation, 2) > multiply_exact("four_mads", min_score)
    )
    return outliers.select(
        "libro_id",
        "fecha",
        "categoria",
        "nota",
        "importe_soles",
        ratio("twice_median", F.lit(2)).alias("median_soles"),
        ratio("four_mads", F.lit(4)).alias("mad_soles"),
        (2 * ratio(twice_deviation, "four_mads")).alias("score"),
    )


def exchange_rate_outliers(
    ledger: DataFrame, tolerance: float = 0.1, min_rows: int = 3
) -> DataFrame:
    """Flag transactions whose rate is outside the relative ``tolerance`` of the monthly median across all books."""
    observations = get_rate_observations(ledger).withColumn("month", month_start())
    medians = materialize(
        compute_median_rates(observations, "month").filter(
            F.col("group_rows") >= min_rows
        ),
        "month-rates",
    )
    medians = medians.withColumn("power", floating.magnitude("median"))
    medians = medians.withColumn(
        "centre", floating.mantissa("median", F.col("power"), 22)
    )
    # Null when the rate is so far above the median that its mantissa overflows the decimal type.
    difference = floating.mantissa("tipo_cambio", F.col("power")) - F.col("centre")
    is_outlier = F.coalesce(
        F.abs(difference) > F.col("centre") * Decimal(str(tolerance)), F.lit(True)
    )
    outliers = lookup_join(observations, medians, ["moneda", "month"]).filter(
        is_outlier
    )
    return outliers.select(
        "libro_id",
        "fecha",
        "moneda",
        "importe_soles",
        "importe_cambio",
        "tipo_cambio",
        F.col("median").cast("double").alias("month_rate"),
        F.coalesce(
            ratio(difference, "centre"), ratio("tipo_cambio", "median") - 1
        ).alias("deviation"),
    )
