"""Match refunds to their original expenses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_start
from cuadre.functions.ledger import REFUNDS, is_expense, is_income
from cuadre.functions.money import cast_decimals_to_double, or_zero, total_or_zero
from cuadre.operators.joins import lookup_join, union_all
from cuadre.operators.ranking import value_band
from cuadre.runtime import materialize


def match_refunds(ledger: DataFrame, lookback_days: int = 60) -> DataFrame:
    """Return each refund with its number of candidate expenses and the best match.

    A candidate has the same book and note (case-insensitive), an equal or larger amount, and a date 0 to
    ``lookback_days`` days earlier. The best match has the smallest amount, with ties broken by latest date
    and then by category. One expense may match several refunds.

    Refunds are never joined to individual candidates, which would be quadratic for a frequent merchant.
    Instead, a refund probes each day in its lookback window on which the merchant has an expense. Amounts are
    bucketed into narrow bands: bands above the refund's are resolved from their aggregates, and the refund is
    sorted only against expenses in its own band. This limits skew by spreading even the busiest merchant and
    day over many tasks.
    """
    transactions = ledger.withColumns(
        {"shop": F.lower("nota"), "band": value_band("importe_soles")}
    )
    refunds = transactions.filter(is_income() & (F.col("categoria") == REFUNDS))
    is_matchable = all_not_null("fecha", "nota", "importe_soles")
    refund_keys = ["libro_id", "shop", "fecha", "importe_soles"]
    merchant_day_keys = ["libro_id", "shop", "day"]

    distinct_refunds = materialize(
        refunds.filter(is_matchable).select(*refund_keys, "band").distinct(), "refunds"
    )
    merchants = distinct_refunds.select("libro_id", "shop").distinct()
    expenses = materialize(
        lookup_join(
            transactions.filter(is_expense() & is_matchable),
            merchants,
            merchants.columns,
            "left_semi",
        )
        .groupBy(
            "libro_id", "shop", F.col("fecha").alias("day"), "band", "importe_soles"
        )
        .agg(
            F.count("*").alias("n"),
            F.struct("importe_soles", F.min("categoria").alias("categoria")).alias(
                "expense"
            ),
        ),
        "shop-expenses",
    )
    band_stats = expenses.groupBy(*merchant_day_keys, "band").agg(
        F.sum("n").alias("n"), F.min("expense").alias("expense")
    )
    daily_bands = band_stats.groupBy(*merchant_day_keys).agg(
        F.collect_list(F.struct("band", "n", "expense")).alias("bands")
    )

    def date_bucket(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / (lookback_days + 1))

    higher_bands = F.filter("bands", lambda entry: entry.band > F.col("band"))
    probes = (
        distinct_refunds.withColumn(
            "stretch",
            F.explode(F.array(date_bucket("fecha") - 1, date_bucket("fecha"))),
        )
        .join(
            daily_bands.withColumn("stretch", date_bucket("day")),
            ["libro_id", "shop", "stretch"],
        )
        .withColumn("age", F.datediff("fecha", "day"))
        .filter(F.col("age").between(0, lookback_days))
        .withColumn(
            "n_higher",
            F.aggregate(
                higher_bands.n, F.lit(0).cast("bigint"), lambda acc, n: acc + n
            ),
        )
        .withColumn("least_higher", F.array_min(higher_bands.expense))
        .drop("bands")
    )
    amount_desc_window = (
        Window.partitionBy(*merchant_day_keys, "band")
        .orderBy(F.desc("importe_soles"), F.desc_nulls_last("n"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidate_count = F.col("n_higher") + or_zero(F.sum("n").over(amount_desc_window))
    closest_expense = F.coalesce(
        F.last("expense", True).over(amount_desc_window), "least_higher"
    )
    daily_matches = (
        union_all([expenses, probes])
        .withColumns({"found": candidate_count, "closest": closest_expense})
        .filter("found > 0")
    )
    best_matches = daily_matches.groupBy(*refund_keys).agg(
        F.sum("found").alias("n_candidates"),
        F.min(
            F.struct("closest.importe_soles", "age", "day", "closest.categoria")
        ).alias("best"),
    )
    return lookup_join(refunds, best_matches, refund_keys, "left").select(
        "libro_id",
        "fecha",
        "nota",
        "importe_soles",
        or_zero("n_candidates").alias("n_candidates"),
        F.col("best.day").alias("expense_date"),
        F.col("best.importe_soles").alias("expense_soles"),
        F.col("best.categoria").alias("expense_category"),
    )


def net_spending(ledger: DataFrame, lookback_days: int = 60) -> DataFrame:
    """Compute monthly spending per category, net of matched refunds.

    A refund is attributed to the month and category of its matched expense, so it offsets the original
    purchase. Unmatched refunds are excluded.
    """
    spending = ledger.filter(is_expense()).select(
        "libro_id", "fecha", "categoria", F.col("importe_soles").alias("paid")
    )
    matched_refunds = match_refunds(ledger, lookback_days).filter(
        F.col("n_candidates") > 0
    )
    attributed_refunds = matched_refunds.select(
        "libro_id",
        F.col("expense_date").alias("fecha"),
        F.col("expense_category").alias("categoria"),
        F.col("importe_soles").alias("returned"),
    )
    monthly_totals = (
        union_all([spending, attributed_refunds])
        .groupBy("libro_id", month_start().alias("fecha"), "categoria")
        .agg(
            total_or_zero("paid").alias("spent"),
            F.count("returned").alias("n_refunds"),
            total_or_zero("returned").alias("refunded"),
        )
    )
    return cast_decimals_to_double(
        monthly_totals.withColumn("net_spent", F.col("spent") - F.col("refunded"))
    )
