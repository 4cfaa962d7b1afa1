"""Spending reports: rollup subtotals, totals per tag, and recurring monthly expenses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_index, month_start
from cuadre.functions.ledger import is_expense, is_income, is_positive_expense
from cuadre.functions.money import cast_decimals_to_double, ratio, total, total_or_zero
from cuadre.operators.joins import lookup_join
from cuadre.operators.ranking import descending_ranks
from cuadre.runtime import materialize

_ROLLUP_COLUMNS = ["libro_id", "anio", "categoria", "subcategoria"]


def spend_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up spending at five levels, from grand total to subcategory, with each group's share of its parent.

    ``depth`` distinguishes a subtotal from a group whose year, category or subcategory is null in the data.
    Rows are pre-aggregated at the finest grain, so the rollup expands groups rather than ledger rows.
    """
    subcategory_totals = (
        ledger.filter(is_expense() & all_not_null("importe_soles"))
        .withColumn("anio", F.year("fecha").cast("bigint"))
        .groupBy(*_ROLLUP_COLUMNS)
        .agg(F.count("*").alias("n_rows"), total("importe_soles").alias("spent"))
    )
    subtotals = subcategory_totals.rollup(*_ROLLUP_COLUMNS).agg(
        (len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("spent").alias("spent"),
    )
    groups = materialize(subtotals, "subtotals")
    depth = F.col("depth")
    parent_keys = {
        "parent_depth": depth - 1,
        **{
            f"parent_{name}": F.when(depth > level, F.col(name))
            for level, name in enumerate(_ROLLUP_COLUMNS[:-1], start=1)
        },
    }
    parents = groups.filter(depth < len(_ROLLUP_COLUMNS)).select(
        *(
            F.col(name).alias(f"parent_{name}")
            for name in ["depth", *_ROLLUP_COLUMNS[:-1], "spent"]
        )
    )
    report = lookup_join(
        groups.withColumns(parent_keys), parents, list(parent_keys), "left"
    ).select(
        "depth",
        *_ROLLUP_COLUMNS,
        "n_rows",
        "spent",
        ratio("spent", "parent_spent").alias("share_of_parent"),
    )
    return cast_decimals_to_double(report)


def tag_spend(ledger: DataFrame) -> DataFrame:
    """Aggregate each book's spending and income per tagged person, trip, project or property.

    ``place`` ranks tag values by spending within each book and tag key; ties share a rank.
    """
    partition_keys = ["libro_id", "clave"]
    tag_totals = (
        ledger.filter(all_not_null("clave", "valor"))
        .groupBy(*partition_keys, "valor")
        .agg(
            F.count("*").alias("n_rows"),
            total_or_zero("importe_soles", is_expense()).alias("spent"),
            total_or_zero("importe_soles", is_income()).alias("received"),
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
        )
    )
    tag_totals = materialize(tag_totals, "tag-totals")
    ranks = descending_ranks(
        tag_totals.groupBy(*partition_keys, "spent").agg(F.count("*").alias("n")),
        partition_keys,
        "spent",
    )
    return cast_decimals_to_double(
        lookup_join(tag_totals, ranks, [*partition_keys, "spent"])
    )


def recurring_expenses(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months with the same note and amount, such as rent and subscriptions.

    ``is_active`` is true if the run ends in the book's latest month or the one before, since the latest month
    may be incomplete.
    """
    charge_keys = ["libro_id", "nota", "importe_soles"]
    charge_window = Window.partitionBy(*charge_keys).orderBy("index")
    consecutive_runs = (
        ledger.filter(is_positive_expense() & all_not_null("fecha", "nota"))
        .groupBy(
            "libro_id",
            F.lower("nota").alias("nota"),
            "importe_soles",
            month_start().alias("month"),
        )
        .agg(F.count("*").alias("n_rows"))
        .withColumn("index", month_index("month"))
        .withColumn("run", F.col("index") - F.row_number().over(charge_window))
        # Most charges occur only once, so filter them out before the runs are shuffled.
        .withColumn(
            "nearby",
            F.count("*").over(
                charge_window.rangeBetween(1 - min_months, min_months - 1)
            ),
        )
        .filter(F.col("nearby") >= min_months)
        .groupBy(*charge_keys, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("n_months"),
            F.sum("n_rows").alias("n_rows"),
        )
        .filter(F.col("n_months") >= min_months)
    )
    latest_month_by_book = ledger.groupBy("libro_id").agg(
        month_index(F.max("fecha")).alias("latest")
    )
    is_active = month_index("last_month") >= F.col("latest") - 1
    return (
        lookup_join(consecutive_runs, latest_month_by_book, ["libro_id"])
        .withColumn("is_active", is_active)
        .drop("run", "latest")
    )
