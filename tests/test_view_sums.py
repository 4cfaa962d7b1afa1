"""Tests that the integer-based sums used in views match decimal sums."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from cuadre.functions.money import total
from cuadre.reports.views import exact_sum_sql


def test_exact_sum_sql_matches_decimal_sum_across_magnitudes(spark):
    rng = random.Random(1)
    groups = [
        [0.1, 0.2, None],
        [None],
        [-0.0],
        [5e-10, -1.5e-9, 4.9e-10, 1e-300],
        [999_999.999_999_999, 1e6, -1_000_000.01],
        [999_999.99] * 10_000,
        [9.9e27, -9.9e27, 0.000_000_001],
        [1e18, -0.25],
        [-1e9, 999_999_999.5],
    ]
    for exponent in range(-10, 27):
        groups.append(
            [
                round(rng.uniform(-1, 1) * 10.0**exponent, rng.randrange(14))
                for _ in range(50)
            ]
        )
    df = spark.createDataFrame(
        [(n, x) for n, group in enumerate(groups) for x in group], "n int, x double"
    )
    sums_df = (
        df.groupBy("n")
        .agg(F.expr(exact_sum_sql("x")).alias("found"), total("x").alias("expected"))
        .orderBy("n")
    )
    assert sums_df.schema["found"].dataType == sums_df.schema["expected"].dataType
    _, actual, expected = zip(*sums_df.collect())
    assert actual == expected
    assert actual[:3] == (Decimal("0.3"), None, 0)
