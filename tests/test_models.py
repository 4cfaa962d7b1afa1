"""Test that the models outperform simple baselines on held-out months without data leakage."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cuadre.models import overruns, queries
from cuadre.models.categories import learn_rules, predict_category
from cuadre.models.forecast import forecast_category_spend
from cuadre.models.overruns import predict_budget_overrun
from cuadre.models.segments import segment_books
from cuadre.sources.snapshot import read_table, read_tables
from tests.support.builders import budget, make_budgets_df, entry, make_ledger_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.snapshots import read_rows
from tests.support.tasks import max_mean_rows_per_task, stages_run

NEW_YEAR = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


def read_labeled_expenses(snapshot):
    rows = (
        row
        for row in read_rows(snapshot, "historico")
        if row["ingreso_gasto"] == "Gastos"
    )
    return [
        row | {"label": row["categoria"] and row["categoria"].upper()} for row in rows
    ]


def monthly_totals(snapshot, through_day=31):
    totals = defaultdict(Decimal)
    for row in read_labeled_expenses(snapshot):
        day = row["fecha"]
        amount = row["importe_soles"] or 0
        if day and day.day <= through_day and row["label"] is not None and amount > 0:
            totals[row["libro_id"], row["label"], day.replace(day=1)] += Decimal(
                str(amount)
            )
    return {key: float(total) for key, total in totals.items()}


def train_test_split_expenses(snapshot):
    splits = {True: [], False: []}
    for row in filter(lambda row: row["fecha"], read_labeled_expenses(snapshot)):
        splits[row["fecha"] < NEW_YEAR and row["label"] is not None].append(row)
    return splits[True], splits[False]


def test_predicts_known_category_for_every_held_out_expense(spark, snapshot):
    train_rows, test_rows = train_test_split_expenses(snapshot)
    result = collect_rows(queries.predict_category(spark, snapshot))
    columns = ["libro_id", "fecha", "nota", "importe_soles", "label"]
    assert_same_rows(
        [row[:5] for row in result],
        [[row[name] for name in columns] for row in test_rows],
    )
    assert {row[5] for row in result} <= {row["label"] for row in train_rows}
    assert all(0 <= row[6] <= 1 for row in result)


def test_category_model_beats_majority_class_per_note_baseline(spark, sample_snapshot):
    train_rows, test_rows = train_test_split_expenses(sample_snapshot)
    label_counts = Counter(row["label"] for row in train_rows)
    counts_by_note = defaultdict(Counter)
    for row in filter(lambda row: row["nota"] is not None, train_rows):
        counts_by_note[row["nota"]][row["label"]] += 1
    labeled_rows = [row for row in test_rows if row["label"] is not None]
    baseline = fmean(
        counts_by_note.get(row["nota"], label_counts).most_common(1)[0][0]
        == row["label"]
        for row in labeled_rows
    )
    result = collect_rows(
        queries.predict_category(spark, sample_snapshot), "actual", "predicted"
    )
    assert (
        fmean(actual == predicted for actual, predicted in result if actual is not None)
        > baseline + 0.03
    )


def test_category_predictions_ignore_held_out_labels(spark, sample_snapshot):
    ledger = read_table(spark, sample_snapshot, "historico")
    is_before_cutoff = F.col("fecha") < NEW_YEAR
    masked_ledger = ledger.withColumns(
        {
            name: F.when(is_before_cutoff, F.col(name))
            for name in ["categoria", "subcategoria"]
        }
    )
    assert_same_rows(
        *(
            predict_category(df, NEW_YEAR).drop("actual")
            for df in (ledger, masked_ledger)
        )
    )


def test_category_prediction_is_null_without_training_data(spark):
    result = predict_category(
        make_ledger_df(spark, entry("2025-03-01", "Ocio", 1)), NEW_YEAR
    )
    assert collect_rows(result, "actual", "predicted", "confidence") == [
        ("OCIO", None, None)
    ]


def test_forecast_beats_last_month_and_zero_baselines(spark, sample_snapshot):
    totals = monthly_totals(sample_snapshot)
    active_books = {book for book, _, month in totals if month == FEBRUARY}
    series_lengths = Counter(
        (book, category)
        for book, category, month in totals
        if month < MARCH and book in active_books
    )
    expected = [
        (
            *series_key,
            month,
            totals.get((*series_key, month), 0.0),
            totals.get((*series_key, FEBRUARY), 0.0),
        )
        for series_key, length in series_lengths.items()
        for month in (MARCH, date(2025, 4, 1), date(2025, 5, 1))
        if length >= 3
    ]
    result = collect_rows(queries.forecast_category_spend(spark, sample_snapshot))
    assert_same_rows([row[:5] for row in result], expected)
    actual, baseline, forecast = np.array([row[3:] for row in result]).T
    assert forecast.min() >= 0
    assert abs(forecast - actual).mean() < min(
        0.8 * abs(baseline - actual).mean(), actual.mean()
    )


def test_forecast_ignores_missing_months_outliers_and_future_data(spark):
    spend_by_date = {
        "2024-03-05": 100,
        "2024-12-05": 10_000,
        "2025-01-05": 100,
        "2025-02-05": 90,
        "2025-03-05": 7,
    }
    invalid_entries = [entry(None, "Luz", 5), entry("2025-02-06", "Luz", -500)]
    invalid_entries += [entry("2025-02-06", None, 5), entry("2025-02-06", "Luz", None)]
    ledger = make_ledger_df(
        spark,
        *(entry(day, "Luz", amount) for day, amount in spend_by_date.items()),
        *invalid_entries,
    )
    assert collect_rows(forecast_category_spend(ledger, MARCH, horizon=1)) == [
        (1, "LUZ", MARCH, 7, 90, 100)
    ]
    assert (
        collect_rows(
            forecast_category_spend(ledger.where(F.col("fecha") < MARCH), MARCH),
            "forecast",
        )
        == [(100,)] * 3
    )


def overrun_cases(snapshot):
    month_totals = monthly_totals(snapshot)
    mid_month_totals = monthly_totals(snapshot, through_day=15)
    dated_rows = (row for row in read_rows(snapshot, "historico") if row["fecha"])
    recorded_months = {
        (row["libro_id"], row["fecha"].replace(day=1)) for row in dated_rows
    }
    limits = defaultdict(float)
    for row in read_rows(snapshot, "presupuesto"):
        if (
            row["fecha"]
            and row["categoria"] is not None
            and (row["presupuesto"] or 0) > 0
        ):
            key = row["libro_id"], row["categoria"].upper(), row["fecha"].replace(day=1)
            limits[key] = max(limits[key], row["presupuesto"])
    return [
        (
            book,
            month,
            category,
            limit,
            mid_month_totals.get((book, category, month), 0.0),
            month_totals.get((book, category, month), 0) > limit,
        )
        for (book, category, month), limit in limits.items()
        if (book, month) in recorded_months
    ]


def test_predicts_overrun_probability_for_every_held_out_budget(spark, snapshot):
    result = collect_rows(queries.predict_budget_overrun(spark, snapshot))
    assert_same_rows(
        [row[:-1] for row in result],
        [case for case in overrun_cases(snapshot) if case[1] >= NEW_YEAR],
    )
    assert all(0 <= row[-1] <= 1 for row in result)


def test_overrun_model_beats_base_rate_without_data_after_mid_month(
    spark, sample_snapshot
):
    ledger, budgets = read_tables(spark, sample_snapshot, "historico", "presupuesto")
    result = predict_budget_overrun(ledger, budgets, NEW_YEAR)
    base_rate = fmean(
        case[-1] for case in overrun_cases(sample_snapshot) if case[1] < NEW_YEAR
    )
    exceeded, probability = np.array(collect_rows(result, "exceeded", "probability")).T
    assert ((probability - exceeded) ** 2).mean() < 0.7 * (
        (base_rate - exceeded) ** 2
    ).mean()

    as_of_result = predict_budget_overrun(
        ledger.where("fecha <= '2025-03-15'"), budgets, NEW_YEAR
    )
    assert_same_rows(
        *(
            df.where(F.col("fecha") == MARCH).drop("exceeded")
            for df in (as_of_result, result)
        )
    )


def test_predicts_overruns_without_history(spark):
    ledger = make_ledger_df(
        spark, entry("2025-01-15", "Ocio", 101), entry("2025-01-16", "Luz", 101)
    )
    budgets = make_budgets_df(
        spark, budget("2025-01-01", "Ocio", 100), budget("2025-01-01", "Luz", 100)
    )
    probabilities = dict(
        collect_rows(
            predict_budget_overrun(ledger, budgets, NEW_YEAR),
            "categoria",
            "probability",
        )
    )
    assert 0 < probabilities["LUZ"] < probabilities["OCIO"] == 1


def assert_valid_segments(result, rows):
    """Check centroid distances and convergence, and return the fraction of variance unexplained by the segments."""
    counts = pd.crosstab(
        *(pd.Series([row[name] for row in rows]) for name in ("libro_id", "label"))
    )
    counts = counts[counts.sum(axis=1) >= 20]
    books = result.toArrow().to_pandas().sort_values("libro_id")
    assert list(zip(books.libro_id, books.n_rows)) == list(counts.sum(axis=1).items())

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    assignments = books.segment.to_numpy()
    assert set(assignments) <= set(range(5)) and len(set(assignments)) == min(
        5, len(np.unique(profiles, axis=0))
    )
    centroids = {
        segment: profiles[assignments == segment].mean(axis=0)
        for segment in set(assignments)
    }
    distances = {
        segment: np.linalg.norm(profiles - centroid, axis=1)
        for segment, centroid in centroids.items()
    }
    assigned_distances = [
        distances[segment][index] for index, segment in enumerate(assignments)
    ]
    assert np.allclose(books.distance, assigned_distances, atol=1e-9) and np.allclose(
        assigned_distances, np.min(list(distances.values()), axis=0)
    )
    return np.square(assigned_distances).sum() / (
        np.square(profiles - profiles.mean(axis=0)).sum() or 1
    )


def test_segments_converge_with_low_within_cluster_variance(spark, snapshot):
    assert (
        assert_valid_segments(
            queries.segment_books(spark, snapshot), read_labeled_expenses(snapshot)
        )
        <= 0.75
    )


@pytest.mark.parametrize(
    "mixes", [[10], [10, 10], [0, 20], [0, 1, 2, 3, 20] + [20] * 30]
)
def test_few_distinct_profiles_get_separate_segments(spark, mixes):
    rows = [
        entry(None, category, 1, libro_id=book, label=category)
        for book, leisure_count in enumerate(mixes)
        for category in ["OCIO"] * leisure_count + ["LUZ"] * (20 - leisure_count)
    ]
    assert (
        assert_valid_segments(segment_books(make_ledger_df(spark, *rows)), rows) < 1e-9
    )


def test_segmentation_handles_high_cardinality_categories(spark):
    rows = [
        entry(None, category, 1, libro_id=book, label=category)
        for book in range(40)
        for category in [f"HABIT {book % 5}"] * 15
        + [f"OWN {book} {n}" for n in range(10)]
    ]
    assert (
        assert_valid_segments(segment_books(make_ledger_df(spark, *rows)), rows) < 0.1
    )


def test_profiles_differing_only_in_rarest_category_get_separate_segments(spark):
    rows = [
        entry("2024-01-05", f"común {n}", 1, libro_id=book)
        for book in range(5)
        for n in range(128)
    ]
    rows += [entry("2024-01-05", f"rara {book}", 1, libro_id=book) for book in range(5)]
    assert sorted(
        collect_rows(segment_books(make_ledger_df(spark, *rows)), "segment", "distance")
    ) == [(n, 0) for n in range(5)]


def test_overrun_model_uses_full_history_and_fits_small_training_set(spark):
    months = [
        f"{year}-{month:02}" for year in range(2022, 2026) for month in range(1, 13)
    ][:37]
    budgets = make_budgets_df(
        spark, *(budget(f"{month}-01", "Ocio", 100) for month in months)
    )
    ledger = make_ledger_df(
        spark,
        *(
            entry(f"{month}-20", "Ocio", 150 if month == "2022-06" else 50)
            for month in months
        ),
    )
    assert (
        max(
            len(history)
            for (history,) in collect_rows(
                overruns.overrun_cases(ledger, budgets), "late_before"
            )
        )
        == 36
    )
    ((probability,),) = collect_rows(
        predict_budget_overrun(ledger, budgets, date(2025, 1, 1)), "probability"
    )
    history_only_probability = 1.5 / 37.5
    assert 0 < probability < 0.2 and probability != pytest.approx(
        history_only_probability
    )


def test_learn_rules_bounds_rows_per_task(spark, many_books):
    with stages_run(spark) as stages:
        rules = collect_rows(
            learn_rules(many_books.withColumn("label", F.col("categoria"))),
            "predicted",
            "confidence",
        )
    assert Counter(rules)["Comida", 1 / 1.1] == 20_000 and len(rules) == 20_005
    assert max_mean_rows_per_task(stages) < 2_000
