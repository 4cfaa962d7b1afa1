"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from cuadre.sketches import estimates, queries
from tests.support.builders import entry, make_ledger_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.snapshots import read_rows


def read_categorised_expenses(snapshot):
    rows = read_rows(snapshot, "historico")
    return [
        row
        for row in rows
        if row["ingreso_gasto"] == "Gastos" and row["categoria"] is not None
    ]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, snapshot):
    groups = defaultdict(list)
    for row in read_categorised_expenses(snapshot):
        if row["fecha"] and (row["importe_soles"] or 0) > 0:
            groups[row["fecha"].year, row["categoria"].upper()].append(
                row["importe_soles"]
            )
    result = collect_rows(queries.approx_expense_quantiles(spark, snapshot))
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for year, category, n, *quantiles in result:
        amounts, tolerance = sorted(groups[year, category]), 0.001 * n + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_frequent_notes_include_all_heavy_hitters_and_exclude_rare_notes(
    spark, snapshot
):
    counts = defaultdict(Counter)
    for row in read_categorised_expenses(snapshot):
        if row["nota"] is not None:
            counts[row["categoria"].upper()][row["nota"].upper()] += 1
    result = collect_rows(queries.approx_frequent_notes(spark, snapshot))
    required = {
        (name, note)
        for name in counts
        for note, n in counts[name].items()
        if 100 * n >= counts[name].total()
    }
    assert required <= {row[:2] for row in result}
    for category, note, n, estimate in result:
        assert n == counts[category].total()
        assert (
            counts[category][note]
            >= 0.005 * n
            >= abs(estimate - counts[category][note])
        )


def test_frequent_notes_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    note_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'seldom' ELSE string(id) END AS nota"
    ledger_df = spark.range(1_000_000).selectExpr(
        "'Gastos' AS ingreso_gasto", "'Ocio' AS categoria", note_expr
    )
    ((_, note, _, estimate),) = collect_rows(
        estimates.estimate_frequent_notes(ledger_df)
    )
    assert note == "OFTEN" and abs(estimate - 10_000) < 1000


def test_distinct_counts_are_within_five_percent(spark, snapshot):
    period_rows = defaultdict(list)
    for row in read_rows(snapshot, "historico"):
        if day := row["fecha"]:
            for period in [
                ("month", day.year, day.month),
                ("year", day.year, None),
                ("all", None, None),
            ]:
                period_rows[period].append(row)
    result = collect_rows(queries.approx_distinct_usage(spark, snapshot))
    assert Counter(row[:4] for row in result) == Counter(
        (*period, len(rows)) for period, rows in period_rows.items()
    )
    for *period, _, n_books, n_notes in result:
        for column, estimate in [("libro_id", n_books), ("nota", n_notes)]:
            exact_count = len(
                {row[column] for row in period_rows[tuple(period)]} - {None}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_write_usage_sketches_replaces_reloaded_months(spark, warehouse):
    january = entry("2024-01-05", "Ocio", 1, nota="cine")
    estimates.write_usage_sketches(
        warehouse,
        make_ledger_df(
            spark, january, entry("2024-02-05", "Ocio", 1, nota="bar", libro_id=2)
        ),
    )
    reloaded_df = spark.createDataFrame(
        [(2024, 2), (2024, 3)], "anio bigint, mes bigint"
    )
    estimates.write_usage_sketches(
        warehouse,
        make_ledger_df(spark, january, entry("2024-03-05", "Ocio", 1)),
        reloaded_df,
    )
    assert_same_rows(
        estimates.estimate_distinct_usage(warehouse.read("usage_sketches")).filter(
            "grain != 'year'"
        ),
        [
            ("month", 2024, 1, 1, 1, 1),
            ("month", 2024, 3, 1, 1, 0),
            ("all", None, None, 2, 1, 1),
        ],
    )
