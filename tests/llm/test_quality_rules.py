"""Test text signals against reference SQL, and the label model against known accuracies and held-out labels."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from cuadre.llm import queries
from cuadre.llm.quality_rules import (
    BAD,
    RULES,
    fit_accuracies,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    make_documents_table,
    make_df_with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def test_counts_match_reference_sql_and_predictions_match_held_out_labels(
    spark, sample_snapshot
):
    result = queries.quality_rules(spark, sample_snapshot).toArrow()
    expected = run_reference_sql("quality_counts", read_sample_rows(sample_snapshot))
    assert_same_rows(result.select(expected.column_names), expected)

    predictions = {
        doc_id: kept
        for doc_id, kept, failed in collect_rows(
            result, "doc_id", "kept", "base_failed"
        )
        if not failed
    }
    labels = read_sample_rows(sample_snapshot, "labels", ("doc_id", "quality"))
    confusion_matrix = Counter(
        (quality, predictions[doc_id])
        for doc_id, quality in labels
        if doc_id in predictions
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_counts_match_reference_sql_for_edge_case_and_repetitive_texts(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab " * 100_000,
        *(" ".join(rng.choices("abc", k=size)) for size in range(40)),
    ]
    expected = run_reference_sql("quality_counts", list(enumerate(texts)))
    assert_same_rows(
        evaluate_quality(documents(spark, texts)).select(*expected.column_names),
        expected,
    )


def test_base_thresholds_at_boundary_values(spark):
    words = [f"w{i}" for i in range(99)]
    half_repeated = [*words[:15], *words[20:50], *words[:15]]
    texts = [
        words[:49],
        words[:50],
        half_repeated,
        half_repeated[:20] + half_repeated[21:],
    ]
    result_df = evaluate_quality(documents(spark, map(" ".join, texts)))
    assert sorted(collect_rows(result_df, "doc_id", "base_failed")) == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_recovers_rule_accuracies_from_votes_without_labels():
    rng = Random(0)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.55]
    pattern_counts = Counter()
    for _ in range(50_000):
        label = rng.choice([1, -1])
        pattern_counts[
            tuple(
                rng.choice([0, 1, 1]) * (label if rng.random() < p else -label)
                for p in accuracies
            )
        ] += 1
    assert fit_accuracies(pattern_counts, len(accuracies)) == pytest.approx(
        accuracies, abs=0.02
    )


def test_unreliable_rule_is_outvoted_and_low_quality_texts_are_rejected(spark):
    # Synthetic low-quality text: uppercased with exclamation marks, or padded with symbols.
    low_quality_texts = [
        generate_text(seed).upper().replace(" ", "!! ") for seed in range(4)
    ]
    low_quality_texts += [generate_text(seed).replace(" ", "### ") for seed in range(4)]
    rules = {
        **RULES,
        "odd_length": lambda signals: F.when(signals.n_words % 2 == 1, BAD),
    }
    result_df = evaluate_quality(
        documents(
            spark,
            [
                *low_quality_texts,
                *(generate_text(size, size) for size in range(100, 140)),
            ],
        ),
        rules,
    )
    predictions = collect_rows(result_df, "doc_id", "kept", "objections")
    assert all(
        kept == (doc_id >= len(low_quality_texts)) for doc_id, kept, _ in predictions
    )
    assert (
        sum(
            kept and failed_rules == "odd_length"
            for _, kept, failed_rules in predictions
        )
        == 20
    )


def test_filter_preserves_passing_edge_case_rows_and_conflicting_columns(spark):
    docs_df = make_df_with_conflicting_columns(spark, make_edge_case_rows())
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df,
        [
            (*row, *CONFLICTING_COLUMNS, "a.b")
            for row in make_edge_case_rows()[len(EDGE_CASE_TEXTS) : -1]
        ],
    )


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    valid_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
    ]
    invalid_rows = [
        (1, "too short"),
        (1, None),
        (None, "too short"),
        (None, None),
        (None, None),
    ]
    filtered_df = filter_by_quality(
        spark.createDataFrame(make_documents_table(valid_rows + invalid_rows))
    )
    assert_same_rows(filtered_df, valid_rows)
    assert "regexp_extract_all" not in get_physical_plan(filtered_df)
