"""Test the quality classifier on held-out labels, and the effect of site-level shrinkage."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cuadre.llm.corpus import read_table
from cuadre.llm.quality_classifier import classify_quality, shrink_by_site, parse_site
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    make_df_with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def test_predicts_held_out_labels(spark, sample_snapshot):
    docs_df, labels_df = (
        read_table(spark, sample_snapshot, name) for name in ("documents", "labels")
    )
    scored_df = classify_quality(
        docs_df,
        labels_df.filter("doc_id % 3 != 0"),
        F.col("source"),
        F.col("lang"),
        flags=["toxic"],
    )
    predictions = {
        doc_id: (kept, toxic_score > 0.5)
        for doc_id, kept, toxic_score in collect_rows(
            scored_df, "doc_id", "kept", "toxic_score"
        )
    }
    held_out_labels = [
        row
        for row in read_sample_rows(
            sample_snapshot, "labels", ("doc_id", "quality", "toxic")
        )
        if row[0] % 3 == 0
    ]
    quality_accuracy, toxicity_accuracy = np.mean(
        [
            np.equal(predictions[doc_id], expected)
            for doc_id, *expected in held_out_labels
        ],
        axis=0,
    )
    assert (
        len(predictions) == docs_df.count()
        and quality_accuracy > 0.95
        and toxicity_accuracy > 0.95
    )


def test_flags_toxic_words_regardless_of_case_and_punctuation(spark):
    # The insults are synthetic test data. Only their lowercase, unpunctuated forms are labelled.
    training_words, variants = ["loser", "trash", "table", "river"] * 30, [
        "LOSER",
        "LOSER!!",
        "Trash,",
        "trash###",
        "(loser)",
    ]
    words = [*training_words, *variants, "TABLE!!", "river###"]
    docs_df = documents(spark, [f"{generate_text(0, 30)} {word}" for word in words])
    label_rows = [
        (doc_id, 1, int(word in ("loser", "trash")))
        for doc_id, word in enumerate(training_words)
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    scored_df = classify_quality(
        docs_df, labels_df, F.lit(None), F.lit(None), flags=["toxic"]
    )
    flagged = {
        words[doc_id]
        for doc_id, score in collect_rows(scored_df, "doc_id", "toxic_score")
        if score > 0.5
    }
    assert flagged == {"loser", "trash", *variants}


@pytest.mark.parametrize(
    ("good", "bad"),
    [("a b c a c b", "a b c a b c"), ("One two. Three four.", "two. four. One Three")],
    ids=["repeated words", "sentences"],
)
def test_distinguishes_texts_by_word_order(spark, good, bad):
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(40)], "doc_id long, quality int"
    )
    scored_df = classify_quality(
        documents(spark, [bad, good] * 20), labels_df, F.lit(None), F.lit(None)
    )
    assert_same_rows(
        scored_df.select("doc_id", "kept"),
        [(doc_id, doc_id % 2 == 1) for doc_id in range(40)],
    )


def test_site_scores_improve_accuracy_and_sparse_sites_shrink_to_prior(spark):
    rng, rows = Random(0), []
    for host in range(60):
        host_rate = rng.betavariate(0.5, 0.5)
        for path in range(4):
            path_rate = min(max(rng.gauss(host_rate, 0.2), 0), 1)
            for label in (rng.random() < path_rate for _ in range(40)):
                logit = rng.gauss(1 if label else -1, 2**0.5)
                rows.append(
                    (f"h{host}", f"p{path}", float(1 / (1 + np.exp(-logit))), label)
                )
    rows += (
        [("few", None, 0.9, True)] * 2
        + [("many", None, 0.9, True)] * 300
        + [("one", "p", 0.9, True)]
    )
    rows += [(None, None, 0.9, True)] * 5
    scored_df = spark.createDataFrame(
        rows, "host string, path string, text_score double, good boolean"
    )
    result = shrink_by_site(scored_df, training_rate=0.5).toArrow()

    predictions = collect_rows(result, "text_score", "kept", "good")
    text_accuracy, combined_accuracy = np.mean(
        [((score > 0.5) == label, kept == label) for score, kept, label in predictions],
        axis=0,
    )
    assert combined_accuracy > text_accuracy + 0.02
    rates = dict(collect_rows(result, "host", "path_score"))
    global_mean = np.mean([row[2] for row in rows])
    assert rates["one"] == pytest.approx(global_mean, abs=1e-3) and rates[
        None
    ] == pytest.approx(global_mean, abs=1e-3)
    assert global_mean < rates["few"] < 0.7 < rates["many"] < 0.9
    # A site's weight relative to the prior is proportional to its leave-one-out document count.
    small_site_weight, large_site_weight = (
        (rates[host] - rates["one"]) / (0.9 - rates[host]) for host in ("few", "many")
    )
    assert large_site_weight == pytest.approx(299 * small_site_weight)


def test_single_class_labels_yield_smoothed_rate_for_edge_case_rows(spark):
    labels_df = spark.createDataFrame(
        [(0, 1), (1, 1), (1, 0), (2, None), (None, 0), (999, 0)],
        "doc_id long, quality int",
    )
    scored_df = classify_quality(
        make_df_with_conflicting_columns(spark, make_edge_case_rows()),
        labels_df,
        F.col("host"),
        F.lit(None),
    )
    assert_same_rows(
        scored_df.select("doc_id", "quality"),
        [(doc_id, 0.75) for doc_id, _ in make_edge_case_rows()],
    )


def test_parse_site_extracts_host_and_first_directory(spark):
    cases = {
        "https://WWW.Example.org/en/a/1?x=2": ("example.org", "en"),
        "http://example.org/1": ("example.org", ""),
    }
    cases |= {"not a url": (None, None), None: (None, None)}
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert collect_rows(urls_df.select(*parse_site(urls_df.url))) == list(
        cases.values()
    )


def test_scoring_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(40)], "doc_id long, quality int"
    )
    scored_df = classify_quality(
        documents(spark, ["poor", "fine"] * 20), labels_df, F.lit(None), F.lit(None)
    )
    assert_same_rows(
        scored_df.select("doc_id", "kept"),
        [(doc_id, doc_id % 2 == 1) for doc_id in range(40)],
    )
