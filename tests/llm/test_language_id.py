"""Test language identification on held-out documents, and Viterbi decoding against exhaustive search."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from cuadre.llm import queries
from cuadre.llm.language_id import identify_languages, train_language_model, viterbi
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    make_df_with_conflicting_columns,
)
from tests.support.compare import collect_rows


@pytest.fixture(scope="module")
def labelled(sample_snapshot):
    return read_sample_rows(sample_snapshot, columns=("text", "lang"))


@pytest.fixture(scope="module")
def model(spark, labelled):
    rows = [
        *labelled[:500],
        ("Привет, как дела у тебя сегодня", "ru"),
        (None, "en"),
        ("unlabelled", None),
        ("12", "xx"),
    ]
    return train_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_identifies_language_of_held_out_documents(spark, sample_snapshot):
    labels = dict(read_sample_rows(sample_snapshot, columns=("doc_id", "lang")))
    predictions = collect_rows(
        queries.language_id(spark, sample_snapshot),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    assert sorted(doc_id for doc_id, *_ in predictions) == sorted(labels)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0) and 0 <= score <= 1
        for doc_id, held_out, _, score in predictions
    )
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20, 3))
    word_counts = rng.integers(0, 7, 60)
    words = rng.integers(0, 20, word_counts.sum())
    offsets = np.cumsum(word_counts)[:-1]

    def score_path(text, path):
        return sum(scores[word, lang] for word, lang in zip(text, path)) - 0.7 * sum(
            a != b for a, b in pairwise(path)
        )

    for text, path in zip(
        np.split(words, offsets),
        np.split(viterbi(scores, words, word_counts, 0.7), offsets),
    ):
        assert score_path(text, path) == pytest.approx(
            max(score_path(text, p) for p in product(range(3), repeat=len(text)))
        )


def test_segments_mixed_text_at_language_boundaries(spark, labelled, model):
    def get_held_out_text(lang):
        return next(
            text
            for text, label in labelled[500:]
            if label == lang and text.count(". ") > 20 and "|" not in text
        )

    text = f"{get_held_out_text('en')[:300]} {get_held_out_text('de')[:600]} {get_held_out_text('es')[:300]} 🎂 мир"
    ((dominant_lang, score, spans),) = collect_rows(
        identify_languages(documents(spark, [text]), model).drop("doc_id")
    )
    assert dominant_lang == "de" and 0.4 < score < 0.6
    assert [span["lang"] for span in spans] == ["en", "de", "es", "ru"]
    assert [span["start"] for span in spans[:3]] == pytest.approx([0, 301, 902], abs=25)
    assert text[spans[3]["start"] : spans[3]["end"]] == "мир"


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (100, "12 + 3 ́ 🎂"), (101, "ελληνικά")]
    predictions = collect_rows(
        identify_languages(make_df_with_conflicting_columns(spark, rows), model)
    )
    for (doc_id, text), (actual_id, lang, score, spans) in zip(
        rows, predictions, strict=True
    ):
        assert actual_id == doc_id and 0 <= score <= 1
        assert (
            lang in model.languages
            if any(map(str.isalpha, text or ""))
            else (lang, score, spans) == ("und", 0, [])
        )


def test_empty_model_predicts_undetermined_and_ties_break_alphabetically(spark):
    for rows, expected in [
        ([], ("und", 0)),
        ([("abc", "yy"), ("abc", "xx")], ("xx", 0.5)),
    ]:
        model = train_language_model(
            spark.createDataFrame(rows, "text string, lang string")
        )
        assert collect_rows(
            identify_languages(documents(spark, ["abc"]), model), "lang_pred", "score"
        ) == [expected]
