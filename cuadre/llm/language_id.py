"""Identify languages at the document and span level, using a model trained on labelled documents.

A word's script restricts its candidates to the languages that used that script in training. Each candidate
scores the word by its character n-grams. Viterbi decoding over those scores, with a penalty for every
language switch, then segments the text into spans.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.arrays import to_list_array, lengths_to_offsets, text_slices
from cuadre.llm.corpus import text_or_empty
from cuadre.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
SWITCH_PENALTY = 20.0
MAX_LANGUAGES = 512

SCRIPTS = """
    Latin Cyrillic Greek Armenian Georgian Hebrew Arabic Syriac Thaana Ethiopic Devanagari Bengali Gurmukhi Gujarati
    Oriya Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Khmer Mongolian Hangul Hiragana Katakana Han
""".split()
_OTHER_SCRIPT = len(SCRIPTS) + 1
_MARK = len(SCRIPTS) + 2

# A language is a candidate for a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02
_LONGEST_GRAM, _GRAM_BITS = 4, 17
_NGRAM_BUCKETS = 1 << _GRAM_BITS
_EXCLUDED_SCORE = -1e6
_BYTES_PER_BATCH = 4 << 20


class LanguageModel(NamedTuple):
    """Hashed n-gram model, 0.5 MB per language at any corpus size. Languages are sorted by descending letter count."""

    languages: list[str]
    gram_scores: np.ndarray
    candidates: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on n-gram and script counts from the full ``text`` of every row with a ``lang``, including duplicates."""
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, too many to be languages"
        )
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature int, seen long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )

    counts = np.zeros((len(languages), _NGRAM_BUCKETS + _MARK))
    language_ids = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_ids, totals["feature"].to_numpy()] = totals["seen"].to_numpy()
    order = np.argsort(-counts[:, _NGRAM_BUCKETS:].sum(axis=1), kind="stable")
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True).clip(1)
        for part in np.hsplit(counts[order], [_NGRAM_BUCKETS])
    )

    # Smooth with the mean over all languages, so unseen n-grams favour neither high- nor low-resource languages.
    smoothed = (
        0.99 * ngram_freqs
        + 0.01 * ngram_freqs.sum(axis=0) / max(len(languages), 1)
        + 1e-9
    )
    candidates = script_freqs.T >= _MIN_SCRIPT_SHARE
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(
        [languages[i] for i in order], np.log(smoothed).astype(np.float32), candidates
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each input row, predicted from the text alone.

    - ``spans``: ``(lang, start, end)`` for each run of words in one language, as a half-open range of code points.
    - ``lang_pred``: the language whose spans contain the most letters. Ties are broken by the model's language order.
    - ``score``: that language's fraction of the letters, with each span weighted by its posterior probability.

    A text without letters, or any text if the model has no languages, is ``und`` with score 0 and no spans.
    If a script has no candidate languages, all languages are considered. ``switch_penalty`` is in nats.
    """
    prediction = _predict_language(docs.sparkSession, model, switch_penalty)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def viterbi(
    scores: np.ndarray,
    word_ids: np.ndarray,
    words_per_text: np.ndarray,
    switch_penalty: float,
) -> np.ndarray:
    """Return each word's language on its text's best path. ``word_ids`` indexes ``scores`` for the concatenated texts.

    Texts are decoded as one batch, sorted longest first, so the active texts at any step form a prefix.
    """
    order = np.argsort(-words_per_text, kind="stable")
    text_offsets = lengths_to_offsets(words_per_text)[order]
    active_counts = np.searchsorted(
        -words_per_text[order], -np.arange(words_per_text.max(initial=0))
    )
    step_offsets = lengths_to_offsets(active_counts).tolist()
    step_order = np.concatenate(
        [
            text_offsets[:0],
            *(text_offsets[:count] + step for step, count in enumerate(active_counts)),
        ]
    )
    word_ids = word_ids[step_order]

    path_scores = np.zeros((len(words_per_text), scores.shape[1]))
    stay_mask = np.empty((len(word_ids), scores.shape[1]), bool)
    backpointers = np.empty(len(word_ids), np.intp)
    text_ids = np.arange(len(words_per_text))
    for start, end in zip(step_offsets, step_offsets[1:]):
        active_scores = path_scores[: end - start]
        backpointers[start:end] = best_states = active_scores.argmax(axis=1)
        switch_scores = (
            active_scores[text_ids[: end - start], best_states, None] - switch_penalty
        )
        np.greater_equal(active_scores, switch_scores, out=stay_mask[start:end])
        np.maximum(active_scores, switch_scores, out=active_scores)
        active_scores += scores.take(word_ids[start:end], axis=0)

    states = path_scores.argmax(axis=1)
    labels = np.empty(len(word_ids), np.intp)
    for start, end in zip(reversed(step_offsets[:-1]), reversed(step_offsets)):
        labels[step_order[start:end]] = active_states = states[: end - start]
        np.copyto(
            active_states,
            backpointers[start:end],
            where=~stay_mask[start:end][text_ids[: end - start], active_states],
        )
    return labels


class _TokenizedTexts(NamedTuple):
    """A batch of texts tokenized into same-script letter runs. ``vocabulary`` holds the lowercased tokens as UTF-32."""

    vocabulary: pa.Array
    scripts: np.ndarray
    codes: np.ndarray
    per_text: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class _CodePointTable:
    """Lookup tables for the script and lowercase form of every code point. Non-letters have script 0."""

    def __init__(self):
        code_points = np.arange(0x110000, dtype="<u4")
        assigned_chars = (
            code_points[:0x40000].tobytes().decode("utf-32-le", "surrogatepass")
        )
        script_patterns = {_OTHER_SCRIPT: r"\p{L}+", _MARK: r"\p{M}+"}
        script_patterns |= {
            script_id: rf"[\p{{Script={name}}}&&\p{{L}}]+"
            for script_id, name in enumerate(SCRIPTS, 1)
        }
        self._script = np.zeros(len(code_points), np.uint8)
        for script_id, pattern in script_patterns.items():
            for match in regex.finditer(pattern, assigned_chars, flags=regex.V1):
                self._script[match.start() : match.end()] = script_id
        self._lower = code_points
        for upper_char in regex.findall(r"\p{Lu}", assigned_chars):
            self._lower[ord(upper_char)] = ord(upper_char.lower()[0])

    def words(self, texts: pa.Array) -> _TokenizedTexts:
        code_points = np.frombuffer(
            "\n".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        )
        char_scripts = self._script.take(code_points)
        marks = np.flatnonzero(char_scripts == _MARK)
        char_scripts[marks] = char_scripts[
            np.maximum.accumulate(
                np.where(char_scripts[marks - 1] == _MARK, 0, marks - 1)
            )
        ]

        boundaries = np.append(
            0, np.flatnonzero(char_scripts[1:] != char_scripts[:-1]) + 1
        )
        letter_runs = np.flatnonzero(char_scripts[boundaries[:-1]])
        buffers = [
            None,
            pa.py_buffer(4 * boundaries),
            pa.py_buffer(self._lower.take(code_points)),
        ]
        encoded = (
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
            .take(letter_runs)
            .dictionary_encode()
        )
        word_ids = encoded.indices.to_numpy()
        starts = boundaries[letter_runs]
        word_scripts = np.zeros(len(encoded.dictionary), np.intp)
        word_scripts[word_ids] = char_scripts[starts]

        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        words_per_text = np.diff(np.searchsorted(starts, text_starts))
        relative_starts = starts - np.repeat(text_starts[:-1], words_per_text)
        return _TokenizedTexts(
            encoded.dictionary,
            word_scripts,
            word_ids,
            words_per_text,
            relative_starts,
            boundaries[letter_runs + 1] - starts,
        )


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word ids and hashes of all n-grams for each length n. Words are padded with a space on each side."""
    space = " ".encode("utf-32-le")
    code_points = np.frombuffer(
        b"".join(space + word + space for word in vocabulary.to_pylist()), "<u4"
    )
    word_ids = np.repeat(
        np.arange(len(vocabulary)), pc.binary_length(vocabulary).to_numpy() // 4 + 2
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_LONGEST_GRAM):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        within_word = word_ids[: len(hashes)] == word_ids[offset:]
        yield word_ids[offset:][within_word], (
            hashes[within_word] >> (32 - _GRAM_BITS)
        ).astype(np.intp)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's features by language: n-gram hash buckets first, then letters per script."""
    code_point_table = _CodePointTable()
    counts = defaultdict(lambda: np.zeros(_NGRAM_BUCKETS + _MARK))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            totals = counts[language.as_py()]
            for chunk in text_slices(texts, _BYTES_PER_BATCH):
                words = code_point_table.words(texts[chunk])
                word_counts = np.bincount(words.codes)
                for word_ids, buckets in _hash_ngrams(words.vocabulary):
                    totals[:_NGRAM_BUCKETS] += np.bincount(
                        buckets, word_counts[word_ids], _NGRAM_BUCKETS
                    )
                totals[_NGRAM_BUCKETS:] += np.bincount(
                    words.scripts[words.codes], words.sizes, _MARK
                )
    for language, totals in counts.items():
        feature_ids = np.flatnonzero(totals).astype(np.int32)
        languages = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {
                "lang": languages,
                "feature": feature_ids,
                "seen": totals[feature_ids].astype(int),
            }
        )


def _predict_language(
    spark: SparkSession, model: LanguageModel, switch_penalty: float
) -> Column:
    spans_type = "array<struct<lang: string, start: long, end: long>>"
    if not model.languages:
        defaults = {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "spans": F.array().cast(spans_type),
        }
        return F.struct(*(value.alias(name) for name, value in defaults.items()))
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(f"lang_pred string, score double, spans {spans_type}")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code_point_table = _CodePointTable()
        local_model = LanguageModel(*broadcast_model.value)
        for texts in batches:
            chunks = text_slices(texts, _BYTES_PER_BATCH)
            yield pa.concat_arrays(
                [
                    _label_texts(
                        code_point_table.words(texts[chunk]),
                        local_model,
                        switch_penalty,
                    )
                    for chunk in chunks
                ]
            )

    return identify(text_or_empty())


def _score_words(
    words: _TokenizedTexts, model: LanguageModel, switch_penalty: float
) -> np.ndarray:
    """Return log-likelihoods by word and language, relative to each word's best score.

    Candidate scores are clipped so that a single word cannot outweigh two switch penalties.
    """
    scores = np.zeros((len(words.vocabulary), len(model.languages)), np.float32)
    candidates = model.candidates[words.scripts]
    for word_ids, buckets in _hash_ngrams(words.vocabulary):
        for language_id in np.flatnonzero(candidates.any(axis=0)):
            scores[:, language_id] += np.bincount(
                word_ids, model.gram_scores[language_id].take(buckets), len(scores)
            )
    best_scores = np.where(candidates, scores, -np.inf).max(axis=1, keepdims=True)
    return np.where(
        candidates,
        ((scores - best_scores) / _LONGEST_GRAM).clip(-switch_penalty),
        _EXCLUDED_SCORE,
    )


def _label_texts(
    words: _TokenizedTexts, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    scores = _score_words(words, model, switch_penalty)
    labels = viterbi(scores, words.codes, words.per_text, switch_penalty)
    text_ids = np.repeat(np.arange(len(words.per_text)), words.per_text)
    boundaries = np.flatnonzero(
        np.diff(text_ids * len(model.languages) + labels, prepend=-1, append=-2)
    )
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1

    span_scores = np.array(
        [
            np.add.reduceat(column[words.codes], first_words, dtype=float)
            for column in scores.T
        ]
    )
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    posterior = likelihoods[
        labels[first_words], np.arange(len(first_words))
    ] / likelihoods.sum(axis=0)
    span_letters = np.add.reduceat(words.sizes, first_words)
    letter_counts, weighted_counts = np.zeros(
        (2, len(words.per_text), len(model.languages))
    )
    np.add.at(letter_counts, (text_ids[first_words], labels[first_words]), span_letters)
    np.add.at(
        weighted_counts,
        (text_ids[first_words], labels[first_words]),
        span_letters * posterior,
    )

    language_names = pa.array([*model.languages, UNDETERMINED])
    predicted_ids = letter_counts.argmax(axis=1)
    bounds = [
        words.starts[first_words],
        words.starts[last_words] + words.sizes[last_words],
    ]
    spans = pa.StructArray.from_arrays(
        [language_names.take(labels[first_words]), *bounds], ["lang", "start", "end"]
    )
    fields = {
        "lang_pred": language_names.take(
            np.where(words.per_text > 0, predicted_ids, len(model.languages))
        ),
        "score": weighted_counts[np.arange(len(predicted_ids)), predicted_ids]
        / letter_counts.sum(axis=1).clip(1),
        "spans": to_list_array(
            spans, np.bincount(text_ids[first_words], minlength=len(predicted_ids))
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
