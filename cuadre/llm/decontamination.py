"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds an FM-index over each shard's words. Benchmark phrases
are matched by backward search, and their occurrences are located and merged into spans to remove.
Documents are never shuffled, and matching is exact rather than hash-based.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.columns import evaluate_once
from cuadre.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from cuadre.llm.corpus import checkpoint, text_or_empty, unpack_documents
from cuadre.llm.fm_index import FMIndex
from cuadre.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

# Lowercases A-Z and maps every word delimiter byte to 0.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else 0
    for byte in range(256)
).lower()
_DOCUMENT_END, _FIRST_WORD = 1, 2
_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` for each input row.

    The search phrases are all n-grams of ``window_words`` words in the ``benchmark`` items ``(item_id, text)``.
    A shorter item becomes a single phrase, and an item with no words is ignored.

    - ``spans``: maximal sequences of matched words, as half-open ranges of word and UTF-8 byte offsets.
    - ``n_hit``: the number of matched words.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.
    - ``item_ids``: matched item ids, as distinct sorted strings. Items with a null id match but are not listed.

    Each shard holds whole documents totaling at most ``shard_bytes``, or a single larger document. The benchmark
    is measured and broadcast in blocks of about ``block_bytes``; each block takes one pass over the documents.
    """
    results = _search_benchmark(
        docs, F.col("doc_id"), benchmark, window_words, shard_bytes, block_bytes
    )
    return results.select(
        F.col("row").alias("doc_id"),
        "found.*",
        _count_hit_words().alias("n_hit"),
        _is_contaminated(min_hit_percent).alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop ``contaminated`` documents and remove matched spans from the rest. Rows with no matches are unchanged."""
    results = _search_benchmark(
        docs, F.struct("*"), benchmark, window_words, SHARD_BYTES, BLOCK_BYTES
    )
    content = F.col("content")
    spans = F.col("found.spans")
    clean_segments = F.zip_with(
        F.array_prepend(spans.end_byte, F.lit(0).cast("long")),
        F.array_append(spans.first_byte, F.length(content).cast("long")),
        lambda start, end: F.substr(
            content, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    return unpack_documents(
        results.filter(~_is_contaminated(min_hit_percent)),
        F.when(F.size(spans) > 0, F.concat_ws("", clean_segments)),
    )


def _count_hit_words() -> Column:
    return F.aggregate(
        "found.spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )


def _is_contaminated(min_hit_percent: int) -> Column:
    return (_count_hit_words() > 0) & (
        100 * _count_hit_words() >= min_hit_percent * F.col("found.n_words")
    )


def _search_benchmark(
    docs: DataFrame,
    passthrough: Column,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``passthrough`` as ``row``, the text bytes as ``content``, and matches from all blocks as ``found``."""
    empty_matches = F.struct(
        F.array().cast(_SPANS).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    results = docs.select(
        passthrough.alias("row"),
        text_or_empty().cast("binary").alias("content"),
        empty_matches.alias("found"),
    )
    broadcast_phrases = None
    for items in _benchmark_blocks(benchmark, block_bytes):
        if broadcast_phrases is not None:
            results = checkpoint(results, "searched")
            broadcast_phrases.unpersist()
        broadcast_phrases = docs.sparkSession.sparkContext.broadcast(
            _build_phrases(items, window_words)._asdict()
        )
        results = results.select(
            "row",
            "content",
            evaluate_once(_search_shards(broadcast_phrases, shard_bytes), "found"),
        )
    return results


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary").alias("content")
    )
    total_bytes = items.agg(
        F.sum(F.length("content") + F.coalesce(F.length("item_id"), F.lit(0)) + 8)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block in range(num_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "content"), F.lit(num_blocks)) == block
        ).distinct().toArrow()


def _search_shards(broadcast_phrases: Broadcast, shard_bytes: int) -> Column:
    @F.arrow_udf(f"n_words long, spans {_SPANS}, item_ids array<string>")
    def search_shards(contents: pa.Array, prev_matches: pa.Array) -> pa.Array:
        phrases = _Phrases(**broadcast_phrases.value)
        shards = text_slices(contents, shard_bytes)
        return pa.concat_arrays(
            [
                _search_shard(contents[shard], prev_matches[shard], phrases)
                for shard in shards
            ]
        )

    return search_shards("content", "found")


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of several texts, concatenated. Byte offsets are relative to each word's own text."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray
    first_bytes: np.ndarray
    sizes: np.ndarray


class _Phrases(NamedTuple):
    """Distinct phrases ``codes[end - length:end]``, each with the ids of the benchmark items that contain it."""

    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    item_ids: pa.ListArray


def _words(contents: pa.Array) -> _TokenizedTexts:
    normalized = b"\0".join([b"", *contents.to_pylist(), b""]).translate(
        _NORMALIZATION_TABLE
    )
    in_word = np.frombuffer(normalized, np.uint8) != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes)),
        pa.py_buffer(normalized.translate(None, b"\0")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(sizes), buffers
    ).dictionary_encode()
    text_starts = lengths_to_offsets(pc.binary_length(contents).to_numpy() + 1)
    words_per_text = np.diff(np.searchsorted(starts, text_starts))
    byte_offsets = starts - np.repeat(text_starts[:-1], words_per_text)
    return _TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        words_per_text,
        byte_offsets,
        sizes,
    )


def _build_phrases(items: pa.Table, window_words: int) -> _Phrases:
    words = _words(items["content"].combine_chunks())
    window_sizes = np.minimum(words.per_text, window_words)
    windows_per_item = np.where(window_sizes > 0, words.per_text - window_sizes + 1, 0)
    item_indices = np.repeat(np.arange(len(items)), windows_per_item)
    ends = concat_ranges(
        lengths_to_offsets(words.per_text)[:-1] + window_sizes, windows_per_item
    )
    lengths = window_sizes[item_indices]

    # Refine the phrase ids one word at a time, so that only identical windows end up sharing an id.
    phrase_ids = np.zeros(len(ends), np.int64)
    for offset in range(1, window_words + 1):
        word_codes = np.where(
            lengths >= offset, words.codes[ends - np.minimum(offset, lengths)] + 1, 0
        )
        phrase_ids = np.unique(
            phrase_ids * (len(words.vocabulary) + 1) + word_codes, return_inverse=True
        )[1]
    _, first_indices, counts = np.unique(
        phrase_ids, return_index=True, return_counts=True
    )
    item_ids = (
        items["item_id"].combine_chunks().take(item_indices[np.argsort(phrase_ids)])
    )
    return _Phrases(
        words.vocabulary,
        words.codes,
        ends[first_indices],
        lengths[first_indices],
        to_list_array(item_ids, counts),
    )


def _search_shard(
    contents: pa.Array, prev_matches: pa.StructArray, phrases: _Phrases
) -> pa.StructArray:
    words = _words(contents)
    text_starts = lengths_to_offsets(words.per_text + 1)
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD, np.cumsum(words.per_text), _DOCUMENT_END)
    )

    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, words.vocabulary), _FIRST_WORD)
        .fill_null(0)
        .to_numpy()
    )
    rows, counts = index.search(symbols[phrases.codes], phrases.ends, phrases.lengths)
    starts = index.locate(concat_ranges(rows, counts))
    phrase_ids = np.repeat(np.arange(len(counts)), counts)
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1

    spans = _merge_spans(
        words, starts, starts + phrases.lengths[phrase_ids], prev_matches.field("spans")
    )
    item_ids = _merge_item_ids(
        text_indices, phrase_ids, phrases, prev_matches.field("item_ids")
    )
    return pa.StructArray.from_arrays(
        [words.per_text, spans, item_ids], ["n_words", "spans", "item_ids"]
    )


def _merge_spans(
    words: _TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    prev_spans: pa.ListArray,
) -> pa.ListArray:
    """Merge matches, given as positions in the indexed sequence, with each other and each text's previous spans."""
    text_starts = lengths_to_offsets(words.per_text + 1)
    offsets = np.repeat(text_starts[:-1], list_lengths(prev_spans))
    prev_flat = prev_spans.flatten()
    starts = np.sort(
        np.append(starts, prev_flat.field("first_word").to_numpy() + offsets)
    )
    ends = np.sort(np.append(ends, prev_flat.field("end_word").to_numpy() + offsets))
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    first = starts - text_indices
    last = ends - text_indices - 1
    word_ranges = [starts - text_starts[text_indices], ends - text_starts[text_indices]]
    byte_ranges = [
        words.first_bytes[first],
        words.first_bytes[last] + words.sizes[last],
    ]
    spans = pa.StructArray.from_arrays(word_ranges + byte_ranges, _SPAN_FIELDS)
    return to_list_array(spans, np.bincount(text_indices, minlength=len(prev_spans)))


def _merge_item_ids(
    text_indices: np.ndarray,
    phrase_ids: np.ndarray,
    phrases: _Phrases,
    prev_item_ids: pa.ListArray,
) -> pa.ListArray:
    item_ids = prev_item_ids.to_pylist()
    order = np.argsort(text_indices)
    matched_texts, group_starts = np.unique(text_indices[order], return_index=True)
    for text_index, matched_phrases in zip(
        matched_texts, np.split(phrase_ids[order], group_starts[1:])
    ):
        matched_item_ids = (
            phrases.item_ids.take(np.unique(matched_phrases))
            .flatten()
            .unique()
            .drop_null()
        )
        item_ids[text_index] = sorted(
            {*item_ids[text_index], *matched_item_ids.to_pylist()}
        )
    return pa.array(item_ids, pa.list_(pa.string()))
