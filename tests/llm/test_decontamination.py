"""Test the FM-index and contamination spans against a brute-force scan."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm import queries
from cuadre.llm.decontamination import decontaminate, find_contamination
from cuadre.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    make_df_with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def naive_hits(rows, items, window=13):
    """Yield each document's ID, word count, matched word positions and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions |= set(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 2, 5, 70_000]), max_size=200),
    st.lists(st.integers(0, 6), min_size=1, max_size=4),
)
def test_fm_index_matches_brute_force_search(text, pattern):
    terminated = [*text, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FMIndex(np.array(text, int), sample_every=5)
    size = np.array([len(pattern)])
    (first_row,), (count,) = index.search(np.array(pattern), size, size)
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def test_query_matches_reference_without_shuffle(spark, sample_snapshot):
    items = read_sample_rows(sample_snapshot, "benchmark", ("item_id", "text"))
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            20 * len(hits) >= n_words > 0,
        )
        for doc_id, n_words, hits, item_ids in naive_hits(
            read_sample_rows(sample_snapshot), items
        )
    ]
    result_df = queries.decontamination(spark, sample_snapshot)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "block_bytes": 200}])
def test_result_is_independent_of_shard_and_block_size(spark, sizes):
    rng = Random(0)

    def generate_random_text(n_words):
        return "".join(
            word + rng.choice([" ", ", ", "\n"])
            for word in rng.choices(["a", "B", "b", "é", "7"], k=n_words)
        )

    items = [
        (item_id, generate_random_text(rng.randint(3, 9))) for item_id in range(5, 17)
    ]
    items += [
        items[0],
        (99, items[1][1]),
        (5, "two words"),
        (None, "ONE"),
        (1, None),
        (2, "?!"),
        (3, "one two"),
    ]
    rows = make_edge_case_rows() + [
        (doc_id, generate_random_text(rng.randint(0, 40))) for doc_id in range(100, 180)
    ]
    result_df = find_contamination(
        make_df_with_conflicting_columns(spark, rows),
        benchmark(spark, items),
        window_words=5,
        **sizes,
    )
    actual = [
        (
            doc_id,
            n_words,
            [i for span in spans for i in range(span["first_word"], span["end_word"])],
            item_ids,
        )
        for doc_id, n_words, spans, item_ids in collect_rows(
            result_df, "doc_id", "n_words", "spans", "item_ids"
        )
    ]
    assert_same_rows(actual, naive_hits(rows, items, window=5))


def test_drops_documents_at_five_percent_contamination_and_removes_spans_below_it(
    spark,
):
    rows = [
        *make_edge_case_rows(),
        (100, f"Ñandú, rápido! {generate_text(1, 38)}"),
        (101, f"é Ñandú, rápido! {generate_text(1, 38)}"),
    ]
    cleaned_df = decontaminate(
        make_df_with_conflicting_columns(spark, rows),
        benchmark(spark, [(1, "Ñandú Rápido")]),
    )
    assert_same_rows(
        cleaned_df,
        [
            (*row, *CONFLICTING_COLUMNS, "a.b")
            for row in [*make_edge_case_rows(), (101, f"é ! {generate_text(1, 38)}")]
        ],
    )


def test_empty_benchmark_has_no_matches_and_repetitive_text_yields_one_span(spark):
    docs_df = documents(spark, ["la " * 200_000])
    assert collect_rows(find_contamination(docs_df, benchmark(spark, []))) == [
        (0, 200_000, [], [], 0, False)
    ]
    span = {"first_word": 0, "end_word": 200_000, "first_byte": 0, "end_byte": 599_999}
    assert collect_rows(
        find_contamination(docs_df, benchmark(spark, [(1, "la " * 50)])), "spans"
    ) == [([span],)]
