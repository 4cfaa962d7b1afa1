"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

import json
import re
import struct
from hashlib import sha256
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadre.llm import queries
from cuadre.llm.bpe import decode_ids, encode_texts
from cuadre.llm.token_counts import count_tokens, find_single_token_words
from cuadre.llm.vocabularies import load_vocabulary, tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    read_sample_rows,
    make_df_with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

BYTE_BPE = tokenizer_path(queries.BYTE_BPE)
PIECE_BPE = tokenizer_path(queries.PIECE_BPE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(BYTE_BPE))


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "'",
        "'s",
        "the",
        "É",
        "7",
        ".",
        "▁",
        "\xa0",
        "語",
        "🎂",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)
    ]
    chars = [
        chr(code_point)
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    return make_edge_case_rows() + list(
        enumerate(
            [*random_texts, "".join(f"a{char}'s1{char}. " for char in chars)], 100
        )
    )


def test_token_ids_match_reference_with_small_blocks(spark, library, rows):
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_same_rows(
        encode_texts(
            make_df_with_conflicting_columns(spark, rows), BYTE_BPE, block_words=200
        ).drop("ids_sha256"),
        expected,
    )


def test_pre_tokenization_matches_reference_for_every_code_point(spark, library):
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    docs_df = documents(spark, [text])
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert collect_rows(
        docs_df.select(load_vocabulary(BYTE_BPE).words(docs_df.text).alias("words"))
    ) == [(expected,)]


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    rng = Random(0)
    id_lists = [
        None,
        [],
        [50256],
        [99_999, 64],
        *(rng.choices(range(400), k=size) for size in [*range(50), 25_000]),
    ]
    encoded_df = spark.createDataFrame(
        [(row_id, ids, "old", 1) for row_id, ids in enumerate(id_lists)],
        "id int, ids array<int>, text string, row int",
    )
    decoded_df = decode_ids(encoded_df, BYTE_BPE)
    assert decoded_df.columns == ["id", "row", "text"]
    assert_same_rows(
        decoded_df,
        [
            (row_id, 1, library.decode(ids or [], False))
            for row_id, ids in enumerate(id_lists)
        ],
    )


def test_round_trip_is_lossless_and_scans_input_once(spark, library, sample_snapshot):
    expected = []
    for doc_id, text in read_sample_rows(sample_snapshot):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = [
            sha256(content).hexdigest()
            for content in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.bpe_round_trip(spark, sample_snapshot)
    assert_same_rows(result_df.collect(), expected)
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )


def test_token_counts_match_reference(spark, library, rows):
    sp_processor = SentencePieceProcessor(model_file=str(PIECE_BPE))
    docs_df = make_df_with_conflicting_columns(spark, rows)
    for path, encode in [(PIECE_BPE, sp_processor.encode), (BYTE_BPE, library.encode)]:
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in rows
        ]
        assert_same_rows(count_tokens(docs_df, path), expected)


def test_count_query_flags_documents_exceeding_context_length(spark, sample_snapshot):
    sp_processor = SentencePieceProcessor(model_file=str(PIECE_BPE))
    counts = [
        (doc_id, len(text.encode()), len(sp_processor.encode(text)))
        for doc_id, text in read_sample_rows(sample_snapshot)
    ]
    assert_same_rows(
        queries.token_counts(spark, sample_snapshot),
        [(*row, row[2] > 4096) for row in counts],
    )


def test_single_token_fast_path_excludes_tokens_unreachable_by_merges(spark, tmp_path):
    spec = json.loads(BYTE_BPE.read_text())
    spec["added_tokens"] = []
    spec["model"] |= {
        "vocab": {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5},
        "merges": ["a b", "b c", "a bc"],
    }
    path = tmp_path / "tiny.json"
    path.write_text(json.dumps(spec))
    assert find_single_token_words(load_vocabulary(path)) == ["a", "b", "c", "ab", "bc"]
    assert collect_rows(count_tokens(documents(spark, ["abc"]), path)) == [(0, 3, 2)]


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError, match="one by one"):
        load_vocabulary(tokenizer_path("word_bpe_49k.json"))


def test_decoding_does_not_duplicate_wide_columns_per_id_chunk(spark, library):
    texts = ["", "short", "one two three " * 500]
    rows = [
        (doc_id, library.encode(text, add_special_tokens=False).ids)
        for doc_id, text in enumerate(texts)
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>").selectExpr(
        "*", "ids AS tokens"
    )
    decoded_df = decode_ids(encoded_df, BYTE_BPE)
    assert sorted(collect_rows(decoded_df)) == [
        (*row, text) for row, text in zip(rows, texts)
    ]
    assert not re.search(
        r"Generate .*\[row#\d+\], false", get_physical_plan(decoded_df)
    )
