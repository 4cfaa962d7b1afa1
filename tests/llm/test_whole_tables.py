"""Test every query and the pipeline on empty and edge-case tables, and the pipeline on injected bad records."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cuadre.llm import queries
from cuadre.llm.vocabularies import tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    make_documents_table,
)
from tests.support.compare import assert_same_rows, collect_rows

QUERIES = """quality_rules bpe_round_trip license_scan line_dedup language_id token_counts quality_classifier
    decontamination simhash_groups html_extraction""".split()
QUESTION = generate_text("question", 30)


def write_tables(output_dir, rows):
    """Write the documents, labels, pages and benchmark tables, with nulls and conflicting extra columns."""

    def make_cyclic_array(values, data_type):
        return pa.array([values[i % len(values)] for i in range(len(rows))], data_type)

    ids, texts = make_documents_table(rows).columns
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": make_cyclic_array(["en", None, "es"], pa.string()),
            "source": make_cyclic_array(["a", "b", "a", None], pa.string()),
            "n_chars": make_cyclic_array([None, 1], pa.int64()),
        },
        "labels": {
            "doc_id": ids,
            "quality": make_cyclic_array([0, 1, None], pa.int32()),
            "toxic": make_cyclic_array([None], pa.int32()),
        },
        "pages": {
            "page_id": ids,
            "url": make_cyclic_array([None, "u"], pa.string()),
            "html": texts,
        },
        "benchmark": {
            "item_id": ids,
            "text": make_cyclic_array([QUESTION, None, ""], pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(
                columns
                | dict.fromkeys(CONFLICTING_COLUMNS, make_cyclic_array([1], pa.int8()))
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_one_row_per_input_row(spark, tmp_path, name, rows):
    result = getattr(queries, name)(spark, write_tables(tmp_path, rows)).toArrow()
    assert_same_rows(result.select([0]), [(doc_id,) for doc_id, _ in rows])
    nullable_columns = {
        "doc_id",
        "page_id",
        "url",
        "host",
        "path",
        "first_word",
        "last_word",
    }
    if name == "simhash_groups":
        # One of the two documents with a null ID forms a singleton group, so its component_id is also null.
        assert [
            doc_id for doc_id, _, group in collect_rows(result) if group is None
        ] == [None] * bool(rows)
        nullable_columns.add("component_id")
    assert {
        name for name in result.column_names if result[name].null_count
    } <= nullable_columns


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    duplicate_line = generate_text(0).split("\n")[0]
    injected_rows = [
        # Synthetic low-quality text, deliberately uppercased with exclamation marks.
        (100, generate_text("junk").upper().replace(" ", "!! ")),
        (101, generate_text(1)),
        (102, f"{generate_text('own')}\n{duplicate_line[:-1]}?"),
        (103, generate_text(2).replace("\n", " ")),
        (104, f"{generate_text('leak')} {QUESTION}"),
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, make_edge_case_rows() + injected_rows)
    )
    decode = Tokenizer.from_file(str(tokenizer_path(queries.BYTE_BPE))).decode
    expected = {
        *make_edge_case_rows()[len(EDGE_CASE_TEXTS) : -1],
        (102, generate_text("own")),
    }
    assert_same_rows(
        [
            (doc_id, decode(ids))
            for doc_id, ids in collect_rows(encoded_df, "doc_id", "ids")
        ],
        expected,
    )


def test_encoding_stage_returns_token_ids_and_decoded_text_hash(spark):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.BYTE_BPE)))
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, str(ids), len(ids), sha256(decoded.encode()).hexdigest())
        )
    encoded_df = corpus_pipeline.bpe_encoding(
        spark, spark.createDataFrame(make_documents_table(make_edge_case_rows())), ""
    )
    actual = collect_rows(encoded_df, "doc_id", "ids", "n_tokens", "decoded_sha256")
    assert_same_rows(
        [(doc_id, str(ids), *rest) for doc_id, ids, *rest in actual], expected
    )
