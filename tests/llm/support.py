"""Small synthetic documents and helpers for the tests."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cuadre.llm.queries import read_sql_definition

_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti to it st".split()
_FUNCTION_WORDS = "the of and to a in is that it for with as".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row words lines line line_id signals document first rest content found spans fingerprint copy kept
    n_words ids label removed new_text count host features""".split()


def generate_text(seed, n_words=120):
    """Generate sentences of synthetic words and function words, with about forty words per line."""
    rng, lines = Random(seed), [[]]
    for start in range(0, n_words, 10):
        words = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(min(10, n_words - start))
        ]
        lines += [[]] * (len(lines[-1]) == 4)
        lines[-1].append(" ".join(words).capitalize() + ".")
    return "\n".join(map(" ".join, lines))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c\n",
    "one",
    "Two WORDS",
    "  leading and   inner and trailing  \n\n next\r\n",
    "a a a a a a a",
    "x y z 1 x y z\nsame line\n\nsame line\n\n#$%",
    "\x00nul\x1c\x85 no\xa0break sep ▁mark▁▁ �",
    "İSTANBUL ÀÉ K ß ǅ é 👩‍👩‍👧 日本語のテキスト ١٢٣ Привет",
    "it's we'RE 'll ''s 12,345.6 <s> </s> <unk> <0x41>",
    "<|endoftext|>a  <|endoftext|><|endoftext|> b<|endoftext",
    "aࡰb 1\U00011f50 2 \U00031350x \U0001e4d0! \U00010d4a'",
    "z" * 5000 + " " * 300 + "!" * 300,
]


def make_documents_table(rows):
    """Build an Arrow table of documents from ``(doc_id, text)`` pairs."""
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def documents(spark, texts):
    return spark.createDataFrame(make_documents_table(list(enumerate(texts))))


def make_edge_case_rows():
    """Build rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text("long", 30_000),
                *(generate_text(seed) for seed in range(6)),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], generate_text("namesake")),
        (None, generate_text("unnamed")),
        (None, None),
    ]


def make_df_with_conflicting_columns(spark, rows):
    """Build a documents DataFrame with extra columns: the operators' internal names and a name containing a dot."""
    table = make_documents_table(rows)
    for name in [*CONFLICTING_COLUMNS, "a.b"]:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def read_sample_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def run_reference_sql(name, rows):
    with duckdb.connect() as connection:
        connection.register("documents", make_documents_table(rows))
        return connection.sql(read_sql_definition(name)).to_arrow_table()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
