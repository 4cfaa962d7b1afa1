"""Queries that run each corpus operator with standard parameters on full tables in a folder of ``<table>.parquet`` files."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.bpe import decode_ids, encode_texts
from cuadre.llm.corpus import read_table
from cuadre.llm.decontamination import find_contamination
from cuadre.llm.html_extraction import extract_main_text
from cuadre.llm.language_id import identify_languages, train_language_model
from cuadre.llm.licenses import scan_licenses
from cuadre.llm.line_dedup import dedup_lines
from cuadre.llm.quality_classifier import classify_quality
from cuadre.llm.quality_rules import evaluate_quality
from cuadre.llm.simhash import find_near_duplicates
from cuadre.llm.token_counts import count_tokens
from cuadre.llm.vocabularies import tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text signals and whether it passes the weighted quality rules."""
    scored = evaluate_quality(read_table(spark, folder, "documents"))
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality", "objections"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = tokenizer_path(BYTE_BPE)
    encoded = encode_texts(read_table(spark, folder, "documents"), tokenizer)
    with_counts = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", "ids"
    )
    return (
        decode_ids(with_counts, tokenizer)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licences and rights notices mentioned in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate lines from the documents and report where each first occurred."""
    return dedup_lines(read_table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and spans with a model trained without the 20% ``held_out`` split."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(PIECE_BPE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scored = classify_quality(
        docs, labels, F.col("source"), F.col("lang"), flags=["toxic"]
    )
    return scored.withColumn("toxic", F.col("toxic_score") > 0.5)


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    items_sha256 = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    grouped = find_near_duplicates(read_table(spark, folder, "documents"))
    return grouped.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def read_sql_definition(name: str) -> str:
    """Read a DuckDB statement from the ``sql`` folder. Each defines the query columns expressible in plain SQL."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
