"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination, tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the
last preserve the input schema, including extra columns. See ``cuadre.llm`` and the individual operators for how
nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.bpe import decode_ids, encode_texts
from cuadre.llm.corpus import checkpoint, read_table
from cuadre.llm.decontamination import decontaminate
from cuadre.llm.line_dedup import drop_repeated_lines
from cuadre.llm.quality_rules import filter_by_quality
from cuadre.llm.queries import BYTE_BPE
from cuadre.llm.simhash import drop_near_duplicates
from cuadre.llm.vocabularies import tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines within two edits (two words for long lines) of an earlier line, then drop blank documents."""
    return drop_repeated_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster (three-word shingles, Hamming distance of at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words from the benchmark; remove matching passages from the rest."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``ids_sha256`` and ``n_tokens`` per document; null or empty text has no ids.

    The ids are also decoded for a round-trip check. ``decoded_sha256`` is the hex digest of the decoded text.
    """
    tokenizer = tokenizer_path(BYTE_BPE)
    decoded = decode_ids(
        encode_texts(docs, tokenizer).withColumn("tokens", F.col("ids")), tokenizer
    )
    return decoded.select(
        "doc_id",
        F.col("tokens").alias("ids"),
        "ids_sha256",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing every stage but the last to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
