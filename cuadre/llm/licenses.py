"""Detect licenses and rights notices in text, using only built-in Spark expressions.

Running hundreds of signatures on every text would be too expensive, so they are prefiltered by keyword: a
document is joined only to the rules whose keyword it contains. When detections overlap, the most specific one
is kept, so that "GNU Lesser General Public License" is not also reported as the GPL.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word indices are 0-based.
"""

import re
from collections.abc import Sequence
from importlib import resources
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import evaluate_once
from cuadre.llm.corpus import document_key, positions, text_or_empty

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that are always counted and reported, regardless of which signatures match.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_BASE_PRIORITY, _BASE_CONFIDENCE = 0, 0.5

_ROW_KEYS = ["document", "row_no", "n_words"]


class Signature(NamedTuple):
    """A regular expression over whole words joined by single spaces. Every match contains one of the keywords."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def load_default_signatures() -> list[Signature]:
    """Load the signatures from ``license_signatures.txt`` in file order."""
    signatures = []
    for line in (
        (resources.files(__package__) / "license_signatures.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if header := re.match(r"\[(\d+) ([\d.]+)]", line):
            priority = int(header[1])
            confidence = float(header[2])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            signatures.append(
                Signature(
                    label, tuple(keywords.split(",")), pattern, priority, confidence
                )
            )
    return signatures


def license_spans(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``label``, ``first_word``, ``last_word`` and ``confidence`` for each unsuppressed detection.

    A detection contained in another is suppressed. Ties between identical spans go to the higher priority, then
    to the earlier rule. A remaining detection is also suppressed if it overlaps one with a higher priority.
    """
    detections = _match_signatures(docs, signatures).filter("survives")
    return detections.select(
        "document.doc_id", "label", "first_word", "last_word", "confidence"
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and a summary of the detections for each input row.

    - ``n_base``: the number of base phrase matches. ``first_word`` and ``last_word`` are their minimum and
      maximum start index, or null, and ``base_labels`` lists their labels.
    - ``labels``: the base labels plus those from ``license_spans``. Both lists are distinct, sorted and comma-joined.
    - ``score``: the maximum confidence of any detection, or 0 if there are none (e.g. for an empty text).
    """
    is_base = F.col("priority") == _BASE_PRIORITY
    is_reported = is_base | F.col("survives")

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    summary = (
        _match_signatures(docs, signatures)
        .groupBy(*_ROW_KEYS)
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(is_reported).alias("labels"),
            F.max(F.when(is_reported, F.col("confidence")).otherwise(0.0)).alias(
                "score"
            ),
        )
    )
    return summary.select("document.doc_id", *summary.columns[2:])


def _match_signatures(
    docs: DataFrame, signatures: Sequence[Signature] | None
) -> DataFrame:
    """Return all rule matches with a ``survives`` flag, plus one placeholder row with no rule per document."""
    signatures = load_default_signatures() if signatures is None else list(signatures)
    if any(signature.priority <= _BASE_PRIORITY for signature in signatures):
        raise ValueError("priorities start at 1")
    rules = signatures + [
        Signature(
            label,
            (max(phrase.split(), key=len),),
            phrase,
            _BASE_PRIORITY,
            _BASE_CONFIDENCE,
        )
        for phrase, label in BASE_PHRASES.items()
    ]
    keywords = F.split(
        F.lit(" ".join(sorted({word for rule in rules for word in rule.keywords}))), " "
    )

    words = F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase), F.lit(WORD), 0
    )
    tokenized = docs.select(
        document_key().alias("document"), evaluate_once(words, "words")
    )
    with_keywords = tokenized.withColumn(
        "keywords", F.array_intersect("words", keywords)
    ).select(
        "document",
        F.monotonically_increasing_id().alias("row_no"),
        F.size("words").cast("long").alias("n_words"),
        F.when(
            F.size("keywords") > 0, F.concat_ws(" ", F.lit(""), "words", F.lit(""))
        ).alias("spaced"),
        F.array_append("keywords", "").alias("keywords"),
    )
    candidates = with_keywords.select(
        *_ROW_KEYS, "spaced", F.explode_outer("keywords").alias("keyword")
    )
    candidates = candidates.join(
        F.broadcast(_build_rule_table(docs.sparkSession, rules)), "keyword", "left"
    )
    matched_rules = candidates.filter(
        (F.col("keyword") == "") | F.regexp_like("spaced", "pattern")
    )

    # Words never contain angle brackets, so they can safely mark the first and last word of each match.
    marked_words = F.split(
        F.ltrim(F.regexp_replace("spaced", F.col("pattern"), F.lit(" <$1>"))), " "
    )
    matched_rules = matched_rules.select(
        *_ROW_KEYS,
        "rule_no",
        "label",
        "priority",
        "confidence",
        marked_words.alias("marked"),
    )
    spans = F.arrays_zip(
        positions("marked", lambda word, _: word.startswith("<"))
        .cast("array<long>")
        .alias("first_word"),
        positions("marked", lambda word, _: word.endswith(">"))
        .cast("array<long>")
        .alias("last_word"),
    )
    matches = matched_rules.select("*", F.inline_outer(spans)).drop("marked")
    return _resolve_overlaps(
        matches.repartition("document"),
        {signature.priority for signature in signatures},
    )


def _build_rule_table(spark: SparkSession, rules: Sequence[Signature]) -> DataFrame:
    """Build a lookup table with one row per rule and keyword, small enough to broadcast."""
    rows = [
        (
            keyword,
            rule_no,
            rule.label,
            f" ({rule.pattern})(?= )",
            rule.priority,
            float(rule.confidence),
        )
        for rule_no, rule in enumerate(rules)
        for keyword in rule.keywords
    ]
    lines = F.explode(
        F.split(F.lit("\n".join("\t".join(map(str, row)) for row in rows)), "\n")
    )
    cells = (
        spark.range(1, numPartitions=1)
        .select(lines.alias("line"))
        .select(F.split("line", "\t").alias("cells"))
    )
    schema = {
        "keyword": "string",
        "rule_no": "int",
        "label": "string",
        "pattern": "string",
    }
    schema |= {"priority": "int", "confidence": "double"}
    return cells.select(
        *(
            F.get("cells", i).cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(schema.items())
        )
    )


def _resolve_overlaps(matches: DataFrame, priorities: set[int]) -> DataFrame:
    """Flag the matches to keep using a forward and a backward sweep per document, costing no more than sorting."""
    first = F.col("first_word")
    last = F.col("last_word")
    priority = F.col("priority")
    doc_window = Window.partitionBy(*_ROW_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = doc_window.orderBy(first, last.desc(), priority.desc(), "rule_no")
    following = doc_window.orderBy(first.desc())

    is_signature = priority > _BASE_PRIORITY
    is_outermost = is_signature & (
        last > F.coalesce(F.max(F.when(is_signature, last)).over(preceding), F.lit(-1))
    )
    is_outranked = F.lit(False)
    for level in sorted(priorities)[1:]:
        is_at_level = F.col("outermost") & (priority == level)
        overlaps = (F.max(F.when(is_at_level, last)).over(preceding) >= first) | (
            F.min(F.when(is_at_level, first)).over(following) <= last
        )
        is_outranked |= (priority < level) & overlaps
    is_retained = F.col("outermost").eqNullSafe(True) & ~is_outranked.eqNullSafe(True)
    return matches.withColumn("outermost", is_outermost).withColumn(
        "survives", is_retained
    )
