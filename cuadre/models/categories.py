"""Predict the category of an expense from its note and amount.

The model is a decision list (Yarowsky, 1994). Every feature seen in training, such as a note or one of its
words, becomes a rule that predicts its most frequent category, and the highest-confidence match is used.
Rules are stored in a DataFrame and never collected to the driver, so the vocabulary can grow with the books.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.columns import most_frequent, all_not_null
from cuadre.functions.ledger import is_expense
from cuadre.operators.joins import lookup_join
from cuadre.runtime import estimate_num_partitions

# Pseudocount of counterexamples added for each feature kind. A single observation of a full note is
# strong evidence; a single observation of a word or a size bucket is weak.
# Book-specific rules are identified by their smoothing value (the "doubt" column), so it must be unique.
_SMOOTHING = {
    "own note": 0.1,
    "note": 0.15,
    "word": 1.0,
    "note and size": 5.0,
    "size": 10.0,
    "none": 10.0,
}

# The model's only inputs besides the book. Each distinct combination is processed once.
_INPUT_COLUMNS = ["nota", "size"]
_FEATURE_KEYS = ["clue", "doubt"]


def _with_size_bucket(expenses: DataFrame) -> DataFrame:
    return expenses.withColumn("size", F.floor(2 * F.log2(F.abs("importe_soles") + 1)))


def _feature_columns(kind: str, *parts: Column | str) -> list[Column]:
    """Return a feature's hash (``clue``) and smoothing value (``doubt``)."""
    return [
        F.xxhash64(F.lit(kind), *parts).alias("clue"),
        F.lit(_SMOOTHING[kind]).alias("doubt"),
    ]


def _book_feature() -> list[Column]:
    """Return the only book-specific feature. It matches no rule if the note is null."""
    return _feature_columns("own note", "libro_id", F.lower("nota"))


def _shared_features() -> Column:
    """Generate one row per book-independent feature. The last is a catch-all, so a rule always matches."""

    def build_feature(kind: str, *parts: Column | str) -> Column:
        return F.struct(*_feature_columns(kind, *parts))

    note = F.lower("nota")
    words = F.array_distinct(F.regexp_extract_all(note, F.lit(r"[\p{L}\p{M}]+"), 0))
    note_features = F.concat(
        F.array(
            build_feature("note", "nota"), build_feature("note and size", note, "size")
        ),
        F.transform(words, lambda word: build_feature("word", word)),
    )
    return F.inline(
        F.concat(
            F.coalesce(note_features, F.array()),
            F.array(build_feature("size", "size"), build_feature("none")),
        )
    )


def _rules_from_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_FEATURE_KEYS).agg(
        most_frequent("label", "n").alias("predicted"),
        (F.max("n") / (F.sum("n") + F.col("doubt"))).alias("confidence"),
    )


def learn_rules(labelled: DataFrame) -> DataFrame:
    """Learn one rule per feature, with ``predicted`` and ``confidence``, from expenses that have a ``label``."""
    num_partitions = estimate_num_partitions(labelled)
    row_count = F.count("*").alias("n")
    book_features = (
        labelled.filter(all_not_null("nota"))
        .select(*_book_feature(), "label")
        .repartition(num_partitions, "clue")
    )
    repartitioned = _with_size_bucket(labelled).repartition(
        num_partitions, "libro_id", *_INPUT_COLUMNS
    )
    input_counts = (
        repartitioned.groupBy(*_INPUT_COLUMNS, "label")
        .agg(row_count)
        .repartition(num_partitions, "nota")
    )
    shared_counts = (
        input_counts.select("label", "n", _shared_features())
        .groupBy(*_FEATURE_KEYS, "label")
        .agg(F.sum("n").alias("n"))
    )
    return _rules_from_counts(
        book_features.groupBy(*_FEATURE_KEYS, "label").agg(row_count)
    ).union(_rules_from_counts(shared_counts))


def apply_rules(rules: DataFrame, expenses: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``confidence`` to expenses. Both are null only if there are no rules."""
    binned = _with_size_bucket(expenses)
    is_book_rule = F.col("doubt") == _SMOOTHING["own note"]
    rule_lookup = rules.select(
        *_FEATURE_KEYS, F.struct("confidence", "predicted").alias("rule")
    )
    shared_matches = lookup_join(
        binned.select(*_INPUT_COLUMNS)
        .distinct()
        .select(*_INPUT_COLUMNS, _shared_features()),
        rule_lookup.filter(~is_book_rule),
        _FEATURE_KEYS,
    )
    best_shared_rules = shared_matches.groupBy(*_INPUT_COLUMNS).agg(
        F.max("rule").alias("shared_rule")
    )

    rows = binned.select(
        F.struct("*").dropFields("size").alias("row"), *_INPUT_COLUMNS, *_book_feature()
    )
    with_rules = lookup_join(
        lookup_join(rows, rule_lookup.filter(is_book_rule), _FEATURE_KEYS, "left"),
        best_shared_rules,
        _INPUT_COLUMNS,
        "left",
    )
    best_rule = F.greatest("rule", "shared_rule")
    return with_rules.select(
        "row.*",
        best_rule.predicted.alias("predicted"),
        best_rule.confidence.alias("confidence"),
    )


def predict_category(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Train on categorised expenses before ``cutoff`` and predict a category for all other dated expenses.

    ``actual`` is the category assigned by the owner, upper-cased like the predictions, or null.
    """
    expenses = ledger.filter(is_expense() & all_not_null("fecha")).select(
        "libro_id",
        "fecha",
        "nota",
        "importe_soles",
        F.upper("categoria").alias("label"),
    )
    is_training_row = (F.col("fecha") < cutoff) & all_not_null("label")
    rules = learn_rules(expenses.filter(is_training_row))
    return apply_rules(
        rules, expenses.filter(~is_training_row).withColumnRenamed("label", "actual")
    )
