"""Quality filtering by weak supervision, with built-in expressions only.

Each rule votes for a document, against it, or abstains. Nobody says which votes are right: expectation-
maximisation estimates each rule's accuracy from how the rules agree (Ratner et al., "Data Programming",
NeurIPS 2016). A document is then judged by its posterior probability of being good, so that a single
objection from an unreliable rule no longer rejects it.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.corpus import checkpoint, document_key
from cuadre.llm.signals import text_signals

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50

# There are at most 3^MAX_RULES patterns of votes, whatever the size of the corpus.
MAX_RULES = 12

# Before it has seen the corpus, the model credits every rule with this accuracy over this many votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
# A rule at the floor is ignored, never inverted. The ceiling keeps any one rule from outweighing all others.
_LEAST_ACCURACY, _GREATEST_ACCURACY = 0.5, 0.99

# From the struct of text signals to a vote; null abstains.
Rule = Callable[[Column], Column]


def _per_word(signals: Column, name: str) -> Column:
    return F.try_divide(signals[name], signals.n_words)


RULES: Mapping[str, Rule] = {
    "plain_words": lambda s: F.when(_per_word(s, "n_odd_words") <= 0.2, GOOD).when(
        _per_word(s, "n_odd_words") > 0.35, BAD
    ),
    "stop_words": lambda s: F.when(s.n_stop_words >= 4, GOOD).when(
        (s.n_stop_words == 0) & (s.n_words > 20), BAD
    ),
    "sentence_length": lambda s: F.when(
        _per_word(s, "n_sentences").between(1 / 30, 1 / 3), GOOD
    ),
    "symbols": lambda s: F.when(_per_word(s, "n_symbols") > 0.1, BAD),
    "letterless_words": lambda s: F.when(_per_word(s, "n_letterless_words") > 0.2, BAD),
    "capitals": lambda s: F.when(_per_word(s, "n_capital_runs") > 0.3, BAD),
    "exclamations": lambda s: F.when(_per_word(s, "n_exclamations") > 0.05, BAD),
    "word_length": lambda s: F.when(~_per_word(s, "word_chars").between(3, 10), BAD),
    "repeated_lines": lambda s: F.when(_per_word(s, "n_dup_lines") > 0.03, BAD),
    "repeated_phrases": lambda s: F.when(_per_word(s, "n_repeat_words") > 0.35, BAD),
    "small_vocabulary": lambda s: F.when(
        (s.n_words > 20) & (s.n_distinct_words < 2 * F.sqrt(s.n_words)), BAD
    ),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    prior: float = 0.5,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per input row: ``doc_id``, its text signals, and the verdict.

    - ``base_failed``: fewer than 50 words, or over half of them in repeated windows. So an empty text fails.
    - ``quality``: the posterior probability of being good. Without any vote it is ``prior``.
    - ``kept``: not ``base_failed``, and ``quality`` reaches ``threshold``; a tie is kept.
    - ``objections``: the rules that voted against, comma-joined.

    Texts are read once and never shuffled. Repeated rows each count towards the accuracies.
    """
    measured = checkpoint(
        text_signals(docs, F.col("doc_id")).select("row", "signals"), "text-signals"
    )
    verdict = _quality_columns(
        rules, estimate_accuracies(measured, rules, prior), prior, threshold
    )
    return measured.select(
        F.col("row").alias("doc_id"),
        "signals.*",
        *(v.alias(name) for name, v in verdict.items()),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    prior: float = 0.5,
    threshold: float = 0.5,
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, unchanged. Rows that share an id are each judged by their own text.

    Measuring a text costs far more than moving it, so each is measured once and the rejected keys are joined back.
    They grow with the corpus and are never broadcast; hashing them by partition spares sorting the texts.
    """
    measured = checkpoint(
        text_signals(docs, document_key()).select("row", "signals"), "text-signals"
    )
    verdict = _quality_columns(
        rules, estimate_accuracies(measured, rules, prior), prior, threshold
    )
    rejected = (
        measured.filter(~verdict["kept"])
        .select(F.col("row").alias("document"))
        .distinct()
    )
    rows = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    return rows.join(
        checkpoint(rejected, "rejected").hint("shuffle_hash"), "document", "left_anti"
    ).select("row.*")


def estimate_accuracies(
    measured: DataFrame, rules: Mapping[str, Rule], prior: float = 0.5
) -> dict[str, float]:
    """Each rule's chance of being right when it votes, from the ``signals`` of all documents.

    Documents with the same votes are alike to the model, so one aggregation serves all iterations.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    patterns = measured.groupBy(*_votes(rules).values()).count().collect()
    return dict(
        zip(
            rules,
            fit_accuracies(
                {tuple(row[:-1]): row[-1] for row in patterns}, len(rules), prior
            ),
        )
    )


def fit_accuracies(
    patterns: Mapping[tuple[int, ...], int], n_rules: int, prior: float = 0.5
) -> list[float]:
    """Expectation-maximisation over patterns of votes, each with its number of documents."""
    accuracies = [_PRIOR_ACCURACY] * n_rules
    for _ in range(500):
        right, cast = [_PRIOR_ACCURACY * _PRIOR_VOTES] * n_rules, [
            _PRIOR_VOTES
        ] * n_rules
        for votes, documents in sorted(patterns.items()):
            good = 1 / (1 + math.exp(-_log_odds(votes, accuracies, prior)))
            for rule, vote in enumerate(votes):
                if vote != ABSTAIN:
                    right[rule] += documents * (good if vote == GOOD else 1 - good)
                    cast[rule] += documents
        before = accuracies
        accuracies = [
            min(max(hits / total, _LEAST_ACCURACY), _GREATEST_ACCURACY)
            for hits, total in zip(right, cast)
        ]
        if math.dist(before, accuracies) < 1e-9:
            break
    return accuracies


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _log_odds(
    votes: Sequence[int] | Sequence[Column], accuracies: Sequence[float], prior: float
) -> float | Column:
    return sum(
        (vote * _logit(accuracy) for vote, accuracy in zip(votes, accuracies)),
        _logit(prior),
    )


def _votes(rules: Mapping[str, Rule]) -> dict[str, Column]:
    return {
        name: F.coalesce(rule(F.col("signals")), F.lit(ABSTAIN))
        for name, rule in rules.items()
    }


def _quality_columns(
    rules: Mapping[str, Rule],
    accuracies: Mapping[str, float],
    prior: float,
    threshold: float,
) -> dict[str, Column]:
    signals, votes = F.col("signals"), _votes(rules)
    base_failed = (signals.n_words < MIN_WORDS) | (
        2 * signals.n_repeat_words > signals.n_words
    )
    quality = 1 / (
        1 + F.exp(-_log_odds(list(votes.values()), list(accuracies.values()), prior))
    )
    return {
        "base_failed": base_failed,
        "kept": ~base_failed & (quality >= threshold),
        "quality": quality,
        "objections": F.concat_ws(
            ",", *(F.when(vote == BAD, name) for name, vote in votes.items())
        ),
    }
