"""A document quality classifier with site-level priors estimated by hierarchical empirical Bayes.

A logistic regression scores each text independently, and the scores are aggregated by path and by host. Each
host's rate of good documents is shrunk towards the corpus rate, and each path's towards its host's rate. The
less the sites vary, the stronger the shrinkage. The path's posterior then replaces the classifier's prior.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.columns import evaluate_once
from cuadre.llm.corpus import checkpoint
from cuadre.llm.signals import text_signals
from cuadre.operators.joins import lookup_join
from cuadre.runtime import new_scratch_path

MAX_EXAMPLES = 20_000

# Feature selection keeps the top terms by chi-squared statistic, among those significant at p < 0.001.
_MODEL_TERMS, _SIGNIFICANT = 1024, 10.83
# Probabilities are clipped this far from 0 and 1 to keep their log-odds finite.
_EPSILON = 1e-6
# Bounds on prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e6

# Adds a probability column with the given name to a DataFrame that has a ``terms`` column.
_Scorer = Callable[[DataFrame, str], DataFrame]


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first path directory, or nulls if it is malformed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    flags: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path`` and quality probabilities for each input row.

    - ``text_score``: the classifier's score, based only on the text.
    - ``host_score``, ``path_score``, ``quality`` and ``kept``: see ``shrink_by_site``.
    - ``<flag>_score``: a text-only score for each additional label column in ``flags``, such as ``toxic``.

    ``labels`` has ``doc_id`` and a 0/1 ``quality``. Null labels and ids are ignored, and duplicate labels are
    resolved by majority vote, with ties going to 1. The classifier is trained on at most ``max_examples``
    labelled documents, sampled by id hash; all other steps use every document. If no term is informative,
    every text scores the smoothed positive rate. Empty texts are scored like any other.
    """
    score_cols = {"quality": "text_score"} | {flag: f"{flag}_score" for flag in flags}
    site = F.struct(
        "doc_id", host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    examples = _build_training_set(docs, labels, list(score_cols), max_examples)
    scored = _extract_terms(docs, site)
    positive_rates = {}
    for label, score_col in score_cols.items():
        scorer, positive_rates[label] = _fit(
            examples.select("terms", F.col("row")[label].alias("label")).dropna()
        )
        scored = scorer(scored, score_col)
    return shrink_by_site(
        checkpoint(scored.select("row.*", *score_cols.values()), "text-scores"),
        positive_rates["quality"],
    )


def shrink_by_site(scored: DataFrame, training_rate: float) -> DataFrame:
    """Combine ``text_score``, whose prior was ``training_rate``, with evidence from ``host`` and ``path``.

    ``host_score`` and ``path_score`` are leave-one-out posterior rates of good documents, so a document's own
    text is not counted twice. ``quality`` combines the text and path scores, and ``kept`` is true if it is at
    least 0.5. A null path is treated as another path of its host. Rows with a null host get the corpus rate.
    """
    n = F.col("n")
    score_sum = F.col("good")
    sum_squares = F.col("squares")
    text_score = F.col("text_score")
    aggregates = [
        F.count("*").alias("n"),
        F.sum(text_score).alias("good"),
        F.sum(text_score * text_score).alias("squares"),
    ]
    path_stats = checkpoint(scored.groupBy("host", "path").agg(*aggregates), "paths")
    corpus_rate = (
        path_stats.agg((F.sum(score_sum) + training_rate) / (F.sum(n) + 1)).first()[0]
        or training_rate
    )
    path_stats = path_stats.filter(F.col("host").isNotNull())
    host_stats = path_stats.groupBy("host").agg(
        F.sum(n).alias("n"),
        F.sum(score_sum).alias("good"),
        F.sum(sum_squares).alias("squares"),
    )
    host_strength = _estimate_prior_strength(host_stats, [])
    path_strength = _estimate_prior_strength(path_stats, ["host"])

    def posterior(
        prior: Column | float, strength: float, successes: Column, count: Column
    ) -> Column:
        return F.coalesce(
            (strength * prior + successes) / (strength + count), F.lit(corpus_rate)
        )

    site_stats = lookup_join(
        path_stats,
        host_stats.select("host", n.alias("host_n"), score_sum.alias("host_good")),
        ["host"],
        "left",
    )
    host_n = F.col("host_n")
    host_score_sum = F.col("host_good")
    other_paths_rate = posterior(
        corpus_rate, host_strength, host_score_sum - score_sum, host_n - n
    )
    rows = scored.select(F.struct("*").alias("row"), "host", "path", text_score)
    with_site_scores = lookup_join(rows, site_stats, ["host", "path"], "left").select(
        "row.*",
        posterior(
            corpus_rate, host_strength, host_score_sum - text_score, host_n - 1
        ).alias("host_score"),
        posterior(other_paths_rate, path_strength, score_sum - text_score, n - 1).alias(
            "path_score"
        ),
    )
    log_odds = (
        _logit(text_score) - _logit(F.lit(training_rate)) + _logit(F.col("path_score"))
    )
    return with_site_scores.withColumn(
        "quality", 1 / (1 + F.exp(-log_odds))
    ).withColumn("kept", F.col("quality") >= 0.5)


def _build_training_set(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_examples: int
) -> DataFrame:
    majority_votes = [
        F.round(F.avg((F.col(name).cast("int") > 0).cast("int"))).alias(name)
        for name in label_cols
    ]
    resolved_labels = (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(*majority_votes)
        .dropna("all", subset=label_cols)
    )
    matched_labels = resolved_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return checkpoint(_extract_terms(labelled_docs, F.struct(*label_cols)), "examples")


def _extract_terms(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return ``passthrough`` as ``row``, and ``terms``: the text's distinct words and cumulative signal bins."""
    signals_df = text_signals(docs, passthrough)
    signals = F.col("signals")

    def bin_signal(name: str) -> Column:
        value = (
            signals[name]
            if name == "n_words"
            else 32 * signals[name] / (signals.n_words + 1)
        )
        bins = F.sequence(F.lit(0), (3 * F.log1p(value)).cast("int"))
        return F.transform(
            bins, lambda bin_index: F.concat_ws(" ", F.lit(name), bin_index)
        )

    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "vocabulary")), F.lit(r"\p{L}+"), 0
    )
    terms = F.concat(
        words, *map(bin_signal, signals_df.schema["signals"].dataType.names)
    )
    return signals_df.select("row", evaluate_once(F.array_distinct(terms), "terms"))


def _select_informative_terms(
    examples: DataFrame, n_examples: int, n_positive: int
) -> list[str]:
    occurrences = examples.select(F.explode("terms").alias("term"), "label")
    term_counts = occurrences.groupBy("term").agg(
        F.count("*").cast("double").alias("n"), F.sum("label").alias("ones")
    )
    n, rate = F.col("n"), n_positive / n_examples
    chi_squared = F.try_divide(
        (F.col("ones") - n * rate) ** 2, n * (1 - n / n_examples) * rate * (1 - rate)
    )
    ranked_terms = term_counts.filter(chi_squared > _SIGNIFICANT).orderBy(
        chi_squared.desc(), "term"
    )
    return [row.term for row in ranked_terms.take(_MODEL_TERMS)]


def _fit(examples: DataFrame) -> tuple[_Scorer, float]:
    """Fit a scorer for the 0/1 ``label`` and return it with the smoothed positive rate of the examples."""
    n_examples, n_positive = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    positive_rate = (n_positive + 1) / (n_examples + 2)
    terms = (
        _select_informative_terms(examples, n_examples, n_positive)
        if 0 < n_positive < n_examples
        else []
    )
    if not terms:
        return (
            lambda df, output_col: df.withColumn(output_col, F.lit(positive_rate)),
            positive_rate,
        )

    vectorizer = CountVectorizerModel.from_vocabulary(
        terms, inputCol="terms", outputCol="features"
    )
    training_df = vectorizer.transform(examples).coalesce(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    fitted = LogisticRegression(
        regParam=0.1 / n_examples, standardization=False, maxIter=20, tol=1e-4
    ).fit(training_df)
    # Save and reload the model to drop its session reference: once a session has observed a metric,
    # it cannot be serialized for tasks.
    model_path = new_scratch_path(examples.sparkSession, "model")
    fitted.save(model_path)
    model = LogisticRegressionModel.load(model_path)

    def score(df: DataFrame, output_col: str) -> DataFrame:
        predictions = model.transform(vectorizer.transform(df))
        return predictions.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
        )

    return score, positive_rate


def _estimate_prior_strength(
    group_stats: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate the pseudo-count of the parent's rate as the ratio of within-group to between-group variance.

    Both variances are one-way ANOVA method-of-moments estimates, pooled across parents.
    """
    n, score_sum = F.col("n"), F.col("good")
    by_parent = group_stats.groupBy(*parent_cols).agg(
        (F.sum("squares") - F.sum(score_sum * score_sum / n)).alias("within"),
        (F.sum(n) - F.count("*")).alias("within_freedom"),
        (F.sum(score_sum * score_sum / n) - F.sum(score_sum) ** 2 / F.sum(n)).alias(
            "between"
        ),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("weight"),
    )
    totals = by_parent.drop(*parent_cols).groupBy().sum().first()
    ss_within, dof_within, ss_between, dof_between, weight = (
        total or 0 for total in totals
    )
    if dof_within <= 0 or dof_between <= 0:
        return _STRONGEST_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        float(np.clip(var_within / var_between, _WEAKEST_PRIOR, _STRONGEST_PRIOR))
        if var_between > 0
        else _STRONGEST_PRIOR
    )


def _logit(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(_EPSILON)), F.lit(1 - _EPSILON))
    return F.log(clipped / (1 - clipped))
