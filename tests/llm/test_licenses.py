"""Test license scanning against reference SQL and a brute-force scan that applies every rule to every text."""

import re
from random import Random

import pytest

from cuadre.llm import queries
from cuadre.llm.licenses import (
    WORD,
    Signature,
    license_spans,
    scan_licenses,
    load_default_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows

SIGNATURES = load_default_signatures()


def example(pattern, rng):
    """Generate random text that matches a signature pattern, expanding the innermost choices first."""

    def expand_choice(match):
        options = (
            match["group"].split("|")
            if match["group"]
            else match["set"] or match["one"]
        )
        return (
            "" if match[0].endswith("?") and rng.random() < 0.5 else rng.choice(options)
        )

    choice_regex = re.compile(
        r"\(\?:(?P<group>[^()]*)\)\??|\[(?P<set>[^]]*)]\??|(?P<one>[^()\]])\?"
    )
    while choice_regex.search(pattern):
        pattern = choice_regex.sub(expand_choice, pattern)
    return pattern


def naive_spans(text):
    normalized = f" {' '.join(re.findall(WORD, text.encode().lower().decode()))} "
    spans = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule.priority,
            -rule_index,
            rule.label,
        )
        for rule_index, rule in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]
    outermost = [
        a
        for a in spans
        if not any(
            b[0] <= a[0] and a[1] <= b[1] and (b[:2] != a[:2] or b > a) for b in spans
        )
    ]
    return [
        (a[4], *a[:2])
        for a in outermost
        if not any(b[0] <= a[1] and a[0] <= b[1] and b[2] > a[2] for b in outermost)
    ]


def test_base_phrases_match_reference_sql(spark, sample_snapshot):
    expected = run_reference_sql(
        "base_license_phrases", read_sample_rows(sample_snapshot)
    )
    assert_same_rows(
        queries.license_scan(spark, sample_snapshot).select(*expected.column_names),
        expected,
    )

    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc\nby",
        "acc by cc byé cc cc by",
        "GENERAL_public.License",
        "All rights reserved. " * 30_000,
    ]
    expected = run_reference_sql("base_license_phrases", list(enumerate(texts)))
    assert_same_rows(
        scan_licenses(documents(spark, texts)).select(*expected.column_names), expected
    )


def test_keyword_prefilter_has_no_false_negatives():
    rng = Random(0)
    assert len(SIGNATURES) > 200
    for rule in SIGNATURES:
        for text in {example(rule.pattern, rng) for _ in range(60)}:
            assert re.fullmatch(rule.pattern, text) and set(rule.keywords) & set(
                text.split()
            ), (rule, text)


def test_prefiltering_and_overlap_suppression_match_brute_force(spark):
    rng = Random(0)
    notices = [example(rule.pattern, rng) for rule in SIGNATURES]
    texts = notices + [" ".join(rng.sample(notices, 5)) for _ in range(100)]
    texts += [
        f"{a} {b.partition(' ')[2]}"
        for a in notices
        for b in notices
        if a.split()[-1] == b.split()[0]
    ][:400]
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in naive_spans(text)
    ]
    assert_same_rows(
        license_spans(documents(spark, texts)).drop("confidence"), expected
    )


def test_adds_most_specific_label_to_base_labels(spark):
    cases = {
        "Licensed under CC BY-NC-SA 4.0.": ("cc-by,cc-by-nc-sa", 0.95),
        "Under the GNU Lesser General Public License, version 2.1": (
            "gpl,lgpl-2.1",
            0.95,
        ),
        "Licensed under the Apache License, Version 2.0.": ("apache-2.0", 0.95),
        "Released under the MIT License. Alle Rechte vorbehalten.": (
            "mit,reserved",
            0.85,
        ),
        "Er kam mit einer Lizenz für den Apache.": ("", 0.0),
    }
    result_df = scan_licenses(documents(spark, cases)).select(
        "doc_id", "labels", "score"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_resolves_overlaps_by_priority_and_ties_by_rule_order(spark):
    rules = [
        ("low", "a b", 1),
        ("high", "b c", 2),
        ("twin", "b c", 2),
        ("peer", "c d", 2),
        ("tail", "d e", 1),
    ]
    signatures = [
        Signature(label, (pattern[0],), pattern, priority, 1)
        for label, pattern, priority in rules
    ]
    result_df = license_spans(
        documents(spark, ["a b c d e", "a b"]), signatures
    ).select("doc_id", "label")
    assert_same_rows(result_df, [(0, "high"), (0, "peer"), (1, "low")])
    with pytest.raises(ValueError, match="priorities"):
        license_spans(documents(spark, []), [signatures[0]._replace(priority=0)])
