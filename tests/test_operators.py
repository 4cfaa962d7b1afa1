"""Test the generic operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, product
from random import Random
from statistics import median_high, median_low

from cuadre.audits import queries as audits
from cuadre.operators.components import connected_components
from cuadre.operators.joins import as_of_join
from cuadre.operators.near_text import one_edit_edges
from cuadre.operators.ranking import descending_ranks, middle_values
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.snapshots import read_rows


def naive_connected_components(nodes, edges):
    """Map each node to its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    mismatch_index = next(
        (index for index, (a, b) in enumerate(zip(shorter, longer)) if a != b),
        len(shorter),
    )
    return shorter != longer and longer[mismatch_index + 1 :] in (
        shorter[mismatch_index:],
        shorter[mismatch_index + 1 :],
    )


def test_medians_and_ranks_are_exact(spark):
    rng = Random(0)
    groups = {
        group: [Decimal(rng.randint(-3, upper_bound)) / 100 for _ in range(size)]
        for group, (size, upper_bound) in enumerate(
            product([1, 2, 3, 4, 50, 501], [0, 5, 400, 10**9])
        )
    }
    groups[None] = [Decimal(1), Decimal(1000)]
    rows = [
        (group, value, n)
        for group, values in groups.items()
        for value, n in Counter(values).items()
    ]
    histogram = spark.createDataFrame(rows, "key int, value decimal(26, 9), n bigint")

    expected = [
        (group, len(values), median_low(values), median_high(values))
        for group, values in groups.items()
    ]
    assert_same_rows(middle_values(histogram, ["key"], "value"), expected)
    expected = [
        (group, value, 1 + sum(other > value for other in groups[group]))
        for group, value, _ in rows
    ]
    assert_same_rows(descending_ranks(histogram, ["key"], "value"), expected)


def test_as_of_join_matches_latest_row_at_or_before_lookup_time(spark):
    history = spark.createDataFrame(
        [(1, 10, "a"), (1, 20, None), (2, 5, "c")], "key int, time int, value string"
    )
    lookup_rows = [(1, None), (1, 9), (1, 10), (1, 10), (1, 19), (1, 25), (3, 99)]
    lookups = spark.createDataFrame(lookup_rows, "key int, time int")
    expected = [
        (1, None, None),
        (1, 9, None),
        (1, 10, "a"),
        (1, 19, "a"),
        (1, 25, None),
        (3, 99, None),
    ]
    assert_same_rows(as_of_join(lookups, history, ["key"], "time"), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(300, 599)),
        (900, 900),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(130)]
    components = naive_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(
            spark.createDataFrame(edges, "node bigint, parent bigint")
        ),
        expected,
    )


def test_one_edit_edges_finds_edits_at_any_position_in_long_text(spark):
    rng = Random(0)
    base = "".join(rng.choices("ab🎂", k=258))
    pairs = [
        (
            base[:length],
            base[:position] + replacement + base[position + n_deleted : length],
        )
        for length in (0, 1, 127, 128, 129, 256, 258)
        for position in {0, 1, 126, 127, 128, 129, 255, 256, max(length - 1, 0), length}
        & set(range(length + 1))
        for replacement, n_deleted in [
            ("x", 0),
            ("x", 1),
            ("", 1),
            ("xx", 1),
            ("xx", 2),
            ("", 2),
        ]
    ]
    pairs = [pair for pair in pairs if pair[0] != pair[1]]
    rows = [
        (n, text, 2 * n + side)
        for n, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    edges = one_edit_edges(
        spark.createDataFrame(rows, "pair int, text string, node bigint"), ["pair"]
    )
    assert set(collect_rows(edges)) == {
        (2 * n + 1, 2 * n) for n, pair in enumerate(pairs) if is_one_edit_apart(*pair)
    }


def test_tag_clusters_match_pairwise_comparison(spark, snapshot):
    def is_fuzzy_match(left, right):
        left, right = left.lower(), right.lower()
        same_digits = [c for c in left if c in "0123456789"] == [
            c for c in right if c in "0123456789"
        ]
        return left == right or (
            min(len(left), len(right)) >= 5
            and is_one_edit_apart(left, right)
            and same_digits
        )

    value_counts_by_tag = defaultdict(Counter)
    for row in read_rows(snapshot, "historico"):
        if row["clave"] is not None and row["valor"] is not None:
            value_counts_by_tag[row["libro_id"], row["clave"]][row["valor"]] += 1
    expected = [
        (
            *tag,
            value,
            counts[value],
            min((-counts[member], member) for member in members)[1],
            len(members),
        )
        for tag, counts in value_counts_by_tag.items()
        for value, members in naive_connected_components(
            counts, (pair for pair in combinations(counts, 2) if is_fuzzy_match(*pair))
        ).items()
    ]
    assert_same_rows(audits.tag_value_clusters(spark, snapshot), expected)
