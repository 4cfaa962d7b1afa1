"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

from itertools import combinations, combinations_with_replacement
from random import Random

import pytest
import xxhash

from cuadre.llm import queries
from cuadre.llm.simhash import (
    chain_masks,
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicates,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    make_df_with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def naive_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def naive_groups(fingerprints, max_distance):
    """Map each key to the smallest key in its connected component."""
    groups = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {key: min(members) for key, members in groups.items()}


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("max_distance", range(8))
def test_chain_masks_cover_every_distribution_of_differing_bits(max_distance):
    chains = chain_masks(max_distance)
    for segments in combinations_with_replacement(range(8), max_distance):
        assert any(
            not any(mask >> 8 * segment & 1 for segment in segments)
            and all(
                8 * sum((s - start) % 8 < length for s in segments)
                <= length * max_distance
                for length in range(9)
            )
            for start, mask in chains
        )


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(3, 4), (6, 1024)])
def test_groups_transitive_matches_and_dense_clusters_for_any_tile_size(
    spark, max_distance, tile_rows
):
    rng, values = Random(0), {0, 1, 2**63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(max_distance - 1, max_distance + 1)
                )
            )
            values.add(value)
    values |= {
        value ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(100)
    }
    fingerprints = {to_signed_int64(value): value for value in values}
    expected = [
        pair
        for pair in naive_groups(fingerprints, max_distance).items()
        if pair[0] != pair[1]
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    assert_same_rows(
        fingerprint_components(fingerprints_df, max_distance, tile_rows), expected
    )


def test_query_matches_reference(spark, sample_snapshot):
    fingerprints = {
        doc_id: naive_fingerprint(text)
        for doc_id, text in read_sample_rows(sample_snapshot)
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in naive_groups(fingerprints, 3).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_snapshot), expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (100, generate_text("long", 30_000).upper() + " and more"),
    ]
    docs_df = make_df_with_conflicting_columns(spark, rows)
    groups = [
        15 if doc_id == 100 else doc_id if (text or "").strip() else 0
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, to_signed_int64(naive_fingerprint(text)), group)
        for (doc_id, text), group in zip(rows, groups)
    ]
    assert_same_rows(find_near_duplicates(docs_df), expected)
    expected_deduplicated = {
        (*row, *CONFLICTING_COLUMNS, "a.b")
        for row, group in zip(rows, groups)
        if row[0] == group
    }
    assert_same_rows(drop_near_duplicates(docs_df), expected_deduplicated)
