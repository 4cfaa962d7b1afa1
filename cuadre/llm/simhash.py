"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, VLDB 2018).

A 64-bit fingerprint is treated as a ring of eight segments. If two fingerprints differ in at most d bits, there
is a starting segment from which every chain of l segments differs in at most l * d / 8 bits. Fingerprints are
bucketed by the first five segments of each chain, which at d = 3 requires 32 matching bits, compared with 16 for
plain pigeonhole filtering. The full chain then prunes candidate pairs before the Hamming distance check.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.arrays import bounded_slices, list_lengths, lengths_to_offsets
from cuadre.llm.corpus import checkpoint, document_key, text_or_empty
from cuadre.operators.components import connected_components
from cuadre.operators.joins import lookup_join
from cuadre.runtime import repartition_for_parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 1024

_SEED = 42
_SEGMENTS = 8
_SEGMENT_BITS = 8
_KEYED_SEGMENTS = 5
_SHINGLES_AT_ONCE = 1 << 15
_FINGERPRINTS_AT_ONCE = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the minimum id in
    the connected component, and is null only if all its ids are null. Texts without words have fingerprint 0
    and are matched like any other. Identical fingerprints are deduplicated before the search.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the first row of each ``find_near_duplicates`` group, unchanged and exactly once even if duplicated."""
    canonical_keys = (
        _group_near_duplicates(docs, shingle_words, max_distance)
        .filter("document = first")
        .select("document")
    )
    rows = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    canonical_rows = rows.join(
        checkpoint(canonical_keys, "first-copies"), "document", "left_semi"
    )
    return (
        canonical_rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the text's XXH64 shingle hashes, including duplicates.

    A-Z is lowercased and words are split on ASCII whitespace. A text shorter than a shingle forms a single shingle.
    """

    def compute_simhash(content: bytes) -> bytes:
        words = content.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, start, None) for start in range(shingle_size))),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while chunk := b"".join(islice(hashes, _SHINGLES_AT_ONCE)):
            bit_counts += (
                np.unpackbits(np.frombuffer(chunk, np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(chunk) // 8
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_simhash(content.as_py()) for content in texts), ">i8"
            ).astype(np.int64)
        )

    return simhash(text.cast("binary"))


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(fingerprint, root)`` for each of the distinct ``fingerprints`` except each component's minimum.

    To handle skew, large buckets are salted into parts of about ``tile_rows`` rows, and each pair of parts is
    compared in its own tile. Tasks emit a spanning forest rather than every matching pair.
    """
    masks_sql = ", ".join(
        f"({start} AS start, {_to_signed_long(mask)}L AS mask)"
        for start, mask in chain_masks(max_distance)
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"inline(array({masks_sql}))"
    ).select(
        "fingerprint",
        "start",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    candidate_buckets = bucketed.groupBy("start", "bucket").count().filter("count > 1")
    part_counts = candidate_buckets.select(
        "start", "bucket", F.ceil(F.col("count") / tile_rows).alias("parts")
    )
    candidates = lookup_join(bucketed, part_counts, ["start", "bucket"])

    salt = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other_salt = F.col("other")
    replicated = candidates.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    replicated = replicated.withColumn(
        "tile",
        F.least(salt, other_salt) * F.col("parts") + F.greatest(salt, other_salt),
    )
    tile_keys = ["start", "bucket", "tile"]
    tiles = (
        repartition_for_parallelism(replicated, *tile_keys)
        .groupBy(*tile_keys)
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    build_forests = partial(_spanning_forests, max_distance=max_distance)
    edges = tiles.select("start", "members").mapInArrow(
        build_forests, "node long, parent long"
    )
    return connected_components(edges).toDF("fingerprint", "root")


def chain_masks(max_distance: int) -> list[tuple[int, int]]:
    """Return ``(start, mask)`` for each way a chain's keyed segments can differ within their distance budget.

    The mask selects the bits that must match.
    """
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(f"the distance must be between 0 and {_SEGMENTS - 1}")
    offsets = range(_KEYED_SEGMENTS)
    valid_combinations = [
        differing
        for differing in combinations(
            offsets, _distance_budget(_KEYED_SEGMENTS, max_distance)
        )
        if all(
            distance <= _distance_budget(offset + 1, max_distance)
            for distance, offset in enumerate(differing, 1)
        )
    ]
    segment_mask = (1 << _SEGMENT_BITS) - 1
    return [
        (
            start,
            sum(
                segment_mask << (start + offset) % _SEGMENTS * _SEGMENT_BITS
                for offset in offsets
                if offset not in differing
            ),
        )
        for start in range(_SEGMENTS)
        for differing in valid_combinations
    ]


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and ``first``, the minimum document key in its group."""
    hashed = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    hashed = checkpoint(
        docs.select(document_key().alias("document"), hashed), "fingerprints"
    )
    distinct = checkpoint(
        hashed.groupBy("fingerprint").agg(F.min("document").alias("first")),
        "distinct-fingerprints",
    )
    roots = fingerprint_components(
        repartition_for_parallelism(distinct.select("fingerprint"), "fingerprint"),
        max_distance,
    )

    def add_root(df: DataFrame) -> DataFrame:
        return lookup_join(df, roots, ["fingerprint"], "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    canonical_keys = (
        add_root(distinct).groupBy("root").agg(F.min("first").alias("first"))
    )
    return lookup_join(add_root(hashed), canonical_keys, ["root"], "left")


def _distance_budget(chain_length: int, max_distance: int) -> int:
    return chain_length * max_distance // _SEGMENTS


def _to_signed_long(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            list_lengths(batch["members"]), _FINGERPRINTS_AT_ONCE
        ):
            tiles = batch[row_slice]
            fingerprints = tiles["members"].flatten().to_numpy()
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            parents = np.arange(len(nodes))
            chain_starts = tiles["start"].to_numpy()
            tile_sizes = list_lengths(tiles["members"])
            for left, right in _find_linked_pairs(
                fingerprints.view(np.uint64), chain_starts, tile_sizes, max_distance
            ):
                _union(parents, node_indices[left], node_indices[right])
            roots = nodes[_find(parents, np.arange(len(nodes)))]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
            )


def _find_linked_pairs(
    fingerprints: np.ndarray,
    chain_starts: np.ndarray,
    tile_sizes: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching fingerprint pairs by increasing offset, vectorized across all tiles."""
    shift = np.repeat(chain_starts * _SEGMENT_BITS, tile_sizes).astype(np.uint64)
    rotated = fingerprints >> shift | fingerprints << (64 - shift) % 64
    tile_ends = np.repeat(lengths_to_offsets(tile_sizes)[1:], tile_sizes)
    active = np.arange(len(fingerprints))
    for offset in range(1, tile_sizes.max()):
        active = active[active + offset < tile_ends[active]]
        left = active
        diff_bits = rotated[active] ^ rotated[active + offset]
        for chain_length in range(1, _SEGMENTS):
            # The check is redundant if the next longer chain has the same distance budget.
            if (
                budget := _distance_budget(chain_length, max_distance)
            ) < _distance_budget(chain_length + 1, max_distance):
                viable = (
                    np.bitwise_count(
                        diff_bits & np.uint64((1 << chain_length * _SEGMENT_BITS) - 1)
                    )
                    <= budget
                )
                left, diff_bits = left[viable], diff_bits[viable]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        yield left, left + offset


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
