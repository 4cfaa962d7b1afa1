"""An FM-index over one shard's words (Ferragina and Manzini, FOCS 2000). Searches are vectorized across patterns."""

import numpy as np

from cuadre.llm.arrays import lengths_to_offsets
from cuadre.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """Answers rank queries over a symbol sequence. Each level's nodes share one bit vector, left children first."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_right = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_right))
            symbols = np.concatenate(
                (symbols.compress(~is_right), symbols.compress(is_right))
            )
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaves = np.zeros(alphabet_size, np.int64)
        self._leaves[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must occur in the sequence."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, positions, symbols & (1 << bit) != 0)
        return positions - self._leaves[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            is_right = level.at(positions)
            symbols += is_right * (1 << bit)
            positions = self._descend(level, positions, is_right)
        return symbols, positions - self._leaves[symbols]

    @staticmethod
    def _descend(
        level: RankBitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_right, level.zeros + ones, positions - ones)


class FMIndex:
    """Finds patterns in a sequence of positive integers without storing the sequence or its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._counts = np.bincount(text)
        self._lesser = lengths_to_offsets(self._counts)
        self._preceding = WaveletTree(text[suffixes - 1], len(self._counts))
        is_sampled = suffixes % sample_every == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[end - length:end]``.

        Return each pattern's first suffix array row and its number of matches.
        """
        in_alphabet = (symbols > 0) & (symbols < len(self._counts))
        in_alphabet[in_alphabet] = self._counts[symbols[in_alphabet]] > 0
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._lesser[-1])
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[(lengths[active] >= step) & (low[active] < high[active])]
            can_match = in_alphabet[ends[active] - step]
            high[active[~can_match]] = low[active[~can_match]]
            active = active[can_match]
            symbol = symbols[ends[active] - step]
            for bound in (low, high):
                bound[active] = self._lesser[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._lesser[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. ``text`` must end with a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while True:
        order = np.argsort(keys)
        suffixes[tied_rows] = reordered = suffixes[tied_rows[order]]
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[reordered] = np.maximum.accumulate(tied_rows * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied_rows = tied_rows[is_tied]
        reordered = reordered[is_tied]
        if not len(tied_rows):
            return suffixes
        keys = ranks[reordered] * size + ranks[reordered + prefix_length]
        prefix_length *= 2
