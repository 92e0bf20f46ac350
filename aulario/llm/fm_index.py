"""A word-level FM-index over a single shard, with batched phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications", 2000.
"""

import numpy as np

from aulario.llm.batches import sizes_to_offsets

END = 0
NO_SYMBOL = -1

# Suffix array sampling interval. Locating a match takes fewer than this many LF-mapping steps.
SAMPLE_EVERY = 16


class BitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<i8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words.view(np.uint64)))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._words[positions >> 6] >> (positions & 63) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_bits = self._words[word_idx] & ~(-1 << (positions & 63))
        return self._before[word_idx] + np.bitwise_count(low_bits.view(np.uint64))


class WaveletTree:
    """A wavelet tree that concatenates the nodes of each level into one bit vector.

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. Tracing
    a position down to its leaf gives the number of smaller symbols plus its own rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries smaller than each symbol, plus equal entries before its position.

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            is_set = bits.get(positions) if symbols is None else symbols >> level & 1
            ones_before = bits.rank(positions)
            positions = np.where(
                is_set, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive integer symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, END).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_EVERY == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        ``phrases`` is a matrix with one phrase per row; shorter ones are padded with ``NO_SYMBOL``.
        """
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (symbols != NO_SYMBOL))
            bounds[:, active] = self._preceding.sorted_rank(
                bounds[:, active], symbols[active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each given suffix array row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_EVERY):
            is_sampled = self._sampled.get(rows) == 1
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique ``END`` sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each round.
    """
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_len = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys = keys << symbol_bits | padded[shift : shift + size]

    order = np.arange(size)
    rank = np.zeros(size, np.int64)
    pending = np.arange(size)
    while len(pending):
        sort_idx = np.argsort(keys)
        order[pending] = suffixes = order[pending[sort_idx]]
        is_boundary = np.ones(len(pending) + 1, bool)
        is_boundary[1:-1] = np.diff(keys[sort_idx]) != 0
        rank[suffixes] = np.maximum.accumulate(pending * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        pending, suffixes = pending[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order
