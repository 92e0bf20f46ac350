"""Weighted word shingles, probability Jaccard similarity, and signatures that estimate it.

The similarity is defined by Moulton and Jiang ("Maximally consistent sampling and the Jaccard index
of probability distributions", 2018). If no shingle repeats, it equals the standard Jaccard index.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aulario.llm.batches import sizes_to_offsets, offsets_to_segment_ids, concat_ranges
from aulario.llm.words import GOLDEN_RATIO, hash_words, splitmix64_mix, split_words

HALF_BITS = np.uint64(32)
LOW_HALF_MASK = np.uint64(2**32 - 1)

# Prevents floating-point error from rejecting a similarity that equals the threshold.
TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts, sorted within each text, with per-text offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def shares(self) -> np.ndarray:
        """Return the weights normalized to sum to 1 within each text."""
        text_idx = offsets_to_segment_ids(self.offsets)
        return self.weights / np.bincount(text_idx, self.weights)[text_idx]

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts in the batch.

        This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
        After sorting by x / y, each inner sum reduces to a prefix sum of y and a suffix sum of x.
        """
        left, right = (
            slice(*self.offsets[idx : idx + 2]) for idx in (left_idx, right_idx)
        )
        _, left_matches, right_matches = np.intersect1d(
            self.hashes[left],
            self.hashes[right],
            assume_unique=True,
            return_indices=True,
        )
        x = self.weights[left][left_matches]
        y = self.weights[right][right_matches]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix = self.weights[left].sum() - np.cumsum(x)
        y_prefix = self.weights[right].sum() - y.sum() + np.cumsum(y)
        return float((1 / (x_suffix / x + y_prefix / y)).sum())


def weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Build shingles of ``shingle_size`` lowercased words. A shorter non-empty text is one shingle.

    Each shingle has weight 1 + ln(count). With raw counts, a single heavily repeated line could
    make unrelated texts look similar.
    """
    words = split_words(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    starts = sizes_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_words(words.vocabulary)[
        words.ids
    ]
    rolling_hash = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hash *= GOLDEN_RATIO
        rolling_hash += padded[shift : shift + len(rolling_hash)]

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    hashes = splitmix64_mix(rolling_hash[concat_ranges(starts[:-1], counts)])
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = hashes[1:] != hashes[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Shingles(
        hashes[bounds[:-1]], 1 + np.log(np.diff(bounds)), bounds.searchsorted(offsets)
    )


def signatures(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Compute ``num_hashes`` values per text, with collision probability equal to the similarity.

    Each shingle generates a Poisson process with its weight as the rate. Each arrival is assigned
    to a random slot, which keeps the shingle with the earliest arrival. Sampling stops for a
    shingle once its arrival time exceeds that of every slot of its text, so a long text costs
    little more than one draw per shingle (Ertl, "ProbMinHash", 2020, algorithm 1a).
    """
    # The arrival time is packed into the high 32 bits, so the minimum also selects the shingle.
    slots = np.full((len(shingles.offsets) - 1, num_hashes), np.iinfo(np.uint64).max)
    text_idx = offsets_to_segment_ids(shingles.offsets)
    seed = shingles.hashes
    rate = shingles.weights
    elapsed = np.zeros(len(seed))
    num_drawn = 0
    while len(seed):
        batch_size = min(num_drawn // 2 + 1, 32)
        draws = np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
        bits = splitmix64_mix(seed + draws[:, None] * GOLDEN_RATIO)
        interarrival_times = (
            -np.log(((bits >> HALF_BITS).view(np.int64) + 0.5) / 2**32) / rate
        )
        times = elapsed + np.cumsum(interarrival_times, axis=0)
        arrivals = (
            times.astype(np.float32).view(np.uint32) << HALF_BITS | seed & LOW_HALF_MASK
        )
        slot = ((bits & LOW_HALF_MASK) * np.uint64(num_hashes) >> HALF_BITS).view(
            np.int64
        )
        np.minimum.at(
            slots.ravel(), (text_idx * num_hashes + slot).ravel(), arrivals.ravel()
        )
        active = np.flatnonzero(arrivals[-1] < slots.max(axis=1)[text_idx])
        text_idx = text_idx[active]
        seed = seed[active]
        rate = rate[active]
        elapsed = times[-1][active]
        num_drawn += batch_size
    return slots & LOW_HALF_MASK


def band_keys(shingles: Shingles, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute one LSH key per text and band by hashing the band index and its signature values."""
    values = signatures(shingles, num_bands * rows_per_band).reshape(
        -1, num_bands, rows_per_band
    )
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO
    for row in range(rows_per_band):
        keys = splitmix64_mix(keys + values[:, :, row])
    return keys.view(np.int64)


def merge_similar(
    shingles: Shingles, class_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge classes linked by similar texts and return each text's lowest connected class id.

    Exact similarity is computed only for pairs that are not yet connected and whose upper bound
    reaches the threshold, so exact comparisons scale with the number of texts rather than pairs.
    """
    merged = class_ids.copy()
    for text_idx, candidates in _iter_candidate_matches(shingles, threshold):
        while len(candidates := candidates[merged[candidates] != merged[text_idx]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            if shingles.similarity(text_idx, candidate) >= threshold - TOLERANCE:
                min_id, max_id = sorted((merged[text_idx], merged[candidate]))
                merged[merged == max_id] = min_id
    return merged


def _iter_candidate_matches(
    shingles: Shingles, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield text indices, each with the earlier texts whose similarity may reach the threshold.

    If shared shingles make up fractions a and b of two texts' weights, their similarity is at most
    1 / (1/a + 1/b - 1).
    """
    num_texts = len(shingles.offsets) - 1
    order = np.argsort(shingles.hashes)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = np.diff(shingles.hashes[order]) != 0
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    col_idx = np.cumsum(is_boundary[:-1][is_shared]) - 1
    row_idx = offsets_to_segment_ids(shingles.offsets)[order[is_shared]]
    shares = shingles.shares()[order[is_shared]]

    overlap = np.zeros((num_texts, num_texts))
    chunk_size = max(1, 2**20 // num_texts)
    for start in range(0, col_idx[-1] + 1 if len(col_idx) else 0, chunk_size):
        chunk = slice(*col_idx.searchsorted([start, start + chunk_size]))
        dense = np.zeros((num_texts, col_idx[chunk][-1] - start + 1))
        dense[row_idx[chunk], col_idx[chunk] - start] = shares[chunk]
        overlap += dense @ np.sign(dense).T
    with np.errstate(divide="ignore"):
        is_candidate = np.tril(
            1 / (1 / overlap + 1 / overlap.T - 1) >= threshold - 2 * TOLERANCE, -1
        )
    for text_idx in np.flatnonzero(is_candidate.any(axis=1)):
        yield text_idx, np.flatnonzero(is_candidate[text_idx])
