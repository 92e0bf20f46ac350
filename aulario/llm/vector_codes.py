"""Product quantization: compress each vector to a few bytes using codebooks trained on all rows.

Components are scaled to integers, so sums and distances are exact and results are independent of
partitioning. Each vector is split into equal-length subvectors, each encoded as the index of its
nearest codebook entry (Jégou et al., "Product quantization for nearest neighbor search", 2011).

The nearest entry is found by equal-average search (Guan and Kamel, 1992). Two n-dimensional
subvectors whose sums differ by g have a squared distance of at least g² / n. Entries are sorted by
sum and searched outward from the subvector's sum until this lower bound exceeds the best distance.

Each training round is one scan, in which tasks return only partial aggregates per entry.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, forall, size

from aulario.llm.batches import (
    binary_array,
    get_text_buffers,
    list_array,
    flatten_list_array,
    with_fields,
)

# Each subvector is encoded in one byte.
MAX_ENTRIES = 256

# Scaled components are clipped to this magnitude to fit in 64-bit integers.
MAX_COMPONENT = 2.0**62


class NearestEntries(NamedTuple):
    """Nearest entry and squared distance per subvector, and the number of distances computed."""

    index: np.ndarray
    distance: np.ndarray
    tried: int


@dataclass(frozen=True)
class Codebooks:
    """Integer ``entries`` indexed by (subspace, entry, component), in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Hash the comma-joined components into a fingerprint to store alongside the codes."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def assign(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, NearestEntries]]:
        """Yield the subvectors and their nearest entries for each codebook."""
        n_parts, _, sub_dim = self.entries.shape
        parts, entries = (
            _quantize_subvectors(vectors, n_parts, sub_dim, self.scale),
            self.entries,
        )
        max_abs = max(int(np.abs(values).max(initial=0)) for values in (parts, entries))
        if (2 * max_abs * n_parts * sub_dim) ** 2 >= 2**63:
            parts, entries = parts.astype(object), entries.astype(object)
        for subvectors, codebook in zip(parts, entries):
            yield subvectors, find_nearest_entries(subvectors, codebook)


def find_nearest_entries(parts: np.ndarray, entries: np.ndarray) -> NearestEntries:
    """Run equal-average search on a batch of subvectors. Ties go to the lower index."""
    sub_dim, last = entries.shape[1], len(entries) - 1
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entry_sums = entries[order].sum(axis=1)
    sums = parts.sum(axis=1)

    index = np.zeros(len(parts), np.uint8)
    distance = np.zeros(len(parts), parts.dtype)
    rows = np.arange(len(parts))
    right = entry_sums.searchsorted(sums)
    n_computed = 0
    for step in range(len(entries)):
        left = right - step - 1
        left_gap = sums - entry_sums[left.clip(0)]
        right_gap = entry_sums[right.clip(0, last)] - sums
        go_right = (left < 0) | (right <= last) & (right_gap < left_gap)
        gap = np.where(go_right, right_gap, left_gap)
        candidate = order[np.where(go_right, right, left)]
        right = right + go_right
        if step:
            # Keep searching when the bound equals the best distance: a lower index may still tie.
            active = np.flatnonzero(gap * gap <= sub_dim * distance[rows])
            rows = rows[active]
            sums = sums[active]
            right = right[active]
            candidate = candidate[active]
        if not len(rows):
            break
        difference = parts.take(rows, 0) - entries.take(candidate, 0)
        new_dist = np.einsum("ij,ij->i", difference, difference)
        best_dist = distance[rows]
        improved = (
            (new_dist < best_dist)
            | (new_dist == best_dist) & (candidate < index[rows])
            | (step == 0)
        )
        index[rows[improved]], distance[rows[improved]] = (
            candidate[improved],
            new_dist[improved],
        )
        n_computed += len(rows)
    return NearestEntries(index, distance, n_computed)


def train_codebooks(
    vectors: DataFrame,
    *,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit codebooks to the ``embedding`` of all rows using k-means.

    Null vectors and vectors with a null or non-finite component are ignored. A component x is
    quantized to floor(scale * x), clipped at ``MAX_COMPONENT``. Entries are initialized from the
    rows with the lowest ``vec_id`` (nulls last, ties broken by vector). Each round replaces an
    entry with the floored mean of its assigned subvectors and leaves unused entries unchanged.

    Duplicate rows all count. Vectors are zero-padded to the longest length, rounded up to a
    multiple of ``parts``. Fewer rows than ``entries`` give fewer entries; empty input gives none.
    """
    if not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(f"a codebook has from 1 to {MAX_ENTRIES} entries")
    valid_df = _filter_valid_vectors(vectors).select(
        "vec_id", _embedding_as_doubles().alias("embedding")
    )
    seed_rows = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    )
    max_dim = valid_df.agg(F.max(size("embedding"))).first()[0] or 1
    seeds = pa.array([row.embedding for row in seed_rows], pa.list_(pa.float64()))
    codebooks = Codebooks(
        _quantize_subvectors(seeds, parts, -(-max_dim // parts), scale), scale
    )
    for _ in range(rounds if seed_rows else 0):
        codebooks = _update_centroids(valid_df.select("embedding"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each ``embedding``'s ``code`` (one byte per subvector) and squared ``error``. No shuffle.

    Rows with a null vector or a null or non-finite component are dropped; empty input gives empty
    output. Short and empty vectors are zero-padded, and vectors longer than the codebooks support
    raise an exception. Ties go to the lower entry index. ``error`` is null if it overflows 64 bits.
    Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """

    def encode(batch: pa.Array) -> pa.Array:
        assignments = [nearest for _, nearest in codebooks.assign(batch)]
        codes = np.column_stack([nearest.index for nearest in assignments])
        code = binary_array(codes.ravel(), np.arange(len(batch) + 1) * len(assignments))
        total_error = sum(nearest.distance for nearest in assignments)
        fits_int64 = total_error <= np.iinfo(np.int64).max
        error = pa.array((total_error * fits_int64).astype(np.int64), mask=~fits_int64)
        return pa.StructArray.from_arrays(
            [code.cast(pa.binary()), error], ["code", "error"]
        )

    encoded = arrow_udf(encode, "code binary, error long").asNondeterministic()(
        _embedding_as_doubles()
    )
    return with_fields(_filter_valid_vectors(vectors), encoded, ["code", "error"])


def decode_vector(codebooks: Codebooks, code: Column | str = "code") -> Column:
    """Reconstruct a vector from its code using quantization bin midpoints. Nulls are preserved."""
    n_parts, _, sub_dim = codebooks.entries.shape

    def decode(codes: pa.Array) -> pa.Array:
        entry_indices = get_text_buffers(codes.fill_null(bytes(n_parts)))[0].reshape(
            -1, n_parts
        )
        values = (
            codebooks.entries[np.arange(n_parts), entry_indices] + 0.5
        ) / codebooks.scale
        vectors = list_array(
            values.ravel(), np.arange(len(codes) + 1) * n_parts * sub_dim
        )
        return pa.ListArray.from_arrays(
            vectors.offsets, vectors.values, mask=codes.is_null()
        )

    return arrow_udf(decode, "array<double>")(code)


def _embedding_as_doubles() -> Column:
    return col("embedding").cast("array<double>")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark sorts NaN above infinity, and a null anywhere makes the condition null.
    return vectors.filter(
        forall("embedding", lambda value: F.abs(value) < float("inf"))
    )


def _quantize_subvectors(
    vectors: pa.Array, n_parts: int, sub_dim: int, scale: int
) -> np.ndarray:
    """Return scaled integer components indexed by (subspace, vector, component)."""
    values, offsets = flatten_list_array(vectors)
    sizes = np.diff(offsets)
    if sizes.max(initial=0) > n_parts * sub_dim:
        raise ValueError(
            f"the codebooks are for vectors of at most {n_parts * sub_dim} components"
        )
    scaled = np.floor(
        values.clip(-MAX_COMPONENT / scale, MAX_COMPONENT / scale) * scale
    )
    padded = np.zeros((len(sizes), n_parts * sub_dim), np.int64)
    padded[np.arange(n_parts * sub_dim) < sizes[:, None]] = scaled
    return np.ascontiguousarray(padded.reshape(-1, n_parts, sub_dim).swapaxes(0, 1))


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration, collecting one row per component of each used entry."""
    shape = codebooks.entries.shape

    def sum_by_entry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for part, (subvectors, nearest) in enumerate(
                codebooks.assign(batch["embedding"])
            ):
                order = np.argsort(nearest.index, kind="stable")
                used, starts, sizes = np.unique(
                    nearest.index[order], True, return_counts=True
                )
                totals[part, used] += np.add.reduceat(
                    subvectors.take(order, 0), starts
                ).astype(object)
                counts[part, used] += sizes[:, None]
        cells = np.flatnonzero(counts)
        decimal_totals = pa.array(totals.flat[cells].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            [cells, decimal_totals, counts.flat[cells]], ["cell", "total", "parts"]
        )

    partial_sums = vectors.mapInArrow(
        sum_by_entry, "cell long, total decimal(38, 0), parts long"
    )
    entries = codebooks.entries.copy()
    for cell, total, parts in (
        partial_sums.groupBy("cell").sum("total", "parts").collect()
    ):
        entries.flat[cell] = int(total) // parts
    return replace(codebooks, entries=entries)
