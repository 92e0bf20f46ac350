"""Block-max WAND search for a batch of queries over one shard of an inverted index.

Each query tracks a threshold, its k-th best score so far, and skips a shard unless the summed
maximum scores of its posting lists reach it. Short queries then traverse the lists with cursors
(see ``cursors``), using the block upper bounds stored in the index.

With hundreds of terms, nearly every document is a pivot and sorting cursors costs more than it
saves. Long queries therefore apply the same pruning checks vectorized, per block of documents:

1. Some document in the block (the pivot) must reach the threshold with its score from the short
   lists, which cost no more to read than to skip, plus the block maxima of the long lists.
   Otherwise the query skips the block.
2. That document's single-precision score, rounded up, must also reach the threshold.

Both strategies return the same hits.
"""

from bisect import insort
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aulario.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_by_total_size,
)
from aulario.llm.cursors import Cursor, iter_pivots

POSTINGS_PER_BLOCK = 32
CURSOR_TERMS = 16

# Round scores so that ties do not depend on the order in which terms are summed.
DECIMALS = 6
SCORE_TOLERANCE = 10.0**-DECIMALS

# A posting list is "long" in a block if it matches at least this fraction of the query-document
# pairs. Scoring it by matrix multiplication is then faster than traversing its postings.
LONG_LIST_SHARE = 0.004
MAX_LONG_LISTS = 1536

# Worst-case rounding error factor for a single-precision sum of MAX_LONG_LISTS scores.
ROUNDING_ERROR_FACTOR = 1 + (MAX_LONG_LISTS + 2) * 2.0**-23

QUERIES_PER_STEP = 256
POSTINGS_PER_STEP = 2**15

# Short lists are padded to rows of this many postings and copied a full row at a time.
POSTINGS_PER_ROW = 4


class Shard(NamedTuple):
    """An inverted index shard with postings sorted by term, then by document index.

    Each posting block stores its maximum term frequency and minimum spacing (document length
    divided by term frequency). Together they bound its scores for any global corpus statistics.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    list_sizes: np.ndarray
    documents: np.ndarray
    counts: np.ndarray
    block_counts: np.ndarray
    block_spacings: np.ndarray


class Queries(NamedTuple):
    """The distinct terms of each query in a batch, as flat vocabulary indices with offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array
    idf: np.ndarray


class SearchParams(NamedTuple):
    """Parameters for a top-k BM25 search.

    Queries with up to ``cursor_terms`` terms use cursors. Longer queries are evaluated against
    ``block_size`` documents at a time.
    """

    k: int
    k1: float
    b: float
    mean_length: float
    block_size: int
    cursor_terms: int = CURSOR_TERMS


def posting_blocks(list_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the lists into the blocks, and of the blocks into the postings."""
    block_offsets = sizes_to_offsets(-(-list_sizes // POSTINGS_PER_BLOCK))
    list_offsets = sizes_to_offsets(list_sizes)
    list_ids = offsets_to_segment_ids(block_offsets)
    block_starts = (
        list_offsets[list_ids]
        + (np.arange(len(list_ids)) - block_offsets[list_ids]) * POSTINGS_PER_BLOCK
    )
    return block_offsets, np.append(block_starts, list_offsets[-1])


class Searcher:
    """Accumulates the top-k hits for each query across shards.

    ``floors`` holds, per query, a score that k hits are known to reach elsewhere. ``evaluated``
    counts the query-document pairs that were fully scored, in single or double precision.
    ``postings_scored`` counts each time a posting's score is computed or added to a query's score,
    including padding and every cell of a matrix product.
    """

    def __init__(self, queries: Queries, params: SearchParams, floors: np.ndarray):
        self._queries, self._ranking = queries, params
        # An unpickled array has its own copy of the dtype, which makes ``ufunc.at`` 10x slower.
        self._idf = queries.idf.view(np.float64)
        self._scores = np.full((len(queries.ids), params.k), -1.0)
        self._doc_ids = np.zeros(self._scores.shape, np.int64)
        self._needed = np.maximum(floors - SCORE_TOLERANCE, np.finfo(float).tiny)
        self._sizes = np.diff(queries.offsets)
        self._walking = np.flatnonzero(
            (self._sizes > 0) & (self._sizes <= params.cursor_terms)
        )
        self._sweeping = np.flatnonzero(self._sizes > params.cursor_terms)
        long_query_terms = queries.terms[
            np.repeat(self._sizes > params.cursor_terms, self._sizes)
        ]
        self._asked_by = np.bincount(long_query_terms, minlength=len(queries.idf))
        self.evaluated = self.postings_scored = 0

    def search(self, shard: Shard) -> None:
        """Search a shard and merge its hits into the running top-k results."""
        term_ids = _lookup_term_indices(shard.terms, self._queries.vocabulary)
        k1, b = self._ranking.k1, self._ranking.b
        length_norms = k1 * (1 - b + b * shard.lengths / self._ranking.mean_length)
        if len(self._walking):
            self._walk(shard, term_ids, length_norms.tolist())
        if len(self._sweeping):
            self._sweep(shard, term_ids, length_norms)

    def hits(self) -> list[np.ndarray]:
        """Return the query ID, document ID and score of every hit as parallel arrays."""
        query_idx, rank = np.nonzero(self._scores >= 0)
        return [
            self._queries.ids[query_idx],
            self._doc_ids[query_idx, rank],
            self._scores[query_idx, rank],
        ]

    def _terms_of(self, queries: np.ndarray) -> np.ndarray:
        return self._queries.terms[
            concat_ranges(self._queries.offsets[queries], self._sizes[queries])
        ]

    def _walk(
        self, shard: Shard, term_ids: np.ndarray, length_norms: list[float]
    ) -> None:
        """Evaluate the short queries one at a time using cursors."""
        postings = _BlockMaxPostings(shard, term_ids, self._idf, self._ranking)
        query_starts = sizes_to_offsets(self._sizes[self._walking])[:-1]
        upper_bounds = np.add.reduceat(
            postings.maxima[self._terms_of(self._walking)], query_starts
        )
        doc_ids = shard.doc_ids.tolist()
        offsets = self._queries.offsets
        for query_idx in self._walking[upper_bounds >= self._needed[self._walking]]:
            cursors = postings.cursors(
                self._queries.terms[offsets[query_idx] : offsets[query_idx + 1]]
            )
            self._follow(query_idx, cursors, length_norms, doc_ids)

    def _follow(
        self,
        query_idx: int,
        cursors: list[Cursor],
        length_norms: list[float],
        doc_ids: list[int],
    ) -> None:
        """Score one query's pivot documents, raising its threshold as hits are found."""
        top_k = list(
            zip((-self._scores[query_idx]).tolist(), self._doc_ids[query_idx].tolist())
        )
        threshold = float(self._needed[query_idx])
        for matching_cursors in iter_pivots(cursors, lambda: threshold):
            doc_idx = matching_cursors[0].document
            score = sum(
                cursor.score(length_norms[doc_idx]) for cursor in matching_cursors
            )
            self.evaluated += 1
            self.postings_scored += len(matching_cursors)
            if score >= threshold:
                insort(top_k, (-round(score, DECIMALS), doc_ids[doc_idx]))
                top_k.pop()
                threshold = max(threshold, -top_k[-1][0] - SCORE_TOLERANCE)
        negated_scores, self._doc_ids[query_idx] = zip(*top_k)
        self._scores[query_idx], self._needed[query_idx] = (
            np.negative(negated_scores),
            threshold,
        )

    def _sweep(
        self, shard: Shard, term_ids: np.ndarray, length_norms: np.ndarray
    ) -> None:
        """Evaluate the long queries in vectorized batches of ``QUERIES_PER_STEP``."""
        posting_arrays = self._scored_postings(shard, term_ids, length_norms)
        postings = _ScoredPostings(
            *posting_arrays,
            len(shard.doc_ids),
            self._ranking.block_size,
            self._asked_by,
        )
        for start in range(0, len(self._sweeping), QUERIES_PER_STEP):
            queries = self._sweeping[start : start + QUERIES_PER_STEP]
            query_terms = self._terms_of(queries)
            list_ids = postings.number_of[query_terms]
            sizes = self._sizes[queries]
            upper_bounds = np.add.reduceat(
                postings.maxima[list_ids], sizes_to_offsets(sizes)[:-1]
            )
            is_active = upper_bounds >= self._needed[queries]
            if is_active.any():
                query_idx = offsets_to_segment_ids(sizes_to_offsets(sizes[is_active]))
                partial_scores, has_long = postings.read(
                    query_idx, list_ids[np.repeat(is_active, sizes)]
                )
                for block in postings.blocks:
                    self._search_block(
                        queries[is_active],
                        partial_scores,
                        has_long,
                        block,
                        shard.doc_ids,
                    )
        self.postings_scored += len(posting_arrays[0]) + postings.postings_read

    def _scored_postings(
        self, shard: Shard, term_ids: np.ndarray, length_norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term, document and BM25 score of each posting used by the long queries."""
        terms = np.repeat(
            np.where(self._asked_by[term_ids] > 0, term_ids, -1), shard.list_sizes
        )
        is_queried = terms >= 0
        terms = terms[is_queried]
        doc_idx = shard.documents[is_queried]
        term_freqs = shard.counts[is_queried]
        weights = self._idf[terms] * (self._ranking.k1 + 1)
        return terms, doc_idx, weights / (1 + length_norms[doc_idx] / term_freqs)

    def _search_block(
        self,
        queries: np.ndarray,
        partial_scores: np.ndarray,
        has_long: np.ndarray,
        block: "_Block",
        doc_ids: np.ndarray,
    ) -> None:
        partial_scores = partial_scores[:, block.documents]
        has_long = has_long.T[block.columns].T
        thresholds = self._needed[queries] / ROUNDING_ERROR_FACTOR
        active = np.flatnonzero(
            partial_scores.max(axis=1) + has_long @ block.maxima >= thresholds
        )
        approx_scores = partial_scores[active]
        approx_scores += has_long[active] @ block.rough_scores
        self.evaluated += approx_scores.size
        self.postings_scored += len(active) * block.scores.size
        has_candidate = approx_scores.max(axis=1) >= thresholds[active]
        if has_candidate.any():
            active = active[has_candidate]
            candidates = np.flatnonzero(
                (approx_scores[has_candidate] >= thresholds[active, None]).any(axis=0)
            )
            scores = (
                partial_scores[np.ix_(active, candidates)]
                + has_long[active] @ block.scores[candidates].T
            )
            self.postings_scored += scores.size * len(block.columns)
            self._keep_best(
                queries[active], scores, doc_ids[block.documents][candidates]
            )

    def _keep_best(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Merge scores into the top k, breaking ties by lowest ID, and raise the thresholds."""
        k = self._ranking.k
        new_scores = np.where(
            scores >= self._needed[queries, None], scores.round(DECIMALS), -1
        )
        merged_scores = np.hstack([self._scores[queries], new_scores])
        merged_ids = np.hstack(
            [self._doc_ids[queries], np.broadcast_to(doc_ids, new_scores.shape)]
        )

        kth_scores = np.sort(merged_scores, axis=1)[:, -k]
        keep_mask = merged_scores >= np.maximum(kth_scores, 0)[:, None]
        keep_mask[:, :k] = True
        rows = np.nonzero(keep_mask)[0]
        merged_scores = merged_scores[keep_mask]
        merged_ids = merged_ids[keep_mask]
        row_starts = rows.searchsorted(np.arange(len(queries)))
        top_k = np.lexsort((merged_ids, -merged_scores, rows))[
            row_starts[:, None] + np.arange(k)
        ]
        self._scores[queries], self._doc_ids[queries] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
        self._needed[queries] = np.maximum(
            self._needed[queries], kth_scores - SCORE_TOLERANCE
        )


class _BlockMaxPostings:
    """A shard's posting lists with per-block score bounds, computed without scoring any postings.

    ``term_ids`` holds each list's index in the query vocabulary, or -1 if absent. ``maxima`` holds
    a score upper bound for each term in that vocabulary.
    """

    def __init__(
        self, shard: Shard, term_ids: np.ndarray, idf: np.ndarray, params: SearchParams
    ):
        k1, b = params.k1, params.b
        self._firsts, block_starts = posting_blocks(shard.list_sizes)
        self._starts = sizes_to_offsets(shard.list_sizes)
        self._weights = idf[term_ids] * (k1 + 1)
        self._documents = memoryview(shard.documents)
        self._counts = memoryview(shard.counts)
        min_norm_per_tf = k1 * (
            (1 - b) / shard.block_counts + b * shard.block_spacings / params.mean_length
        )
        self._block_maxima = self._weights[offsets_to_segment_ids(self._firsts)] / (
            1 + min_norm_per_tf
        )
        self._block_ends = shard.documents[block_starts[1:] - 1]

        queried_lists = np.flatnonzero(term_ids >= 0)
        self._list_of = np.full(len(idf), -1)
        self.maxima = np.zeros(len(idf))
        self._list_of[term_ids[queried_lists]] = queried_lists
        max_scores = np.maximum.reduceat(self._block_maxima, self._firsts[:-1])
        self.maxima[term_ids[queried_lists]] = max_scores[queried_lists]

    def cursors(self, terms: np.ndarray) -> list[Cursor]:
        """Return a new posting list cursor for each given term that occurs in the shard."""
        return [
            self._cursor(list_id)
            for list_id in self._list_of[terms].tolist()
            if list_id >= 0
        ]

    def _cursor(self, list_id: int) -> Cursor:
        posting_slice = slice(self._starts[list_id], self._starts[list_id + 1])
        block_slice = slice(self._firsts[list_id], self._firsts[list_id + 1])
        return Cursor(
            self._documents[posting_slice],
            self._counts[posting_slice],
            float(self._weights[list_id]),
            self._block_ends[block_slice].tolist(),
            self._block_maxima[block_slice].tolist(),
        )


class _Block(NamedTuple):
    """Long-list scores for a document block: approximate (list-major) and exact (doc-major)."""

    documents: slice
    columns: np.ndarray
    maxima: np.ndarray
    rough_scores: np.ndarray
    scores: np.ndarray


class _ScoredPostings:
    """A shard's scored postings. List 0 is an empty sentinel for terms missing from the shard."""

    def __init__(
        self,
        terms: np.ndarray,
        doc_idx: np.ndarray,
        scores: np.ndarray,
        size: int,
        block_size: int,
        query_counts: np.ndarray,
    ):
        list_ids = np.cumsum(np.diff(terms, prepend=-1) != 0)
        self.number_of = np.zeros(len(query_counts), np.intp)
        self.number_of[terms] = list_ids
        self.maxima = np.zeros(list_ids.max(initial=0) + 1)
        np.maximum.at(self.maxima, list_ids, scores)

        block_ids = doc_idx // block_size
        run_starts = np.flatnonzero(
            np.diff(list_ids, prepend=0) | np.diff(block_ids, prepend=0)
        )
        run_lengths = np.diff(run_starts, append=len(terms))
        is_short = np.ones(len(terms), bool)
        self.blocks, self._column, self._width = (
            [],
            np.zeros(len(self.maxima), np.intp),
            1,
        )
        for block_start in np.unique(block_ids) * block_size:
            runs = np.flatnonzero(block_ids[run_starts] == block_start // block_size)
            runs = runs[
                _select_long_lists(
                    run_lengths[runs], query_counts[terms[run_starts[runs]]]
                )
            ]
            posting_idx = concat_ranges(run_starts[runs], run_lengths[runs])
            is_short[posting_idx] = False
            exact_scores = np.zeros((min(block_size, size - block_start), len(runs)))
            run_idx = offsets_to_segment_ids(sizes_to_offsets(run_lengths[runs]))
            exact_scores[doc_idx[posting_idx] - block_start, run_idx] = scores[
                posting_idx
            ]
            approx_scores = np.ascontiguousarray(exact_scores.T, np.float32)
            columns = self._columns_for(list_ids[run_starts[runs]])
            doc_slice = slice(block_start, block_start + block_size)
            self.blocks.append(
                _Block(
                    doc_slice,
                    columns,
                    approx_scores.max(axis=1),
                    approx_scores,
                    exact_scores,
                )
            )

        list_sizes = np.bincount(list_ids[is_short], minlength=len(self.maxima))
        self._rows = -(-list_sizes // POSTINGS_PER_ROW)
        self._starts = sizes_to_offsets(self._rows)
        self._size = size
        self.postings_read = 0
        self._document = np.zeros((self._starts[-1], POSTINGS_PER_ROW), np.intp)
        self._score = np.zeros(self._document.shape)
        flat_idx = concat_ranges(self._starts[:-1] * POSTINGS_PER_ROW, list_sizes)
        self._document.ravel()[flat_idx], self._score.ravel()[flat_idx] = (
            doc_idx[is_short],
            scores[is_short],
        )

    def read(
        self, query_idx: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's document scores from the short lists and a mask of its long lists."""
        scores = np.zeros((query_idx[-1] + 1, self._size))
        short_idx = np.flatnonzero(n_rows := self._rows[list_ids])
        starts = self._starts[list_ids[short_idx]]
        n_rows = n_rows[short_idx]
        bases = query_idx[short_idx] * self._size
        self.postings_read += int(n_rows.sum()) * POSTINGS_PER_ROW
        for chunk in slice_by_total_size(n_rows, POSTINGS_PER_STEP // POSTINGS_PER_ROW):
            row_idx = concat_ranges(starts[chunk], n_rows[chunk])
            flat_idx = np.repeat(bases[chunk], n_rows[chunk] * POSTINGS_PER_ROW)
            flat_idx += self._document.take(row_idx, axis=0).ravel()
            np.add.at(
                scores.ravel(), flat_idx, self._score.take(row_idx, axis=0).ravel()
            )

        # Lists that are not long in any block map to a dummy column 0. Each column is contiguous.
        has_long = np.zeros((self._width, len(scores)), np.float32)
        has_long.ravel()[self._column[list_ids] * len(scores) + query_idx] = 1
        return scores, has_long.T

    def _columns_for(self, list_ids: np.ndarray) -> np.ndarray:
        unassigned = list_ids[self._column[list_ids] == 0]
        self._column[unassigned] = self._width + np.arange(len(unassigned))
        self._width += len(unassigned)
        return self._column[list_ids]


def _lookup_term_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's vocabulary index, or -1. Hashes ``terms``, usually the smaller side."""
    term_idx = pc.index_in(vocabulary, terms).fill_null(-1).to_numpy()
    vocab_idx = np.full(len(terms), -1, np.int32)
    matched = np.flatnonzero(term_idx >= 0)
    vocab_idx[term_idx[matched]] = matched
    return vocab_idx


def _select_long_lists(lengths: np.ndarray, query_counts: np.ndarray) -> np.ndarray:
    """Select a block's long lists, estimating its active pairs from the largest pair count."""
    pair_counts = lengths * query_counts
    top_lists = np.argsort(-pair_counts)[:MAX_LONG_LISTS]
    return top_lists[pair_counts[top_lists] >= LONG_LIST_SHARE * pair_counts.max()]
