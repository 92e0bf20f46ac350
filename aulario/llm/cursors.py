"""Block-max WAND for a single query, using one posting list cursor per query term.

Cursors are kept sorted by their current document. The pivot is the first document at which the
cumulative maximum scores of the lists reach the threshold, so no earlier document can be a hit. If
the maxima of the blocks covering the pivot sum to less than the threshold, the cursors skip past
the earliest-ending block without reading its postings (Ding and Suel, "Faster top-k document
retrieval using block-max indexes", 2011).
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from operator import attrgetter

END = math.inf

_DOCUMENT = attrgetter("document")
_MAXIMUM = attrgetter("maximum")


class Cursor:
    """A forward-only cursor over a posting list. Its document is END once it is exhausted.

    Args:
        documents: The document indices in the list, in ascending order.
        term_freqs: The term frequency in each document.
        weight: The limit of a posting's score as its term frequency grows.
        block_ends: The last document in each posting block.
        block_maxima: An upper bound on the posting scores in each block.
    """

    def __init__(
        self,
        documents: Sequence[int],
        term_freqs: Sequence[int],
        weight: float,
        block_ends: Sequence[int],
        block_maxima: Sequence[float],
    ):
        self._documents = documents
        self._counts = term_freqs
        self._weight = weight
        self._block_ends = [*block_ends, END]
        self._block_maxima = [*block_maxima, 0.0]
        self._place = 0
        self.document = documents[0]
        self.maximum = max(block_maxima)

    def seek(self, target: float) -> None:
        """Advance to the first posting at or after the target document."""
        self._place = position = bisect_left(self._documents, target, self._place)
        self.document = (
            self._documents[position] if position < len(self._documents) else END
        )

    def block_around(self, doc_idx: int) -> tuple[float, float]:
        """Return the maximum score and end of the block covering a document. Reads no postings."""
        block_idx = bisect_left(self._block_ends, doc_idx)
        return self._block_maxima[block_idx], self._block_ends[block_idx]

    def score(self, length_norm: float) -> float:
        """Return the current posting's BM25 score, given its document's length normalization."""
        return self._weight / (1 + length_norm / self._counts[self._place])


def iter_pivots(
    cursors: list[Cursor], get_threshold: Callable[[], float]
) -> Iterator[list[Cursor]]:
    """Yield the matching cursors for each document whose score upper bounds reach the threshold.

    Documents come in ascending order. The threshold is re-read after each yield, as it may rise.
    """
    threshold = get_threshold()
    while True:
        cursors.sort(key=_DOCUMENT)
        pivot_idx = bisect_left(list(accumulate(map(_MAXIMUM, cursors))), threshold)
        if pivot_idx == len(cursors) or cursors[pivot_idx].document == END:
            return
        target = pivot = cursors[pivot_idx].document
        active = cursors[: bisect_right(cursors, pivot, pivot_idx, key=_DOCUMENT)]
        block_maxima, block_ends = zip(
            *(cursor.block_around(pivot) for cursor in active)
        )
        if sum(block_maxima) < threshold:
            next_doc = (
                cursors[len(active)].document if len(active) < len(cursors) else END
            )
            target = min(min(block_ends) + 1, next_doc)
        elif active[0].document == pivot:
            yield active
            target, threshold = pivot + 1, get_threshold()
        for cursor in active:
            cursor.seek(target)
