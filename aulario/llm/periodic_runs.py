"""Detect and collapse periodic runs in text: spans of words that repeat with a fixed period.

Words are streamed, and a run is emitted as soon as the word that ends it is read. The search uses
the "catchers" from Kosolobov, "Online detection of repetitions with backtracking", 2015.

1. Words are grouped into aligned blocks of 1, 2, 4, ... words. Each completed block has a catcher,
   which detects squares (a span followed by itself) that start at the block and are at most four
   times its length. A block reuses the catcher of its left half, so each is stored only once.
2. A catcher matches the suffix of the text against the words starting at its block. Each new word
   advances the match as in Knuth-Morris-Pratt. When the match covers exactly half of those words,
   they form a primitively rooted square.
3. A square either merges into the open run with the same period, or opens a new run and extends it
   to the left. A run closes at the first word that breaks its period.

A run of three periods always contains such a square. About two catchers per block size are live at
a time, so n words take O(n log n) comparisons. No hashing is involved, and the runs are exact.
"""

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from aulario.llm.batches import annotate

# Chunk sizes for long texts: bytes per split, and words per join or catcher eviction pass.
STRETCH_BYTES = 2**20
CHUNK_WORDS = 2**16

_SPACE = re.compile(rb"\s|\Z")


class Run(NamedTuple):
    """A maximal repeating span of words, beginning at ``start``, with its minimal ``period``."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_length`` words and ``min_repeats`` periods."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3 or self.min_length < 1:
            raise ValueError("a run has at least one word and three periods")

    @property
    def smallest_block(self) -> int:
        """Smallest block size to track; every qualifying run has a square at a multiple of it."""
        return 1 << (self.min_length // 3 + 1).bit_length() - 1

    def counts(self, run: Run) -> bool:
        """Return whether the run meets the length and repeat thresholds."""
        return run.length >= max(self.min_length, self.min_repeats * run.period)


def detect_runs(words: Iterable[Hashable], rule: RunRule = RunRule()) -> Iterator[Run]:
    """Yield each run in a word stream without reading past the word that breaks its period."""
    seen = []
    starts_by_period = {}
    block_mask = rule.smallest_block - 1
    # Catchers with no current match are idle, keyed by the first word of their block.
    active, idle = [], defaultdict(list)

    def close_runs(periods: list[int], end: int) -> Iterator[Run]:
        closed = ((starts_by_period.pop(period), period) for period in periods)
        return filter(
            rule.counts, (Run(start, end - start, period) for start, period in closed)
        )

    for pos, word in enumerate(words):
        seen.append(word)
        if starts_by_period:
            if broken := [
                period for period in starts_by_period if seen[pos - period] != word
            ]:
                yield from close_runs(broken, pos)
        if active or word in idle:
            to_advance = active + idle.pop(word, [])
            active = []
            for catcher in to_advance:
                start, end, borders = catcher
                if pos >= end:
                    continue
                match_len = _advance(seen, start, borders)
                (active if match_len else idle[seen[start]]).append(catcher)
                if 2 * match_len == len(borders) and match_len not in starts_by_period:
                    starts_by_period[match_len] = _extend_run_left(
                        seen, start, match_len
                    )
        if not pos & block_mask:
            # The largest block size at an offset is its lowest set bit; at 0 it is unbounded.
            idle[word].append((pos, pos + 4 * (pos & -pos) or math.inf, array("I")))
            if pos and not pos % CHUNK_WORDS:
                _evict_expired(idle, pos)
    yield from close_runs(list(starts_by_period), len(seen))


def remove_repeats(words: Sequence[bytes], runs: Iterable[Run]) -> Iterator[bytes]:
    """Filter out the words in each run that come after its first period."""
    keep_mask = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return compress(words, keep_mask)


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add ``runs``, ``n_words`` and ``collapsed`` columns, computed over each full ``text``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs (start, length,
    period) are sorted by start, then period, and may overlap. The collapsed text keeps the first
    period of every run, with words joined by a single space.

    A null, empty or blank text has no runs and collapses to an empty string. Empty input produces
    empty output. Duplicate rows are preserved, and existing columns with the output names are
    overwritten. No shuffle is required. A task holds the words of one text in memory at a time,
    using about seven times the size of the text.
    """

    def collapse_text(text: bytes) -> tuple[list[Run], int, bytes]:
        words = _split_words(text)
        runs = sorted(detect_runs(words, rule), key=lambda run: (run.start, run.period))
        return runs, len(words), _join_words(remove_repeats(words, runs))

    def collapse_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(collapse_text, texts.cast(pa.large_binary()).to_pylist())))

    runs_type = "array<struct<start: long, length: long, period: long>>"
    return annotate(
        docs,
        lambda: collapse_batch,
        f"runs {runs_type}, n_words long, collapsed string",
    )


def most_repeated(runs: Column | str = "runs") -> Column:
    """Return the first run with the highest exact length / period ratio, or null if none exists."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(run.length * best.period > best.length * run.period, run).otherwise(
            best
        )

    return aggregate(runs, get(runs, 0), max_by_repeats)


def _advance(words: list[Hashable], start: int, borders: array) -> int:
    """Advance the KMP match by one word and return the longest border length of ``words[start:]``.

    ``borders`` is the KMP prefix table. Positions where the catcher was idle are backfilled with 0.
    """
    if num_skipped := len(words) - 1 - start - len(borders):
        borders.frombytes(bytes(num_skipped * borders.itemsize))
    word, match_len = words[-1], borders[-1]
    while match_len and words[start + match_len] != word:
        match_len = borders[match_len - 1]
    match_len += words[start + match_len] == word
    borders.append(match_len)
    return match_len


def _extend_run_left(words: list[Hashable], start: int, period: int) -> int:
    while start and words[start - 1] == words[start - 1 + period]:
        start -= 1
    return start


def _evict_expired(idle: dict[Hashable, list[tuple]], pos: int) -> None:
    for word in list(idle):
        catchers = idle.pop(word)
        if unexpired := [
            (start, end, borders) for start, end, borders in catchers if end > pos
        ]:
            idle[word] = unexpired


def _split_words(text: bytes) -> list[bytes]:
    """Split a text into words. For long texts, intern the words so duplicates share one object."""
    if len(text) <= STRETCH_BYTES:
        return text.split()
    words, interned, end = [], {}, 0
    while (start := end) < len(text):
        end = _SPACE.search(text, start + STRETCH_BYTES).end()
        chunk = text[start:end].split()
        words += map(interned.setdefault, chunk, chunk)
    return words


def _join_words(words: Iterator[bytes]) -> bytes:
    return b" ".join(iter(lambda: b" ".join(islice(words, CHUNK_WORDS)), b""))
