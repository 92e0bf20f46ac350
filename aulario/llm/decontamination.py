"""Detect benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. It then
searches the index for every benchmark window (word n-gram), locates the matches, and merges
overlapping or adjacent matches into spans to remove. Documents are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat_ws,
    length,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
    zip_with,
)

from aulario.llm.batches import (
    annotate,
    get_text_buffers,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    to_valid_text,
)
from aulario.llm.fm_index import END, NO_SYMBOL, FMIndex
from aulario.llm.words import TokenizedTexts, split_words
from aulario.sources.scratch import Snapshot

DOCUMENT_SEPARATOR = END + 1
FIRST_WORD_SYMBOL = END + 2

SPAN_FIELDS = ("first_word", "n_words", "start", "end")
SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>"


def mark_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for benchmark matches in ``text``.

    Words are sequences of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased.
    A window is ``window`` consecutive words of a benchmark item (``item_id``, ``text``), or the
    entire item if it is shorter. ``n_hit`` counts the words covered by any window match. ``spans``
    holds the maximal runs of matched words, with zero-based character offsets (``end`` is
    exclusive). ``item_ids`` holds the distinct IDs of the matched items, as sorted strings.

    Null text has no words, and items without words produce no windows. Items with a null ID still
    match but are omitted from ``item_ids``. Duplicate rows are preserved, and existing columns with
    the same names as the output columns are replaced. The benchmark is sent to tasks in blocks of
    about ``block_bytes``, with one pass over the documents per block. Empty input gives empty
    output. A very long text gets its own shard and uses about 16 times its size in memory.
    """
    marked_df = docs.withColumns(
        {"spans": array().cast(SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    snapshots = []
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_idx:
            snapshots.append(Snapshot(marked_df))
            marked_df = snapshots[-1].rows
        if len(snapshots) > 1:
            snapshots.pop(0).discard()
        marked_df = annotate(
            marked_df,
            lambda windows=BenchmarkWindows(items, window): windows.mark,
            f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>",
            [to_valid_text(), col("spans"), col("item_ids")],
            shard_bytes,
        )
    return marked_df


def text_without_spans() -> Column:
    """Return the ``text`` column with the marked ``spans`` removed, preserving nulls."""
    starts = array_prepend(col("spans.end"), 0)
    ends = array_append(col("spans.start"), length("text").cast("long"))
    clean_parts = zip_with(
        starts, ends, lambda start, end: substring("text", start + 1, end - start)
    )
    return when(col("text").isNotNull(), array_join(clean_parts, ""))


class BenchmarkWindows:
    """Deduplicated benchmark windows, each mapped to the items that contain it."""

    def __init__(self, items: pa.Table, size: int):
        words = split_words(items["text"].combine_chunks())
        lengths = np.diff(words.offsets)
        window_counts = np.maximum(lengths - size + 1, lengths > 0)
        item_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        word_idx = concat_ranges(words.offsets[:-1], window_counts)[
            :, None
        ] + np.arange(size)
        in_bounds = np.arange(size) < lengths[item_idx, None]
        windows = np.where(in_bounds, np.pad(words.ids, (0, size))[word_idx], NO_SYMBOL)

        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].to_pylist()
        self._windows, window_ids = np.unique(windows, axis=0, return_inverse=True)
        sorted_window_ids, self._items = np.unique(
            np.stack([window_ids.ravel(), item_idx]), axis=1
        )
        self._first_item = sorted_window_ids.searchsorted(
            np.arange(len(self._windows) + 1)
        )

    def mark(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> tuple:
        """Merge a shard's matches with the spans and item IDs from earlier benchmark blocks."""
        words = split_words(texts)
        text_idx, first_word, window_ids = self._occurrences(words)
        lengths = (self._windows[window_ids] != NO_SYMBOL).sum(axis=1)

        prev_spans = spans.flatten()
        prev_text_idx = pc.list_parent_indices(spans).to_numpy()
        merged_spans, n_hit = _merge_spans(
            texts,
            words,
            np.append(text_idx, prev_text_idx),
            np.append(first_word, prev_spans.field("first_word").to_numpy()),
            np.append(lengths, prev_spans.field("n_words").to_numpy()),
        )
        return (
            np.diff(words.offsets),
            n_hit,
            merged_spans,
            self._add_items(item_ids, text_idx, window_ids),
        )

    def _occurrences(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset within that text and window ID of every match."""
        index = FMIndex(
            np.insert(
                words.ids + FIRST_WORD_SYMBOL, words.offsets[1:], DOCUMENT_SEPARATOR
            )
        )
        shard_word_ids = pc.index_in(self._vocabulary, words.vocabulary).fill_null(
            END - FIRST_WORD_SYMBOL
        )
        phrases = np.append(
            shard_word_ids.to_numpy() + FIRST_WORD_SYMBOL, np.int32(NO_SYMBOL)
        )[self._windows]
        in_vocab_windows = np.flatnonzero((phrases != END).all(axis=1))
        rows, counts = index.search(phrases[in_vocab_windows])
        positions = index.locate(concat_ranges(rows, counts))
        text_offsets = words.offsets + np.arange(len(words.offsets))
        text_idx = text_offsets.searchsorted(positions, "right") - 1
        return (
            text_idx,
            positions - text_offsets[text_idx],
            np.repeat(in_vocab_windows, counts),
        )

    def _add_items(
        self, prev_item_ids: pa.Array, text_idx: np.ndarray, window_ids: np.ndarray
    ) -> list[list[str]]:
        ids_by_text = [set(item_ids) for item_ids in prev_item_ids.to_pylist()]
        for row, window_id in set(zip(text_idx.tolist(), window_ids.tolist())):
            item_idx = self._items[
                self._first_item[window_id] : self._first_item[window_id + 1]
            ]
            ids_by_text[row].update(self._item_ids[i] for i in item_idx.tolist())
        return [sorted(item_ids - {None}) for item_ids in ids_by_text]


def _merge_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    text_idx: np.ndarray,
    first_word: np.ndarray,
    lengths: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Merge overlapping or adjacent spans and return each text's spans and matched word count."""
    # Leave a one-position gap after each text so that spans never merge across texts.
    span_starts = words.offsets[text_idx] + text_idx + first_word
    order = np.argsort(span_starts)
    span_starts, max_ends = span_starts[order], np.maximum.accumulate(
        (span_starts + lengths)[order]
    )
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = span_starts[1:] > max_ends[:-1]
    text_idx = text_idx[order][is_boundary[:-1]]
    first_word = first_word[order][is_boundary[:-1]]
    lengths = max_ends[is_boundary[1:]] - span_starts[is_boundary[:-1]]

    data, text_offsets = get_text_buffers(texts)
    word_idx = words.offsets[text_idx] + first_word
    byte_offsets = np.stack(
        [
            text_offsets[text_idx],
            words.begins[word_idx],
            words.ends[word_idx + lengths - 1],
        ]
    )
    text_start, start, end = byte_offsets - np.flatnonzero(
        data & 0xC0 == 0x80
    ).searchsorted(byte_offsets)
    spans = pa.StructArray.from_arrays(
        [first_word, lengths, start - text_start, end - text_start], SPAN_FIELDS
    )
    list_offsets = text_idx.searchsorted(np.arange(len(texts) + 1))
    return list_array(spans, list_offsets), np.diff(
        sizes_to_offsets(lengths)[list_offsets]
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark.select(
        col("item_id").cast("string"), to_valid_text().alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(",", "item_id", "text")))
    ).first()[0]
    n_blocks = (total_bytes or 0) // block_bytes + 1
    for block_idx in range(n_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()
