"""Incremental token counting that handles edits without re-encoding the whole document.

Each document has a segment tree. Its leaves are short runs of complete pre-tokens, and every node
stores the character and token counts of its subtree. An edit locates the affected leaves by
character count, re-encodes only those, and propagates the new counts up to the root.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from aulario.llm.batches import (
    Kernel,
    annotate,
    binary_array,
    get_text_buffers,
    list_array,
    sizes_to_offsets,
    to_valid_text,
    flatten_list_array,
)
from aulario.llm.byte_pairs import Encoder, find_segment_offsets

SEGMENTS_PER_LEAF = 8

# Insertions can grow leaves to this size before they are split.
MAX_SEGMENTS_PER_LEAF = 4 * SEGMENTS_PER_LEAF

# A pre-token never spans a transition from non-whitespace to whitespace.
SEGMENT_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")

CHARS, TOKENS = 0, 1


class TokenTree:
    """A segment tree of (character, token) counts in binary heap layout.

    Node 1 is the root, and the second half of the array holds the leaves.
    """

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "TokenTree":
        """Build a tree from ``leaves``, padding with empty leaves to a power of two."""
        width = 1 << (max(len(leaves), 1) - 1).bit_length()
        nodes = np.zeros((2 * width, 2), np.int32)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            level = nodes[width : 2 * width]
            nodes[width // 2 : width] = level[::2] + level[1::2]
            width //= 2
        return cls(nodes)

    @property
    def tokens(self) -> int:
        """The total token count of the text."""
        return int(self.nodes[1, TOKENS])

    def edit(
        self, text: str, start: int, stop: int, replacement: str, encoder: Encoder
    ) -> tuple[str, int]:
        """Replace ``text[start:stop]`` and return the new text and re-encoded character count.

        The re-encoded region includes a character beyond the edit on each side. The characters
        around its two boundaries are therefore unchanged, so both remain valid split points.
        """
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, region_end = self._leaf_at(min(stop, len(text) - 1))
        region_end += int(self.nodes[last_leaf, CHARS])
        region = text[region_start:start] + replacement + text[stop:region_end]

        segments, n_leaves = SEGMENT_BOUNDARY.split(region), last_leaf + 1 - first_leaf
        if len(segments) > n_leaves * MAX_SEGMENTS_PER_LEAF:
            n_leaves = -(-len(segments) // SEGMENTS_PER_LEAF)
        bounds = (len(segments) * leaf // n_leaves for leaf in range(n_leaves + 1))
        leaf_texts = ["".join(segments[left:right]) for left, right in pairwise(bounds)]
        self._replace_leaves(
            first_leaf,
            last_leaf,
            list(zip(map(len, leaf_texts), encoder.count(leaf_texts))),
        )
        return text[:region_start] + region + text[region_end:], len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing a character position."""
        char_counts = self.nodes[:, CHARS]
        node = 1
        offset = 0
        while 2 * node < len(char_counts):
            node *= 2
            if position >= offset + char_counts.item(node) and char_counts.item(
                node + 1
            ):
                offset += char_counts.item(node)
                node += 1
        return node, offset

    def _replace_leaves(
        self, first: int, last: int, leaves: list[tuple[int, int]]
    ) -> None:
        nodes = self.nodes
        if len(leaves) != last + 1 - first:
            all_leaves = np.concatenate(
                [nodes[len(nodes) // 2 : first], leaves, nodes[last + 1 :]]
            )
            self.nodes = TokenTree.over(all_leaves[all_leaves[:, CHARS] > 0]).nodes
            return
        ancestor_shifts = np.arange(first.bit_length())
        for leaf, counts in enumerate(leaves, first):
            nodes[leaf >> ancestor_shifts] += counts - nodes[leaf]


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_tokens`` for each full ``text``, and the ``token_tree`` that ``apply_edits`` reuses.

    Null or empty text has no tokens. Duplicate rows are preserved, empty input gives empty output,
    and existing columns with the same names are overwritten. A very long text needs about 16 times
    its size in memory.
    """

    def make_kernel() -> Kernel:
        encoder = Encoder(vocabulary)
        return lambda texts: _serialize_trees(list(_build_trees(texts, encoder)))

    return annotate(docs, make_kernel, "n_tokens long, token_tree array<int>")


def apply_edits(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Apply each row's ``edits``, updating ``text``, ``n_tokens`` and ``token_tree``.

    An edit is a struct of ``start``, ``length`` and ``replacement``. Offsets are zero-based
    character positions in the text after all preceding edits, and are clamped to its bounds.
    ``n_tokens_before`` is the token count before editing, and ``n_recoded`` is the number of
    characters re-encoded for the edits.

    The tree is built first if it is missing, null or does not match the text length. A null text or
    replacement is treated as empty, a null length as 0, and a null list, edit or start as a no-op.
    Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """

    def make_kernel() -> Kernel:
        encoder = Encoder(vocabulary)

        def edit_batch(
            texts: pa.Array, serialized_trees: pa.Array, edits: pa.Array
        ) -> list:
            trees = _restore_or_build_trees(texts, serialized_trees, encoder)
            n_tokens_before = [tree.tokens for tree in trees]
            rows = zip(texts.to_pylist(), trees, edits.to_pylist())
            edited_texts, n_recoded = zip(
                *(_apply_text_edits(*row, encoder) for row in rows)
            )
            return [edited_texts, *_serialize_trees(trees), n_tokens_before, n_recoded]

        return edit_batch

    has_trees = ("token_tree", "array<int>") in docs.dtypes
    stored_trees = col("token_tree") if has_trees else lit(None).cast("array<int>")
    return annotate(
        docs,
        make_kernel,
        "text string, n_tokens long, token_tree array<int>, n_tokens_before long, n_recoded long",
        [to_valid_text(), stored_trees, col("edits")],
    )


def _build_trees(texts: pa.Array, encoder: Encoder) -> Iterator[TokenTree]:
    data, text_offsets = get_text_buffers(texts)
    segment_offsets = find_segment_offsets(data, text_offsets)
    char_offsets = segment_offsets - np.flatnonzero(data & 0xC0 == 0x80).searchsorted(
        segment_offsets
    )
    token_offsets = sizes_to_offsets(
        encoder.count_segments(binary_array(data, segment_offsets))
    )
    prefix_sums = np.column_stack([char_offsets, token_offsets])
    for first, last in pairwise(segment_offsets.searchsorted(text_offsets).tolist()):
        leaf_bounds = np.concatenate(
            [prefix_sums[first:last:SEGMENTS_PER_LEAF], prefix_sums[last : last + 1]]
        )
        yield TokenTree.over(leaf_bounds[1:] - leaf_bounds[:-1])


def _restore_or_build_trees(
    texts: pa.Array, serialized_trees: pa.Array, encoder: Encoder
) -> list[TokenTree]:
    """Deserialize each text's tree, rebuilding it if it is missing or its text length differs."""
    values, offsets = flatten_list_array(serialized_trees.fill_null([]))
    heaps = np.split(values.reshape(-1, 2).copy(), offsets[1:-1] // 2)
    lengths = pc.utf8_length(texts).to_pylist()
    stale_mask = [
        len(heap) < 2 or heap.item(1, CHARS) != length
        for heap, length in zip(heaps, lengths)
    ]
    rebuilt = _build_trees(texts.filter(stale_mask), encoder)
    return [
        next(rebuilt) if is_stale else TokenTree(heap)
        for heap, is_stale in zip(heaps, stale_mask)
    ]


def _apply_text_edits(
    text: str, tree: TokenTree, edits: list | None, encoder: Encoder
) -> tuple[str, int]:
    n_recoded = 0
    for edit in edits or ():
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            stop = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
            text, region_length = tree.edit(
                text, start, stop, edit["replacement"] or "", encoder
            )
            n_recoded += region_length
    return text, n_recoded


def _serialize_trees(trees: list[TokenTree]) -> list:
    nodes = np.concatenate([tree.nodes for tree in trees]).ravel()
    offsets = sizes_to_offsets([tree.nodes.size for tree in trees])
    return [[tree.tokens for tree in trees], list_array(nodes, offsets)]
