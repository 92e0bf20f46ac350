"""Batched byte-level BPE tokenization that encodes each distinct segment only once.

A segment is a sequence of whole pre-tokens. Merges never cross pre-token boundaries, so a text's
token IDs are the concatenation of its segments' token IDs.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from aulario.llm.batches import (
    binary_array,
    get_text_buffers,
    sizes_to_offsets,
    concat_ranges,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

REMEMBERED_BYTES = 3 * 2**20
SEGMENTS_PER_CALL = 256

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def read_vocabulary(path: str | None = None) -> str:
    """Read and validate a byte-level BPE tokenizer's JSON, by default from ``TOKENIZER_DIR``.

    The file is read on the driver and its contents are shipped with the tasks.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    tokenizer_json = file.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    may_cross_segments = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )
    is_plain = (
        required_settings.items() <= (config["pre_tokenizer"] or {}).items()
        and not config["normalizer"]
    )
    if may_cross_segments or not is_plain or "merges" not in config["model"]:
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class Encoder:
    """A per-task tokenizer that caches the token IDs of previously seen segments."""

    def __init__(self, vocabulary: str):
        # Disable tokenizer parallelism by default, since each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, token_to_id = _load_tokenizer(vocabulary)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(
            max(*token_to_id.values(), *added_tokens) + 1, np.int64
        )
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        data, text_offsets = get_text_buffers(texts)
        boundaries = find_segment_offsets(data, text_offsets)
        starts, counts = self._look_up(binary_array(data, boundaries))
        return (
            self._ids[concat_ranges(starts, counts)],
            sizes_to_offsets(counts)[boundaries.searchsorted(text_offsets)],
        )

    def count_segments(self, segments: pa.Array) -> np.ndarray:
        """Return the token count of each segment."""
        return self._look_up(segments)[1]

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text. Intended for a few short texts."""
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's cache offset and token count, encoding any cache misses."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._forget()
        encoded = segments.dictionary_encode()
        combined = pa.concat_arrays(
            [self._known, encoded.dictionary]
        ).dictionary_encode()
        cache_idx = combined.indices.to_numpy()[len(self._known) :]
        token_ids, counts = self._encode_segments(
            combined.dictionary[len(self._known) :]
        )
        self._known = combined.dictionary
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(counts))
        self._ids = np.append(self._ids, token_ids)
        starts = self._starts[cache_idx]
        dict_idx = encoded.indices.to_numpy()
        return starts.take(dict_idx), (self._starts[cache_idx + 1] - starts).take(
            dict_idx
        )

    def _encode_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments, concatenating them at pre-token boundaries to reduce tokenizer calls."""
        data, offsets = get_text_buffers(segments)
        split_mask = ~_pretoken_boundary_mask(data)[offsets]
        split_mask[::SEGMENTS_PER_CALL] = True
        token_ids = []
        for chunk in (
            binary_array(data, offsets[split_mask]).cast(pa.large_string()).to_pylist()
        ):
            token_ids += self._tokenizer.encode_batch_fast(
                [chunk], add_special_tokens=False
            )[0].ids
        token_ids = np.array(token_ids, np.uint32)
        return token_ids, np.diff(
            sizes_to_offsets(self._token_bytes[token_ids]).searchsorted(offsets)
        )


def find_segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the segments in a buffer of concatenated texts."""
    is_boundary = _pretoken_boundary_mask(data)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _load_tokenizer(tokenizer_json: str) -> tuple[Tokenizer, dict[str, int]]:
    """Build a tokenizer from its JSON definition and return it with its vocabulary.

    The merges are loaded separately. Having the tokenizer parse them from JSON would use several
    times its steady-state memory, which the process would never reclaim.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    stub_config = config | {"model": model | {"vocab": added_tokens, "merges": []}}
    tokenizer = Tokenizer.from_str(json.dumps(stub_config))
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    options = {name: value for name, value in model.items() if value and name != "type"}
    tokenizer.model = BPE(**options | {"merges": list(map(tuple, merge_pairs))})
    return tokenizer, model["vocab"]


def _pretoken_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets that are pre-token boundaries regardless of wider context.

    These occur where whitespace begins, and where a period or comma follows a letter in a-z.
    """
    before, after = data[:-1], data[1:]
    follows_non_space = before > ord(" ")
    for byte in WIDE_SPACE_BYTES:
        follows_non_space[1:] &= (before[:-1] != byte) | (before[1:] < 0x80)
    is_space = (after == ord(" ")) | (after == ord("\n"))
    is_punct = (after == ord(".")) | (after == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space & follows_non_space | is_punct & (
        before >= ord("a")
    ) & (before <= ord("z"))
    return is_boundary
