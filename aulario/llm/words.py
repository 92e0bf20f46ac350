"""Tokenize a batch of texts into word ids without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from aulario.llm.batches import binary_array, get_text_buffers, sizes_to_offsets

# Byte translation tables. Bytes mapped to zero are word delimiters.
LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
NON_WHITESPACE = bytes(byte if byte > 32 else 0 for byte in range(256))

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        ids: Vocabulary index of each word.
        offsets: Start offset of each text in ``ids``, followed by the end offset of the last text.
        vocabulary: The distinct words, as bytes.
        begins: Start byte offset of each word in the concatenated texts.
        ends: Exclusive end byte offset of each word.
    """

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    begins: np.ndarray
    ends: np.ndarray


def split_words(
    texts: pa.Array, alphabet: bytes = LETTERS_AND_DIGITS
) -> TokenizedTexts:
    """Tokenize texts. By default, split on non-alphanumeric ASCII characters and lowercase A-Z."""
    data, offsets = get_text_buffers(texts)
    normalized = data.tobytes().translate(alphabet)
    in_word = np.frombuffer(normalized, np.uint8) != 0
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    begins = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    words = binary_array(
        normalized.translate(None, b"\0"), sizes_to_offsets(ends - begins)
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        begins.searchsorted(offsets),
        encoded.dictionary,
        begins,
        ends,
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with pseudorandom output."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
