"""A text quality classifier using learned embeddings of hashed words and character n-grams.

Each document is represented by the mean of its feature embeddings and classified by a softmax layer
(Joulin et al., "Bag of tricks for efficient text classification", 2017). Tokenization splits on
whitespace only and preserves case, because stray symbols and all-caps text indicate low quality.
So does repetition, which mean pooling cannot capture, so a word that repeats one shortly before it
is replaced with a marker token.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aulario.llm.batches import (
    annotate,
    get_text_buffers,
    sizes_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from aulario.llm.training import collect_examples, sample_labelled_docs, softmax
from aulario.llm.words import (
    NON_WHITESPACE,
    GOLDEN_RATIO,
    TokenizedTexts,
    hash_words,
    splitmix64_mix,
    split_words,
)

BUCKETS = 2**18
VECTOR_SIZE = 8
NGRAM_SIZES = (2, 3, 4)

REPEAT_MARKER = b"<repeated word>"
REPEAT_DISTANCES = (1, 2)

# Chunk sizes: bytes per chunk of a long text, and characters per chunk when hashing n-grams.
STRETCH_BYTES = 2 * 2**20
LETTERS_AT_ONCE = 2**16

_SPACE = re.compile(rb"[\0- ]|\Z")


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket and a softmax output layer over the labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def embed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean feature embedding and the feature count of each text."""
        sums = np.zeros((len(texts), VECTOR_SIZE))
        feature_counts = np.zeros(len(texts), np.int64)
        for batch_slice in slice_by_bytes(texts, STRETCH_BYTES):
            for words in _iter_word_chunks(texts[batch_slice]):
                word_sums, features_per_word = self._sum_by_word(words.vocabulary)
                counts = np.diff(
                    sizes_to_offsets(features_per_word[words.ids])[words.offsets]
                )
                starts = words.offsets[:-1][counts > 0]
                sums[batch_slice][counts > 0] += np.add.reduceat(
                    word_sums.take(words.ids, 0), starts
                )
                feature_counts[batch_slice] += counts
        return sums / np.maximum(feature_counts, 1)[:, None], feature_counts

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the probability of label 1 for each text, or 0 for a text with no words."""
        embeddings, feature_counts = self.embed(texts)
        return [
            softmax(embeddings @ self.output + self.bias)[:, 1] * (feature_counts > 0)
        ]

    def _sum_by_word(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed feature embeddings and the feature count of each word."""
        sums = np.zeros((len(vocabulary), VECTOR_SIZE))
        counts = np.zeros(len(vocabulary), np.int64)
        for word_ids, buckets in _hash_subwords(vocabulary):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            vectors = self.vectors.take(buckets, 0)
            sums[word_ids[starts]] += np.add.reduceat(vectors, starts, dtype=float)
            counts[word_ids[starts]] += np.diff(starts, append=len(word_ids))
        return sums, counts


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4000,
    steps: int = 40_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the model to documents (``doc_id``, ``text``) and labels (``doc_id``, ``label``).

    Uses at most ``max_rows`` documents, each with all its features, and runs full epochs until at
    least ``steps`` steps are complete. Labels other than 0 and 1 and texts without words are
    ignored. If no examples remain, every text with words scores 0.5.
    """
    binary_labels = labels.withColumn("label", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    sample = collect_examples(
        sample_labelled_docs(docs, binary_labels, max_rows), "text"
    )
    examples = zip(
        _feature_frequencies(sample["text"].combine_chunks()),
        sample["label"].to_pylist(),
    )
    return _fit(
        [(*features, label) for features, label in examples if features], steps, seed
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a row's full ``text`` is of good quality.

    Null, empty or blank text scores 0. Duplicate rows are preserved, empty input gives empty
    output, and an existing ``score`` column is overwritten. Very long texts are processed in chunks
    split at word boundaries, so they need little memory beyond the text itself.
    """
    return annotate(docs, lambda: model.score, "score double")


def _iter_word_chunks(texts: pa.Array) -> Iterator[TokenizedTexts]:
    """Tokenize multiple texts as one batch, or a single text chunk by chunk."""
    if len(texts) > 1:
        yield _read_words(texts)
        return
    data = get_text_buffers(texts)[0]
    start = 0
    end = 0
    overlap = 0
    while end < len(data):
        end = _SPACE.search(data, end + STRETCH_BYTES).start()
        words = _read_words(pa.array([data[start:end].tobytes()]))
        yield words._replace(
            ids=words.ids[overlap:], offsets=words.offsets - [0, overlap]
        )
        # Overlap the next chunk with these words to detect repeats across the chunk boundary.
        tail_starts = words.begins[-max(REPEAT_DISTANCES) :]
        start = start + tail_starts[0] if len(tail_starts) else end
        overlap = len(tail_starts)


def _read_words(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, NON_WHITESPACE)
    positions = np.arange(len(words.ids)) - np.repeat(
        words.offsets[:-1], np.diff(words.offsets)
    )
    ids = words.ids.copy()
    for distance in REPEAT_DISTANCES:
        is_repeat = (words.ids == np.roll(words.ids, distance)) & (
            positions >= distance
        )
        ids[is_repeat] = len(words.vocabulary)
    marker = pa.array([REPEAT_MARKER], words.vocabulary.type)
    return words._replace(
        ids=ids, vocabulary=pa.concat_arrays([words.vocabulary, marker])
    )


def _hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash each word and its character n-grams, yielding aligned arrays of word ids and buckets."""
    space, separator = (pa.scalar(value, vocabulary.type) for value in (b" ", b""))
    padded = pc.binary_join_element_wise(space, vocabulary, space, separator).cast(
        pa.large_string()
    )
    text = str(get_text_buffers(padded)[0], "utf-8")
    offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    word_hashes = hash_words(vocabulary)
    max_ngram = max(NGRAM_SIZES)

    for start in range(0, len(text), LETTERS_AT_ONCE):
        positions = np.arange(start, min(start + LETTERS_AT_ONCE, len(text)))
        chunk = text[start : start + len(positions) + max_ngram].ljust(
            len(positions) + max_ngram
        )
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        word_ids = offsets.searchsorted(positions, "right") - 1
        hashes = [word_hashes[word_ids]]
        valid_masks = [positions == offsets[word_ids]]
        ngram_hashes = np.zeros(len(positions), np.uint64)
        for size in range(1, max_ngram + 1):
            ngram_hashes = (
                ngram_hashes + code_points[size - 1 :][: len(positions)]
            ) * GOLDEN_RATIO
            if size in NGRAM_SIZES:
                hashes.append(ngram_hashes)
                valid_masks.append(positions + size <= offsets[word_ids + 1])
        valid_indices = np.flatnonzero(np.column_stack(valid_masks))
        buckets = splitmix64_mix(
            np.column_stack(hashes).ravel()[valid_indices]
        ) % np.uint64(BUCKETS)
        yield word_ids[valid_indices // len(hashes)], buckets.astype(np.int32)


def _feature_frequencies(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """Yield each text's distinct buckets and relative frequencies, or None if it has no words."""
    for batch_slice in slice_by_bytes(texts, STRETCH_BYTES):
        words = _read_words(texts[batch_slice])
        feature_word_ids, buckets = map(
            np.concatenate, zip(*_hash_subwords(words.vocabulary))
        )
        starts = feature_word_ids.searchsorted(np.arange(len(words.vocabulary) + 1))
        for ids in np.split(words.ids, words.offsets[1:-1]):
            features = buckets[
                concat_ranges(starts[ids], starts[ids + 1] - starts[ids])
            ]
            unique_buckets, counts = np.unique(features, return_counts=True)
            yield (
                (unique_buckets, (counts / len(features)).astype(np.float32))
                if len(ids)
                else None
            )


def _fit(
    examples: list[tuple[np.ndarray, np.ndarray, int]], steps: int, seed: int
) -> QualityModel:
    """Train with SGD, one document per step, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS, VECTOR_SIZE), np.float32)
    output_weights = rng.normal(0, VECTOR_SIZE**-0.5, (VECTOR_SIZE, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    epochs = -(-steps // len(examples)) if examples else 0
    order = [idx for _ in range(epochs) for idx in rng.permutation(len(examples))]
    # Viewing each vector as a single element makes the write-back several times faster.
    row_dtype = np.dtype((np.void, vectors[0].nbytes))
    for step, idx in enumerate(order):
        buckets, frequencies, label = examples[idx]
        feature_vectors = vectors.take(buckets, 0)
        embedding = frequencies @ feature_vectors
        error = softmax(embedding @ output_weights + bias)
        error[label] -= 1
        error *= 1 - step / len(order)
        # Mean pooling scales down each vector's gradient, so use a higher learning rate.
        feature_vectors -= np.dot(
            frequencies[:, None], 20 * (output_weights @ error)[None]
        )
        vectors.view(row_dtype).put(buckets, feature_vectors.view(row_dtype))
        output_weights -= 0.01 * np.outer(embedding, error)
        bias -= 0.05 * error
    return QualityModel(vectors, output_weights, bias)
