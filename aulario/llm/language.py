"""Language identification with a small byte-level convolutional neural network (CNN).

Each text is lowercased and split into fixed-length windows. The network embeds each byte, applies
convolution filters of several widths, max-pools each filter over the window, and converts the
result to probabilities with a softmax layer (Kim, "Convolutional neural networks for sentence
classification", 2014). A document's probabilities are averaged over all its windows.

Softmax always predicts a known language, even for out-of-distribution input. The model therefore
also records the byte trigrams in its training data and reports each text's trigram coverage.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from aulario.llm.batches import (
    annotate,
    get_text_buffers,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from aulario.llm.training import collect_examples, sample_labelled_docs, softmax

UNDETERMINED = "und"

FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

# Adjacent windows overlap just enough for every filter to be applied at every byte.
STRIDE = 96
WINDOW = STRIDE + MAX_FILTER_WIDTH - 1
WINDOWS_PER_BATCH = 64

# A byte trigram counts as known if it exceeds this frequency in any language's training text.
MIN_TRIGRAM_FREQUENCY = 1e-5
TRIGRAM_BITS = 20


@dataclass
class LanguageModel:
    """CNN weights. All filters are stored in one matrix, with narrower filters zero-padded."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    familiar: np.ndarray = field(
        default_factory=lambda: np.zeros(2**TRIGRAM_BITS, bool)
    )

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters, in the same order as ``gradients``."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of language probabilities per window."""
        _, feature_maps = self._convolve(windows)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        return softmax(hidden @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, backpropagating through max-pooled positions."""
        patches, feature_maps = self._convolve(windows)
        rows = np.arange(len(windows))
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        d_logits = softmax(hidden @ self.output + self.output_bias)
        d_logits[rows, targets] -= 1
        d_logits /= len(windows)

        d_hidden = (d_logits @ self.output.T) * (hidden > 0)
        max_patches = patches[feature_maps.argmax(axis=0), rows[:, None]]
        embedded = self.embedding[max_patches].reshape(*d_hidden.shape, -1)
        d_filters = np.einsum("wf,wfk->kf", d_hidden, embedded) * _filter_mask()
        d_bytes = (d_hidden[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.stack(
            [np.bincount(max_patches.ravel(), g, 256) for g in d_bytes.T], 1
        )
        return [
            d_embedding,
            d_filters,
            d_hidden.sum(0),
            hidden.T @ d_logits,
            d_logits.sum(0),
        ]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, its probability, and the trigram coverage."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        windows, lengths, offsets = _split_into_windows(texts)
        scores = np.zeros((len(windows), len(self.languages)))
        counts = np.zeros((len(windows), 2))
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            scores[batch] = self.probabilities(windows[batch]) * lengths[batch, None]
            trigrams, valid = _hash_trigrams(windows[batch])
            counts[batch] = (
                np.stack([self.familiar.take(trigrams) & valid, valid]).sum(axis=2).T
            )
        totals = np.add.reduceat(scores, offsets[:-1])
        known_trigrams, total_trigrams = np.add.reduceat(counts, offsets[:-1]).T
        has_letter = _has_letter(texts)
        return (
            np.where(
                has_letter,
                np.array(self.languages)[totals.argmax(axis=1)],
                UNDETERMINED,
            ),
            np.where(has_letter, totals.max(axis=1) / totals.sum(axis=1), 0.0),
            np.where(has_letter, (known_trigrams + 1) / (total_trigrams + 1), 0.0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and feature maps, both indexed by (position, window)."""
        patches = sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0)
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return patches, (embedded @ self.filters).reshape(STRIDE, len(windows), -1)


def train_language_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 3000,
    steps: int = 1200,
    seed: int = 0,
) -> LanguageModel:
    """Train the model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``label``).

    Uses at most ``max_rows`` documents, without truncation. Training runs full epochs over their
    windows until at least ``steps`` steps are complete. Null labels and texts with no letters are
    skipped; if no examples remain, the model has no languages.
    """
    examples = collect_examples(sample_labelled_docs(docs, labels, max_rows), "text")
    examples = examples.filter(_has_letter(examples["text"]))
    languages, targets = np.unique(
        examples["label"].to_numpy().astype(str), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    model = _init_model(languages.tolist(), rng)
    windows, _, offsets = _split_into_windows(examples["text"].combine_chunks())
    targets = targets[offsets_to_segment_ids(offsets)]
    for language_id in range(len(languages)):
        trigrams, valid = _hash_trigrams(windows[targets == language_id])
        counts = np.bincount(trigrams[valid], minlength=len(model.familiar))
        model.familiar |= counts > MIN_TRIGRAM_FREQUENCY * counts.sum()
    if len(languages) > 1:
        _fit(model, windows, targets, steps, rng)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from each row's full ``text``.

    ``familiarity`` is near 1 for text similar to the training data and near 0 for an unseen script.
    Texts that are null, empty or have no letters get ``und`` with zero scores, as do all texts if
    the model has no languages. Ties are broken by language sort order. Duplicate rows are kept,
    empty input gives empty output, and existing columns with the output names are overwritten. A
    very long text needs about five times its size in memory.
    """
    output_schema = "lang_pred string, score double, familiarity double"
    return annotate(docs, lambda: model.predict, output_schema)


def _hash_trigrams(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte trigram hash at each position and a mask excluding padding and digits."""
    codes = windows.astype(np.uint32)
    valid = (windows > 0) & (windows - np.uint8(ord("0")) > 9)
    first, second, third = (np.s_[:, i : i + STRIDE] for i in range(3))
    hashes = (codes[first] << 16 | codes[second] << 8 | codes[third]) * np.uint32(
        0x9E3779B1
    )
    return hashes >> 32 - TRIGRAM_BITS, valid[first] & valid[second] & valid[third]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded windows, their non-overlapping byte counts, and per-text offsets."""
    # A leading space gives the first word a word boundary and ensures every text has a window.
    data, bounds = get_text_buffers(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    offsets = sizes_to_offsets(-(-np.diff(bounds) // STRIDE))
    text_ids = offsets_to_segment_ids(offsets)
    starts = bounds[text_ids] + (np.arange(len(text_ids)) - offsets[text_ids]) * STRIDE
    remaining_bytes = bounds[text_ids + 1] - starts
    windows = sliding_window_view(np.pad(data, (0, WINDOW)), WINDOW)[starts]
    windows[np.arange(WINDOW) >= remaining_bytes[:, None]] = 0
    return windows, np.minimum(remaining_bytes, STRIDE), offsets


def _filter_mask() -> np.ndarray:
    positions = np.repeat(np.arange(MAX_FILTER_WIDTH), EMBEDDING_SIZE)
    return positions[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)


def _init_model(languages: list[str], rng: np.random.Generator) -> LanguageModel:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    mask = _filter_mask()
    return LanguageModel(
        languages,
        embedding=init_weights(0.3, 256, EMBEDDING_SIZE),
        filters=init_weights(0.2, *mask.shape) * mask,
        filter_bias=init_weights(0, mask.shape[1]),
        output=init_weights(0.1, mask.shape[1], len(languages)),
        output_bias=init_weights(0, len(languages)),
    )


def _fit(
    model: LanguageModel,
    windows: np.ndarray,
    targets: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Run Adam with learning rate decay, truncating about half the windows to mimic short texts."""
    moments1 = [np.zeros_like(param) for param in model.parameters()]
    moments2 = [np.zeros_like(param) for param in model.parameters()]
    epochs = -(-steps * WINDOWS_PER_BATCH // len(windows))
    order = np.concatenate([rng.permutation(len(windows)) for _ in range(epochs)])
    steps = -(-len(order) // WINDOWS_PER_BATCH)
    for step, batch in enumerate(np.array_split(order, steps), 1):
        mask = np.arange(WINDOW) < rng.integers(
            MAX_FILTER_WIDTH, 2 * WINDOW, size=(len(batch), 1)
        )
        gradients = model.gradients(windows[batch] * mask, targets[batch])
        lr = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            model.parameters(), gradients, moments1, moments2
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
