"""Shared classifier utilities: bounded sampling of labelled documents, and softmax."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, lit, struct, xxhash64

from aulario.llm.batches import to_valid_text

MAX_LABELS = 1000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a stratified sample of up to ``max_rows`` ids.

    Each label gets an equal quota, filled in order of the id's hash, so the sample is independent
    of partitioning. Only the ids are sampled and then broadcast, which avoids shuffling the text.
    Null ids and null labels are excluded.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    counts = _count_labels(labels)
    quota = max_rows // max(len(counts), 1)
    id_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    if counts:
        # Prefilter by hash to about twice the quota; the exact limit is applied on the driver.
        count_map = create_map(*(lit(value) for row in counts for value in row))
        valid_labels = valid_labels.where(
            id_hash * count_map[col("label")] <= 2 * quota + 100
        )
    candidates = (
        valid_labels.distinct()
        .withColumn("draw", id_hash)
        .toArrow()
        .sort_by("doc_id")
        .sort_by("draw")
    )
    within_quota = candidates.to_pandas().groupby("label").cumcount().to_numpy() < quota
    ids = candidates.filter(within_quota).drop_columns("draw")
    ids_df = docs.sparkSession.createDataFrame(ids, valid_labels.schema)
    return docs.select("doc_id", to_valid_text().alias("text")).join(
        broadcast(ids_df), "doc_id"
    )


def sampling_rates(labels: DataFrame, max_rows: int) -> dict[int | str, float]:
    """Return the fraction of each label's rows that ``sample_labelled_docs`` selects."""
    counts = _count_labels(labels)
    return {label: min(1.0, max_rows // len(counts) / count) for label, count in counts}


def collect_examples(sample: DataFrame, *features: str) -> pa.Table:
    """Collect a sample's labels and features, deduplicated and sorted by ``doc_id``."""
    examples = sample.groupBy("doc_id").agg(
        F.min(struct("label", *features)).alias("example")
    )
    return examples.select("doc_id", "example.*").toArrow().sort_by("doc_id")


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _count_labels(labels: DataFrame) -> list[Row]:
    valid_labels = labels.select("doc_id", "label").dropna()
    counts = valid_labels.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can tell at most {MAX_LABELS} labels apart")
    return counts
