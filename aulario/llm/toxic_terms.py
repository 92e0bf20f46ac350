"""Learn a toxicity lexicon from documents labelled toxic or clean."""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    min_by,
    struct,
    substring,
    translate,
    when,
)

from aulario.llm.batches import (
    Kernel,
    annotate,
    offsets_to_segment_ids,
    flatten_list_array,
)
from aulario.llm.near_duplicates import near_duplicate_classes
from aulario.llm.toxicity import CharFoldingTable, Lexicon, Matcher, compute_hit_density
from aulario.llm.training import collect_examples, sample_labelled_docs, sampling_rates
from aulario.operators.joins import semi_join, lookup_join
from aulario.sources.scratch import Snapshot

STEM_LENGTHS = range(4, 10)

# Minimum ratio of a candidate term's frequency in toxic text to its frequency in clean text.
MIN_RATE_RATIO = 12

# Minimum support (toxic document count) and mean attribution per document to keep a term.
MIN_DOCUMENTS = 2
MIN_ATTRIBUTION = 0.02
ATTRIBUTION_PASSES = 3

# The whole lexicon is sent to every task, so larger lexicons are rejected.
MAX_LEXICON_SIZE = 200_000


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon | None = None,
    *,
    max_rows: int = 100_000,
    max_terms: int | None = None,
) -> Lexicon:
    """Extend a lexicon from documents (``doc_id``, ``text``) and labels (``doc_id``, ``label``).

    Samples at most ``max_rows`` documents and removes exact and near duplicates within each label.
    Words and stems associated with label 1 become candidates, and those that merely co-occur with
    stronger terms are dropped. All remaining terms are learned, or the top ``max_terms`` if set.
    Learning more than ``MAX_LEXICON_SIZE`` terms raises an error.

    The score curve is calibrated to the full label distribution, regardless of the sample's class
    balance. Base term weights never decrease. Labels other than 0 and 1 are ignored; if either
    class is missing, the base lexicon is returned unchanged.
    """
    binary_labels = labels.withColumn("label", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    raw_sample = Snapshot(sample_labelled_docs(docs, binary_labels, max_rows))
    deduped_ids = Snapshot(_deduplicate_sample(raw_sample.rows))
    # Safe to broadcast: there are at most max_rows ids.
    sample = raw_sample.rows.join(
        broadcast(deduped_ids.rows), ["doc_id", "label"], "left_semi"
    )
    if not deduped_ids.rows.filter("rows > 1").isEmpty():
        sample = sample.distinct()
    lexicon = _fitted(
        sample, base or Lexicon(), sampling_rates(binary_labels, max_rows), max_terms
    )
    raw_sample.discard()
    deduped_ids.discard()
    return lexicon


def _fitted(
    sample: DataFrame, base: Lexicon, rates: dict[int, float], max_terms: int | None
) -> Lexicon:
    candidates = _find_candidate_terms(sample)
    if candidates is None:
        return base

    top_terms = _select_terms_by_attribution(
        sample.filter("label = 1"), candidates.rows, base, max_terms
    )
    candidates.discard()
    new_weights = {
        term: max(weight, base.terms.get(term, 0)) for term, weight in top_terms
    }
    lexicon = replace(base, terms={**base.terms, **new_weights})
    hits = annotate(
        sample,
        lambda: _make_hit_counter(lexicon),
        "terms array<int>, counts array<int>, n_words long",
    )
    examples = collect_examples(hits, "terms", "counts", "n_words")
    term_ids, offsets = flatten_list_array(examples["terms"])
    row_ids = offsets_to_segment_ids(offsets)
    is_toxic = examples["label"].to_numpy() == 1

    weights = np.array(list(lexicon.terms.values()))
    totals = np.bincount(
        row_ids,
        weights[term_ids] * flatten_list_array(examples["counts"])[0],
        len(is_toxic),
    )
    midpoint, slope = _fit_logistic_curve(
        compute_hit_density(totals, examples["n_words"].to_numpy()), is_toxic, base
    )
    # Unequal sampling rates shift the log odds by a constant but do not affect the slope.
    midpoint += math.log(rates[1] / rates[0]) / slope
    return replace(lexicon, midpoint=midpoint, slope=slope)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Return the lowest ``doc_id`` per near-duplicate class and ``label``, with its row count."""
    row_counts = sample.groupBy("doc_id", "label").agg(count("*").alias("rows"))
    return (
        lookup_join(row_counts, near_duplicate_classes(sample), ["doc_id"], "inner")
        .groupBy("class_id", "label")
        .agg(F.min("doc_id").alias("doc_id"), min_by("rows", "doc_id").alias("rows"))
        .drop("class_id")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each normalized word, per batch."""
    folding = CharFoldingTable()
    for batch in batches:
        counters = (Counter(), Counter())
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            counters[label].update(set(folding.words(text.as_py())))
        for label, counter in enumerate(counters):
            counts = np.fromiter(counter.values(), np.int64, len(counter))
            columns = [
                pa.array(list(counter), pa.string()),
                counts * label,
                counts * (1 - label),
            ]
            yield pa.record_batch(columns, ["word", "toxic", "clean"])


def _expand_to_terms(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per matching ``term``: the word itself and its stems."""
    stems = [
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in STEM_LENGTHS
    ]
    terms = explode(array(col("word"), *stems))
    return words.withColumn("term", terms).filter(col("term").isNotNull())


def _term_sort_order() -> list[Column]:
    """Return sort keys for descending ``evidence``, with the most specific term first on ties."""
    return [desc("evidence"), col("term").endswith("*"), desc("term")]


def _find_candidate_terms(sample: DataFrame) -> Snapshot | None:
    """Return non-overlapping terms associated with toxic text, or None if there are none.

    Each ``term`` has a ``weight`` (its precision) and ``evidence`` (a log-likelihood ratio).
    """
    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    partial_counts = sample.select("text", "label").mapInArrow(
        _count_words, "word string, toxic long, clean long"
    )
    word_counts = Snapshot(partial_counts.groupBy("word").agg(*sums))
    total_toxic, total_clean = word_counts.rows.agg(*sums).first()
    if not total_toxic or not total_clean:
        word_counts.discard()
        return None

    toxic, clean = col("toxic"), col("clean")
    rate_ratio = (toxic / total_toxic) / ((clean + 1) / total_clean)
    expected = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = toxic * log(
        toxic / (toxic + clean) / expected
    ) + clean * log(greatest(clean, lit(1)) / (toxic + clean) / (1 - expected))
    scored_terms = (
        _expand_to_terms(word_counts.rows)
        .groupBy("term")
        .agg(*sums)
        .filter((toxic >= MIN_DOCUMENTS) & (rate_ratio >= MIN_RATE_RATIO))
        .select(
            substring("term", 1, STEM_LENGTHS[0]).alias("root"),
            "term",
            (rate_ratio / (rate_ratio + MIN_RATE_RATIO)).alias("weight"),
            log_likelihood_ratio.alias("evidence"),
        )
    )
    candidates = Snapshot(
        scored_terms.repartition("root")
        .sortWithinPartitions("root", *_term_sort_order())
        .mapInArrow(_drop_overlapping_terms, scored_terms.schema)
        .drop("root")
    )
    word_counts.discard()
    if candidates.rows.isEmpty():
        candidates.discard()
        return None
    return candidates


def _drop_overlapping_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop terms that overlap a higher-ranked term by prefix. Overlapping terms share a root."""
    current_root = None
    selected = set()
    blocked_stems = set()
    for batch in batches:
        keep_mask = []
        for root, term in zip(batch["root"].to_pylist(), batch["term"].to_pylist()):
            if root != current_root:
                current_root = root
                selected = set()
                blocked_stems = set()
            stems = {f"{term.rstrip('*')[:length]}*" for length in STEM_LENGTHS}
            keep_mask.append(term not in blocked_stems and stems.isdisjoint(selected))
            if keep_mask[-1]:
                selected.add(term)
                blocked_stems |= stems
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def _make_hit_counter(lexicon: Lexicon) -> Kernel:
    matcher = Matcher(lexicon)
    term_to_id = {term: i for i, term in enumerate(lexicon.terms)}

    def count_hits(texts: pa.Array) -> tuple:
        _, word_counts, hits = matcher.score(texts)
        counters = [Counter(map(term_to_id.get, terms)) for terms in hits]
        return (
            [list(c) for c in counters],
            [list(c.values()) for c in counters],
            word_counts,
        )

    return count_hits


def _match_document_terms(
    docs: DataFrame, candidates: DataFrame, base: Lexicon
) -> DataFrame:
    """Return distinct (``doc_id``, ``term``) matches for the base and candidate terms combined.

    Each document is joined to the candidates that could match its words, so no task needs them all.
    """

    def extract_distinct_words(texts: pa.Array) -> list[list]:
        folding = CharFoldingTable()
        return [[list(set(folding.words(text))) for text in texts.to_pylist()]]

    def match_terms(texts: pa.Array, candidate_lists: pa.Array) -> list[list]:
        pairs = zip(
            *(column.to_pylist() for column in candidate_lists.flatten().flatten())
        )
        new_weights = {
            term: max(weight, base.terms.get(term, 0)) for term, weight in sorted(pairs)
        }
        matcher = Matcher(replace(base, terms={**base.terms, **new_weights}))
        return [[list(set(matcher.hits(text)[0])) for text in texts.to_pylist()]]

    # Normalize the join key, since the matcher accepts "i" in the text for "l" in the term.
    join_key = translate("term", "l", "i").alias("spelling")
    words = annotate(
        docs, lambda: extract_distinct_words, "words array<string>"
    ).select("doc_id", explode("words").alias("word"))
    term_lookup = candidates.select(join_key, struct("term", "weight").alias("offer"))
    doc_candidates = (
        lookup_join(
            _expand_to_terms(words).select("doc_id", join_key),
            term_lookup,
            ["spelling"],
            "inner",
        )
        .groupBy("doc_id")
        .agg(collect_set("offer").alias("offers"))
    )
    inputs = [col("text"), col("offers")]
    matches = annotate(
        lookup_join(docs, doc_candidates, ["doc_id"]),
        lambda: match_terms,
        "terms array<string>",
        inputs,
    )
    return matches.select("doc_id", explode("terms").alias("term")).distinct()


def _select_terms_by_attribution(
    toxic_docs: DataFrame, candidates: DataFrame, base: Lexicon, max_terms: int | None
) -> list[tuple[str, float]]:
    """Return (term, weight) for candidates with enough support and attribution, best first.

    Each document splits one unit of attribution among its terms, in proportion to their totals
    from the previous pass. Harmless words from a passage quoted in many toxic documents quickly
    converge to zero.
    """
    doc_terms = Snapshot(_match_document_terms(toxic_docs, candidates, base))
    share = col("blame") / F.sum("blame").over(Window.partitionBy("doc_id"))
    attribution = doc_terms.rows.select("term", lit(1.0).alias("blame")).distinct()
    for _ in range(ATTRIBUTION_PASSES):
        attribution = (
            lookup_join(doc_terms.rows, attribution, ["term"], "inner")
            .select("term", share.alias("share"))
            .groupBy("term")
            .agg(F.sum("share").alias("blame"), count("*").alias("support"))
        )
    # Round so that floating-point summation order does not affect terms at the threshold.
    mean_share = F.round(col("blame") / col("support"), 12)
    eligible = attribution.filter(
        (col("support") >= MIN_DOCUMENTS) & (mean_share >= MIN_ATTRIBUTION)
    )
    ranked = semi_join(candidates, eligible, ["term"]).orderBy(*_term_sort_order())
    top_terms = ranked.limit(MAX_LEXICON_SIZE + 1).collect()[:max_terms]
    doc_terms.discard()
    if len(top_terms) > MAX_LEXICON_SIZE:
        raise ValueError(
            f"the labels give more than {MAX_LEXICON_SIZE} terms; choose max_terms"
        )
    return [(row.term, row.weight) for row in top_terms]


def _fit_logistic_curve(
    densities: np.ndarray, is_toxic: np.ndarray, prior: Lexicon
) -> tuple[float, float]:
    """Fit a logistic regression regularized toward ``prior`` and return its midpoint and slope."""
    features = np.column_stack([densities, np.ones(len(densities))])
    prior_coefs = np.array([prior.slope, -prior.slope * prior.midpoint])
    coefs = prior_coefs.copy()
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - probs) + prior_coefs - coefs
        )
        coefs += step / max(1, np.abs(step).max())
    slope, intercept = coefs if coefs[0] > 0 else prior_coefs
    return float(-intercept / slope), float(slope)
