"""Main text extraction from web pages by finding the highest-scoring token span.

Words score positively and tags negatively, using weights estimated from labelled pages. A single
linear scan then finds the contiguous span with the maximum sum (Pasternack and Roth,
"Extracting article text from the web with maximum subsequence segmentation", 2009).

Tags and classes are not hard filters. They only assign tokens to zones with different weights: a
boilerplate container is excluded because its tag penalties outweigh the scores of its few words.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import compress, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aulario.llm.batches import annotate, to_valid_text
from aulario.llm.markup import (
    ARTICLE,
    BESIDE,
    BLOCK_TAGS,
    FURNITURE,
    HINTED,
    UNMARKED,
    Token,
    has_words,
    text_blocks,
    tokenize,
    get_token_zones,
)

WORD = "word"
LINKED_WORD = "linked word"
TAG = "tag"

# Prior probability that a token in each zone is main text.
PRIOR_SHARES = {
    ARTICLE: 0.99,
    HINTED: 0.8,
    UNMARKED: 0.6,
    BESIDE: 0.01,
    FURNITURE: 0.001,
}
PRIOR_TOKENS = 10

# Penalty for a tag that never occurs in main text, relative to a word that always does.
TAG_COST = 3.0

# Minimum weight of an unlinked word on an unmarked page, since layouts vary between sites.
MIN_UNMARKED_WORD = 0.2

Feature = tuple[str, str, str]


@dataclass(frozen=True)
class TokenWeights:
    """Token weights based on total and main-text counts per (zone, token kind, element)."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def of(self, feature: Feature) -> float:
        """Return the feature's weight: positive for words, negative for tags."""
        zone, kind, _ = feature
        total_count, main_count = self.counts.get(feature, (0, 0))
        prior = PRIOR_SHARES[zone] ** (4 if kind == LINKED_WORD else 1)
        prob = (main_count + PRIOR_TOKENS * prior) / (total_count + PRIOR_TOKENS)
        if kind == TAG:
            return TAG_COST * (prob - 1)
        return (
            max(prob, MIN_UNMARKED_WORD) if (zone, kind) == (UNMARKED, WORD) else prob
        )

    def extract(self, html: str) -> str:
        """Return the text blocks in the page's highest-scoring span, one per line."""
        tokens = tokenize(html)
        scores, excluded = self.scores(tokens)
        best_span = find_max_subarray(scores)
        return "\n".join(
            text
            for block, text in text_blocks(_mask_text_tokens(tokens, excluded))
            if block.start < best_span.stop and best_span.start < block.stop
        )

    def scores(self, tokens: list[Token]) -> tuple[list[float], list[bool]]:
        """Return token scores and a mask of tokens in boilerplate containers scoring at most 0.

        Inside an article these containers score zero, so that they cannot cut off a headline.
        """
        zones = get_token_zones(tokens)
        features = _extract_features(tokens, zones)
        weights = {feature: self.of(feature) for feature in set(features)}
        scores = [
            weights[feature] * _size(token) for feature, token in zip(features, tokens)
        ]
        article_idx = [
            i
            for i, zone in enumerate(zones)
            if zone == ARTICLE and has_words(tokens[i])
        ]
        excluded = []
        container_ids = (token.context.mark.box for token in tokens)
        for (zone, _), group in groupby(zip(zones, container_ids)):
            start, size = len(excluded), len(list(group))
            is_excluded = (
                zone in (FURNITURE, HINTED) and sum(scores[start : start + size]) <= 0
            )
            excluded += [is_excluded] * size
            if is_excluded and article_idx and article_idx[0] < start < article_idx[-1]:
                scores[start : start + size] = [0.0] * size
        return scores, excluded


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the first maximum-sum range (Kadane's algorithm); empty if no sum is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, i + 1)
            best_sum = running_sum
    return best_span


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return pages whose ``html`` has article markup, adding the article text as ``main_text``.

    These weak labels can replace manual labels when training the extractor to find articles on
    pages without such markup.
    """

    def label_batch(batch: pa.Array) -> list[list[str]]:
        return [[_extract_marked_text(tokenize(html)) for html in batch.to_pylist()]]

    labelled = annotate(
        pages, lambda: label_batch, "main_text string", [to_valid_text("html")]
    )
    return labelled.filter(col("main_text") != "")


def fit_token_weights(labelled: DataFrame) -> TokenWeights:
    """Fit token weights on pages with ``html`` and a ``main_text`` label (one block per line).

    Each page is counted once as is and once with its zones ignored. Unlabelled pages are skipped.
    Only aggregates are collected to the driver: a few hundred rows, regardless of input size.
    """
    non_null = labelled.filter(col("main_text").isNotNull())
    pages = non_null.select(
        to_valid_text("html").alias("html"),
        to_valid_text("main_text").alias("main_text"),
    )
    return _count_tokens(pages, lambda tokens, main_text: main_text)


def fit_weights_to_markup(pages: DataFrame) -> TokenWeights:
    """Fit the same weights as ``fit_token_weights(label_by_markup(pages))``, parsing pages once."""
    html = pages.select(to_valid_text("html").alias("html"))
    return _count_tokens(html, lambda tokens: _extract_marked_text(tokens) or None)


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add ``text``: the blocks in the highest-scoring span of each full ``html``, one per line.

    HTML entities are decoded, whitespace within a block is collapsed, and ``<br>`` ends a block.
    Ads, forms and other boilerplate within the span are removed. Ties go to the first span. Null
    pages and pages without words produce an empty string. Duplicate rows are kept, empty input
    gives empty output, and an existing ``text`` column is overwritten. Each task holds one page's
    tokens in memory at a time.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [list(map(weights.extract, batch.to_pylist()))]

    return annotate(
        pages, lambda: extract_batch, "text string", [to_valid_text("html")]
    )


def _extract_marked_text(tokens: list[Token]) -> str:
    zones = get_token_zones(tokens)
    excluded = [zone not in (ARTICLE, HINTED) for zone in zones]
    blocks = (
        text_blocks(_mask_text_tokens(tokens, excluded)) if ARTICLE in zones else []
    )
    return "\n".join(text for _, text in blocks)


def _count_tokens(
    pages: DataFrame, label_fn: Callable[..., str | None]
) -> TokenWeights:
    """Aggregate feature counts over pages where ``label_fn(tokens, *extra_cols)`` is not None."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, main_counts = Counter(), Counter()
        for batch in batches:
            for html, *extra_cols in zip(*batch.columns):
                tokens = tokenize(html.as_py())
                label = label_fn(tokens, *(value.as_py() for value in extra_cols))
                if label is None:
                    continue
                in_main = _label_main_text_tokens(tokens, label)
                sizes = list(map(_size, tokens))
                zone_variants = get_token_zones(tokens), [UNMARKED] * len(tokens)
                for features in {
                    tuple(_extract_features(tokens, zones)) for zones in zone_variants
                }:
                    for feature, size, is_main in zip(features, sizes, in_main):
                        counts[feature] += size
                        main_counts[feature] += size * is_main
        if counts:
            columns = [
                list(map(list, counts)),
                list(counts.values()),
                list(map(main_counts.get, counts)),
            ]
            yield pa.record_batch(columns, ["feature", "seen", "main"])

    totals = (
        pages.mapInArrow(count_partition, "feature array<string>, seen long, main long")
        .groupBy("feature")
        .agg(F.sum("seen"), F.sum("main"))
    )
    return TokenWeights(
        {tuple(feature): (total, main) for feature, total, main in totals.collect()}
    )


def _size(token: Token) -> int:
    return 1 if token.text is None else len(token.text.split())


def _mask_text_tokens(tokens: list[Token], mask: list[bool]) -> list[Token]:
    tokens = list(tokens)
    for i in compress(range(len(tokens)), mask):
        if tokens[i].text:
            tokens[i] = Token(tokens[i].context, "")
    return tokens


def _extract_features(tokens: list[Token], zones: list[str]) -> list[Feature]:
    features = []
    for (context, text), zone in zip(tokens, zones):
        if text is None:
            features.append(
                (zone, TAG, context.tag if context.tag in BLOCK_TAGS else "inline")
            )
        else:
            features.append(
                (zone, LINKED_WORD if context.linked else WORD, context.block)
            )
    return features


def _label_main_text_tokens(tokens: list[Token], main_text: str) -> list[bool]:
    """Flag tokens that are inside a labelled block, delimit one, or separate consecutive ones."""
    lines = set(main_text.split("\n"))
    in_main = [False] * len(tokens)
    prev_stop = None
    boilerplate = [token.context.mark.zone == FURNITURE for token in tokens]
    for block, text in text_blocks(_mask_text_tokens(tokens, boilerplate)):
        if text in lines:
            start = max(block.start - 1, 0) if prev_stop is None else prev_stop
            in_main[start : block.stop + 1] = [True] * (block.stop + 1 - start)
        prev_stop = block.stop if text in lines else None
    return [
        is_main and not is_boilerplate
        for is_main, is_boilerplate in zip(in_main, boilerplate)
    ]
