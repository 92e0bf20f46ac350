"""License detection in documents, using only built-in Spark functions.

MinHash LSH band keys are computed for sliding windows of word shingles in documents and templates.
Joining on these keys yields candidate regions, which are verified by exact containment: the
fraction of the template's shingles found in the region. Templates are bucketed by length, and each
bucket has its own window size and band count. Only candidate documents are shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    reverse,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from aulario.llm.license_templates import TEMPLATES, Template
from aulario.llm.near_duplicates import filter_by_ids
from aulario.operators.joins import lookup_join
from aulario.sources.scratch import materialize
from aulario.sources.tables import create_literal_df

# The shortest notice, "All rights reserved", has three words.
SHINGLE_WORDS = 3

# Maps minimum template length to window size, both in shingles.
WINDOWS = {1: 1, 5: 2, 19: 8}
MAX_WINDOW_SIZE = max(WINDOWS.values())
MAX_HASHES = 72

# Templates are broadcast with one key per band per word, so larger sets are split across scans.
TEMPLATE_CHARS_PER_SCAN = 500_000


class _Banding(NamedTuple):
    """Windowing and LSH banding parameters for one template length bucket."""

    window: int
    stride: int
    bands: int

    def literal(self) -> Column:
        """Return the parameters as a literal struct column."""
        return struct(
            *(lit(value).alias(name) for name, value in self._asdict().items())
        )


def band_layout(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return LSH (bands, rows) with a false negative rate at most ``miss_rate`` at ``similarity``.

    Uses as many rows per band as ``MAX_HASHES`` allows, to reduce false positives.
    """
    bands = {
        rows: _required_band_count(similarity, rows, miss_rate)
        for rows in range(1, MAX_WINDOW_SIZE + 1)
    }
    max_rows = max(
        (rows for rows in bands if rows * bands[rows] <= MAX_HASHES), default=1
    )
    return bands[max_rows], max_rows


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` and license template found in its ``text``.

    Output columns are ``doc_id``, ``license``, ``template``, ``containment``, and the zero-based
    ``first_word`` and ``last_word`` of the best match; ties go to the shortest, then the earliest.
    Case and punctuation are ignored. All of a template's required phrases must be present. A match
    is dropped if it overlaps one for another license with higher containment; ties keep both.

    Null, empty and unmatched texts produce no rows, nor does empty input. Duplicate rows are
    deduplicated, other columns are ignored, and templates under three words never match. Each
    text, however long, is held in memory by a single task as an array of words.
    """
    batches, remaining_chars = [[]], TEMPLATE_CHARS_PER_SCAN
    for template in templates:
        if batches[-1] and len(template.text or "") > remaining_chars:
            batches, remaining_chars = [*batches, []], TEMPLATE_CHARS_PER_SCAN
        batches[-1].append(template)
        remaining_chars -= len(template.text or "")
    scans = (
        _verified_regions(docs, batch, min_containment, miss_rate) for batch in batches
    )
    return _resolve_competing_matches(_best_matches(reduce(DataFrame.union, scans)))


def _required_band_count(
    similarity: float, rows_per_band: int, miss_rate: float
) -> int:
    collision_prob = min(similarity**rows_per_band, 1 - miss_rate / 2)
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _window_similarity(span: int, window: int, min_containment: float) -> float:
    """Return a lower bound on the best window similarity between a match and its template.

    ``span`` is the template length in shingles. A match covers several disjoint windows, at least
    one of which has no more than the mean number of changed shingles.
    """
    num_disjoint = (span - _stride(window) + 1) // window
    num_changed = min(
        (span - math.ceil(min_containment * span - 1e-9)) // num_disjoint, window - 1
    )
    return (window - num_changed) / (window + num_changed)


def _stride(window: int) -> int:
    return max(window // 2, 1)


def _verified_regions(
    docs: DataFrame,
    templates: Sequence[Template],
    min_containment: float,
    miss_rate: float,
) -> DataFrame:
    template_df = _template_table(docs.sparkSession, templates)
    min_sims = {1: 1.0}
    for span, window in template_df.select("span", "window").collect():
        min_sims[window] = min(
            min_sims.get(window, 1), _window_similarity(span, window, min_containment)
        )
    _, rows_per_band = band_layout(min(min_sims.values()), miss_rate)
    band_configs = [
        _Banding(
            window, _stride(window), _required_band_count(sim, rows_per_band, miss_rate)
        )
        for window, sim in min_sims.items()
    ]
    banding = inline(array(*(config.literal() for config in band_configs)))

    banded_templates = (
        template_df.withColumnRenamed("window", "own")
        .select("*", banding)
        .filter("own = window")
    )
    lsh_index = _compute_band_keys(
        banded_templates.withColumn("stride", lit(1)), rows_per_band
    )
    texts = docs.select("doc_id", "text")
    # Align regions to a grid so that one occurrence's collisions deduplicate to a few candidates.
    cell = col("span") + MAX_WINDOW_SIZE
    origin = greatest(col("start") - col("start") % cell - cell, lit(0)).alias("origin")
    candidates = materialize(
        _compute_band_keys(_with_shingles(texts).select("*", banding), rows_per_band)
        .join(broadcast(lsh_index.select("key", "number", "span").distinct()), "key")
        .select("doc_id", struct("number", "span", origin).alias("place"))
        .distinct()
        .groupBy("doc_id")
        .agg(collect_list("place").alias("places"))
    )

    null_id_docs = texts.filter("doc_id IS NULL")
    candidate_docs = (
        filter_by_ids(texts, candidates.select("doc_id"), "left_semi")
        .union(null_id_docs)
        .distinct()
    )
    joined_docs = lookup_join(
        candidate_docs, candidates, ["doc_id"], "inner", nulls_match=True
    )
    containment = F.size(array_intersect("wanted", "region")) / F.size("wanted")
    return (
        _with_shingles(joined_docs)
        .select("doc_id", "shingles", inline("places"))
        .select(
            "doc_id",
            "number",
            "origin",
            F.slice("shingles", col("origin") + 1, 3 * cell),
        )
        .toDF("doc_id", "number", "origin", "region")
        .join(broadcast(template_df.drop("shingles")), "number")
        .withColumn("containment", containment)
        .filter(col("containment") >= min_containment)
        .filter(F.size(array_except("required", "region")) == 0)
    )


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with an ordered array of its shingle hashes."""
    words = regexp_extract_all("text", lit(r"[\p{L}\p{N}]+"), 0)
    num_shingles = greatest(F.size("words") - SHINGLE_WORDS + 1, lit(0))
    shingles = transform(
        F.slice("words", 1, num_shingles),
        lambda _, i: xxhash64(
            *(col("words")[i + offset] for offset in range(SHINGLE_WORDS))
        ),
    )
    # Using a generator (explode) stops Catalyst from inlining these expressions into later filters.
    return (
        df.withColumn("text", lower("text"))
        .withColumn("words", explode(array(words)))
        .withColumn("shingles", explode(array(shingles)))
        .drop("text", "words")
    )


def _template_table(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    rows = [
        (template_id, template.license, template.name, i > 0, text)
        for template_id, template in enumerate(templates)
        for i, text in enumerate([template.text, *template.required])
    ]
    schema = (
        "number int, license string, template string, is_phrase boolean, text string"
    )
    span = F.size("shingles")
    is_phrase = col("is_phrase")
    window = greatest(
        *(when(span >= min_span, size) for min_span, size in WINDOWS.items())
    )
    return materialize(
        _with_shingles(create_literal_df(spark, rows, schema).coalesce(1))
        .groupBy("number", "license", "template")
        .agg(
            flatten(collect_list(when(is_phrase, col("shingles")))).alias("required"),
            flatten(collect_list(when(~is_phrase, col("shingles")))).alias("shingles"),
        )
        .withColumns(
            {"span": span, "window": window, "wanted": array_distinct("shingles")}
        )
        .filter("span > 0")
    )


def _compute_band_keys(df: DataFrame, rows_per_band: int) -> DataFrame:
    """Return one row per window ``start`` and band, with a ``key`` hashed from its MinHashes."""
    last = F.size("shingles") - 1
    size = col("window")
    stride = col("stride")
    starts = sequence(lit(0), greatest(last - size + stride, lit(0)), stride)
    # Expand each window's shingles into columns so hashing uses codegen instead of a lambda.
    end = least(col("start") + size - 1, last)
    shingle_cols = {
        f"shingle_{offset}": col("shingles")[least(col("start") + offset, end)]
        for offset in range(MAX_WINDOW_SIZE)
    }
    minhashes = [
        least(
            *(
                xxhash64(col(name).bitwiseXOR(col("band") + row))
                for name in shingle_cols
            )
        )
        for row in range(rows_per_band)
    ]
    return (
        df.filter(last >= 0)
        .withColumn(
            "seeds",
            sequence(lit(0), (col("bands") - 1) * rows_per_band, lit(rows_per_band)),
        )
        .withColumn("start", explode(starts))
        .withColumns(shingle_cols)
        .withColumn("band", explode("seeds"))
        .withColumn("key", xxhash64(size, *minhashes))
    )


def _best_matches(matches: DataFrame) -> DataFrame:
    def find_first_match(region: Column) -> Column:
        return (
            array_position(region, array_intersect(region, "wanted")[0]).cast("int") - 1
        )

    end = col("origin") + F.size("region") + SHINGLE_WORDS - 2
    word_bounds = {
        "first_word": col("origin") + find_first_match(col("region")),
        "last_word": end - find_first_match(reverse("region")),
    }
    first, last = map(col, word_bounds)
    sort_key = struct(-col("containment"), last - first, first)
    return (
        matches.withColumns(word_bounds)
        .groupBy("doc_id", "license", "template")
        .agg(min_by(struct("containment", first, last), sort_key).alias("best"))
        .select("doc_id", "license", "template", "best.*")
    )


def _resolve_competing_matches(matches: DataFrame) -> DataFrame:
    def supersedes_current(other: Column) -> Column:
        return (
            (other["license"] != col("license"))
            & (other["containment"] > col("containment"))
            & (other["first_word"] <= col("last_word"))
            & (other["last_word"] >= col("first_word"))
        )

    # The collected list is bounded: a document has at most one match per template.
    doc_matches = collect_list(struct("*")).over(Window.partitionBy("doc_id"))
    with_doc_matches = matches.withColumn("rivals", doc_matches)
    return with_doc_matches.filter(~exists("rivals", supersedes_current)).drop("rivals")
