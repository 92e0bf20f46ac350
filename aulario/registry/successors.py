"""Record linkage between retired school codes and the new codes that replace them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    nullif,
    regexp_replace,
    replace,
    row_number,
    stack,
    struct,
    when,
)

from aulario.functions.text import not_null, normalize_words
from aulario.operators.graphs import find_roots
from aulario.operators.joins import lookup_join
from aulario.registry.lookups import is_valid_code
from aulario.schemas import SCHOOL_YEAR_STEP
from aulario.sources.scratch import materialize

# Blocking keys for candidate generation. An exact match on any one can produce a candidate, so a
# school can still be linked after a change of name, address or town.
MATCH_KEYS = (
    ("town_code", "school_type", "school_name", "address"),
    ("town_code", "school_name", "address"),
    ("town_code", "school_type", "school_name"),
    ("town_code", "school_type", "address"),
    ("province", "school_type", "school_name", "address"),
    ("parent_code", "school_type", "school_name"),
    ("parent_code", "school_type", "town_code"),
)

# Attribute weights for the match score. Name and address weights are scaled by text similarity.
TEXT_WEIGHTS = {"school_name": 0.35, "address": 0.3}
EXACT_WEIGHTS = {"school_type": 0.15, "town_code": 0.1, "parent_code": 0.1}
MIN_SCORE = 0.6
MAX_GAP_YEARS = 2

# Normalized address abbreviations with their expansions, and the placeholder for unknown values.
STREET_ABBREVIATIONS = {
    "P ZZA": "PIAZZA",
    "V LE": "VIALE",
    "C SO": "CORSO",
    "LOC": "LOCALITA",
}
UNKNOWN = "NON DISPONIBILE"

_MATCH_ATTRIBUTES = (
    "school_name",
    "address",
    "school_type",
    "town_code",
    "province",
    "parent_code",
)


def link_recoded_schools(
    registry: DataFrame,
    min_score: float = MIN_SCORE,
    max_gap_years: int = MAX_GAP_YEARS,
) -> DataFrame:
    """Link each retired code to the same school's new code, introduced within ``max_gap_years``.

    A retired code and a new code form a candidate pair when they are the only two sharing one of
    the ``MATCH_KEYS`` for a year. Larger blocks are ambiguous and are skipped, so the cost is
    linear in the number of schools, even in large towns. Candidates are scored from 0 to 1 on
    the weighted attributes, and only mutual best matches are kept.

    Returns:
        ``old_code`` with its ``last_year`` and ``old_name``, ``new_code`` with its ``first_year``
        and ``new_name``, and the ``score``. ``old_code`` and ``new_code`` are each unique.
    """
    events = materialize(_get_code_boundary_records(registry))
    candidates = _find_unambiguous_pairs(events, max_gap_years)
    for side, is_retired in (("old", True), ("new", False)):
        records = events.filter(col("ends") == is_retired).select(
            col("school_code").alias(f"{side}_code"), struct("*").alias(side)
        )
        candidates = candidates.join(records, f"{side}_code")

    links = candidates.select(
        "old_code",
        "new_code",
        col("old.school_year").alias("last_year"),
        col("new.school_year").alias("first_year"),
        col("old.written_name").alias("old_name"),
        col("new.written_name").alias("new_name"),
        _score().alias("score"),
    ).filter(col("score") >= min_score)
    return _keep_mutual_best_matches(links)


def with_current_code(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``current_code``, the latest code in each school's chain of code changes."""
    nodes = (
        links.select(col("old_code").alias("node"), col("new_code").alias("parent"))
        .unionByName(
            links.select(col("new_code").alias("node")), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(F.max("parent").alias("parent"))
    )
    current_codes = find_roots(materialize(nodes)).select(
        col("node").alias("school_code"), col("root").alias("current_code")
    )
    return lookup_join(df, current_codes, ["school_code"], salted=True).withColumn(
        "current_code", coalesce("current_code", "school_code")
    )


def _get_code_boundary_records(registry: DataFrame) -> DataFrame:
    """Return the last record of each retired code and the first record of each new code.

    A code is not considered retired if there is no later registry data for its kind of school.
    """
    valid_records = registry.filter(
        is_valid_code("school_code") & not_null("school_year")
    )
    record = struct("school_year", "kind", *_MATCH_ATTRIBUTES)
    code_boundaries = valid_records.groupBy("school_code").agg(
        F.min(record).alias("first"), F.max(record).alias("last")
    )
    events = code_boundaries.select(
        "school_code",
        stack(lit(2), lit(True), "last", lit(False), "first").alias("ends", "record"),
    ).select("school_code", "ends", "record.*")
    year_ranges = valid_records.groupBy("kind").agg(
        F.min("school_year").alias("first_covered"),
        F.max("school_year").alias("last_covered"),
    )
    boundary_year = when(col("ends"), col("last_covered")).otherwise(
        col("first_covered")
    )
    return (
        lookup_join(events, year_ranges, ["kind"], "inner", nulls_match=True)
        .filter(col("school_year") != boundary_year)
        .select(
            "school_code",
            "ends",
            "school_year",
            col("school_name").alias("written_name"),
            *(_normalize_attribute(name).alias(name) for name in _MATCH_ATTRIBUTES),
        )
    )


def _normalize_attribute(attribute: str) -> Column:
    """Normalize an attribute's case, punctuation and abbreviations; map unknown values to null."""
    normalized = normalize_words(attribute)
    if attribute == "address":
        normalized = regexp_replace(normalized, r" N (?=[0-9])", " ")
        for abbreviation, expansion in STREET_ABBREVIATIONS.items():
            normalized = regexp_replace(normalized, rf"\A{abbreviation}\b", expansion)
    return nullif(replace(normalized, lit(UNKNOWN)), lit(""))


def _find_unambiguous_pairs(events: DataFrame, max_gap_years: int) -> DataFrame:
    year = col("school_year").cast("long")
    next_years = array(
        *(year + gap * SCHOOL_YEAR_STEP for gap in range(1, max_gap_years + 1))
    )
    match_keys = [
        when(not_null(*attributes), concat_ws("|", lit(str(key_index)), *attributes))
        for key_index, attributes in enumerate(MATCH_KEYS)
    ]
    ends = col("ends")
    return (
        events.withColumn(
            "handover", explode(when(ends, next_years).otherwise(array(year)))
        )
        .withColumn("match_key", explode(array_compact(array(*match_keys))))
        .groupBy("handover", "match_key")
        .agg(
            count("*").alias("codes"),
            F.min(when(ends, col("school_code"))).alias("old_code"),
            F.min(when(~ends, col("school_code"))).alias("new_code"),
        )
        .filter((col("codes") == 2) & not_null("old_code", "new_code"))
        .select("old_code", "new_code")
        .distinct()
    )


def _score() -> Column:
    weighted_scores = [
        weight * _text_similarity(col(f"old.{name}"), col(f"new.{name}"))
        for name, weight in TEXT_WEIGHTS.items()
    ]
    weighted_scores += [
        when(col(f"old.{name}").eqNullSafe(col(f"new.{name}")), weight).otherwise(0.0)
        for name, weight in EXACT_WEIGHTS.items()
    ]
    return F.round(sum(weighted_scores), 4)


def _text_similarity(left: Column, right: Column) -> Column:
    """Score Levenshtein similarity from 1 (equal) to 0 (at least half differs, as by chance)."""
    distance_ratio = levenshtein(left, right) / greatest(length(left), length(right))
    return greatest(1 - 2 * distance_ratio, lit(0.0))


def _keep_mutual_best_matches(links: DataFrame) -> DataFrame:
    """Keep the links that rank first for both their old and new code.

    Window partitions stay small because a code has at most one candidate per match key and year.
    """

    def is_best_match(key: str, other: str) -> Column:
        return (
            row_number().over(Window.partitionBy(key).orderBy(desc("score"), other))
            == 1
        )

    is_mutual = is_best_match("old_code", "new_code") & is_best_match(
        "new_code", "old_code"
    )
    return links.withColumn("mutual", is_mutual).filter("mutual").drop("mutual")
