"""Market metrics for books and publishers, computed exactly or with fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    trim,
    when,
    xxhash64,
)

from aulario.functions.text import ascii_upper, all_non_empty, not_null
from aulario.operators.joins import lookup_join
from aulario.operators.ranking import top_per_group
from aulario.registry.lookups import rename_year_to_edition, school_regions
from aulario.schemas import CLASS_KEY, SCHOOL_EDITION_KEY
from aulario.sources.scratch import materialize

TOP_BOOKS = 5

# 2^14 registers give a standard error of 0.8% and use at most 8 kB.
REACH_SKETCH_BITS = 14

# A book is frequent if it accounts for at least 1 in N rows of an edition.
FREQUENT_RARITY = 500


def top_books_by_region(
    adoptions: DataFrame, schools: DataFrame, top_n: int = TOP_BOOKS
) -> DataFrame:
    """Return the top books by school count for each edition, region, level and subject."""
    group_cols = ["edition", "region", "level", "subject"]
    adoption_cols = ["school_code", "level", "subject", "isbn"]
    school_books = (
        adoptions.filter(all_non_empty(*adoption_cols))
        .select("edition", *adoption_cols)
        .distinct()
    )
    regions = rename_year_to_edition(school_regions(schools.filter(not_null("region"))))
    counts = (
        lookup_join(school_books, regions, SCHOOL_EDITION_KEY, "inner")
        .groupBy(*group_cols, "isbn")
        .agg(count("*").alias("schools"))
    )
    top_books = top_per_group(counts, group_cols, [desc("schools"), "isbn"], top_n)
    return top_books.select(*group_cols, "place", "isbn", "schools")


def publisher_share(adoptions: DataFrame) -> DataFrame:
    """Compute each publisher's share of adoptions per edition, level and subject.

    Labels are trimmed and ASCII-uppercased for comparison. Rows are pre-aggregated first, so
    normalization runs once per spelling rather than once per row.
    """
    label_cols = ["level", "subject", "publisher"]
    market_key = ["edition", "level", "subject"]
    counts = materialize(
        adoptions.groupBy("edition", *label_cols)
        .agg(
            count("*").alias("rows"),
            count_if(col("newly_adopted") == "Si").alias("new"),
        )
        .filter(all_non_empty(*(trim(name) for name in label_cols)))
        .groupBy(
            "edition", *(ascii_upper(trim(name)).alias(name) for name in label_cols)
        )
        .agg(F.sum("rows").alias("adoption_rows"), F.sum("new").alias("new_rows"))
    )
    totals = counts.groupBy(*market_key).agg(F.sum("adoption_rows").alias("total"))
    return (
        lookup_join(counts, totals, market_key, "inner")
        .withColumn("share", col("adoption_rows") / col("total"))
        .drop("total")
    )


def approx_publisher_reach(
    adoptions: DataFrame, precision_bits: int = REACH_SKETCH_BITS
) -> DataFrame:
    """Estimate each publisher's distinct schools and classes, per edition and overall.

    Only HyperLogLog sketches are shuffled. The overall row (null edition) merges the per-edition
    sketches, so a class that appears in multiple editions counts once.
    """
    keys_by_metric = {"schools": ["school_code"], "classes": CLASS_KEY}
    sketches = (
        adoptions.filter(all_non_empty("publisher"))
        .groupBy("publisher", "edition")
        .agg(
            *(
                hll_sketch_agg(
                    when(not_null(*key_cols), xxhash64(*key_cols)), precision_bits
                ).alias(name)
                for name, key_cols in keys_by_metric.items()
            )
        )
    )
    grouping_sets = [["publisher", "edition"], ["publisher"]]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in keys_by_metric
        )
    )


def approx_frequent_books(
    adoptions: DataFrame, inverse_min_share: int = FREQUENT_RARITY
) -> DataFrame:
    """Return frequent books and their estimated row counts, using one top-k sketch per edition.

    For an edition with N rows, the threshold is T = N / inverse_min_share. Every book with at
    least T rows is returned, and none with fewer than T / 2. The sketch error is below T / 4, so
    a cutoff of 3T / 4 satisfies both guarantees.
    """
    top_k = call_function(
        "approx_top_k", "isbn", lit(2 * inverse_min_share), lit(20 * inverse_min_share)
    )
    return (
        adoptions.filter(all_non_empty("isbn"))
        .groupBy("edition")
        .agg(count("*").alias("rows"), top_k.alias("leaders"))
        .select("edition", "rows", inline("leaders").alias("isbn", "estimated_rows"))
        .filter(4 * inverse_min_share * col("estimated_rows") >= 3 * col("rows"))
        .drop("rows")
    )
