"""Reports comparing religious instruction opt-outs with adoptions of the listed books.

The functions expect corrected adoptions for a single edition and enrolment for the same year.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from aulario.enrolment.opt_out import yearly_totals
from aulario.operators.ranking import rank_in_group
from aulario.registry.lookups import (
    filter_school_type,
    roll_up_territories,
    school_attributes,
    school_regions,
)
from aulario.reports.adoptions import mark_listed
from aulario.schemas import PRIMARY_LEVEL, PRIMARY_SCHOOL, SCHOOL_YEAR_KEY

NUM_BANDS = 10


def opt_out_without_book(
    enrolment: DataFrame,
    schools: DataFrame,
    adoptions: DataFrame,
    listed_books: DataFrame,
) -> DataFrame:
    """Return primary schools with opt-outs but no listed book, ranked within their region.

    ``has_list`` is false for schools that submitted no book list.
    """
    primary = school_regions(filter_school_type(schools, PRIMARY_SCHOOL))
    unserved = (
        _schools_with_opt_outs(enrolment, primary, adoptions, listed_books)
        .filter(~col("adopts").eqNullSafe(True))
        .select(
            "school_code",
            "region",
            "students",
            "opt_out",
            isnotnull("adopts").alias("has_list"),
        )
    )
    ranked = rank_in_group(unserved, ["region"], [desc("opt_out"), "school_code"])
    return ranked.select(
        *unserved.columns, col("place").cast("int").alias("region_rank")
    )


def unserved_pupils_by_territory(
    enrolment: DataFrame,
    schools: DataFrame,
    adoptions: DataFrame,
    listed_books: DataFrame,
) -> DataFrame:
    """Sum primary school opt-outs per territory, by whether the school adopts a listed book.

    Opt-outs at schools with no book list are ``unknown`` and are excluded from ``unserved_share``.
    """
    primary = school_attributes(
        filter_school_type(schools, PRIMARY_SCHOOL), ["region", "province"]
    )
    aggs = {
        name: F.sum(when(col("adopts").eqNullSafe(adopts), col("opt_out")).otherwise(0))
        for name, adopts in {"served": True, "unserved": False, "unknown": None}.items()
    }
    totals = roll_up_territories(
        _schools_with_opt_outs(enrolment, primary, adoptions, listed_books),
        "school_year",
        **aggs,
    )
    known_total = col("served") + col("unserved")
    return totals.withColumn("unserved_share", try_divide("unserved", known_total))


def uptake_by_opt_out_band(
    enrolment: DataFrame, adoptions: DataFrame, listed_books: DataFrame
) -> DataFrame:
    """Compute the share of primary schools adopting a listed book per 10% opt-out rate band."""
    primary = _summarize_book_lists(adoptions, listed_books).filter("is_primary")
    raw_band = expr(f"{NUM_BANDS} * opt_out div students")
    band = least(greatest(raw_band, lit(0)), lit(NUM_BANDS - 1)).cast("int")
    return (
        yearly_totals(enrolment)
        .join(primary, "school_code")
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("schools"),
            count_if("adopts").alias("adopting_schools"),
            (count_if("adopts") / count("*")).alias("uptake"),
            F.sum("opt_out").alias("opt_out"),
        )
    )


def _schools_with_opt_outs(
    enrolment: DataFrame,
    schools: DataFrame,
    adoptions: DataFrame,
    listed_books: DataFrame,
) -> DataFrame:
    """Return one row per school with opt-outs. ``adopts`` is null if it has no book list."""
    return (
        yearly_totals(enrolment)
        .filter(col("opt_out") > 0)
        .join(schools, list(SCHOOL_YEAR_KEY))
        .join(_summarize_book_lists(adoptions, listed_books), "school_code", "left")
    )


def _summarize_book_lists(adoptions: DataFrame, listed_books: DataFrame) -> DataFrame:
    return (
        mark_listed(adoptions, listed_books)
        .groupBy("school_code")
        .agg(
            bool_or("listed").alias("adopts"),
            bool_or(col("level") == PRIMARY_LEVEL).alias("is_primary"),
        )
    )
