"""Registry lookup tables, deduplicated to one row per school and year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, when

from aulario.functions.text import not_null
from aulario.operators.ranking import min_per_key
from aulario.schemas import NO_PARENT, SCHOOL_YEAR_KEY


def filter_years(rows: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter rows to the given school years."""
    return rows.filter(col("school_year").isin(list(years)))


def filter_school_type(schools: DataFrame, school_type: str) -> DataFrame:
    """Filter schools by an exact, case-sensitive match on school type."""
    return schools.filter(col("school_type") == school_type)


def is_valid_code(col_name: str) -> Column:
    """Return a predicate that excludes null, empty and placeholder school codes."""
    return ~col(col_name).isin("", NO_PARENT)


def rename_year_to_edition(rows: DataFrame) -> DataFrame:
    """Rename ``school_year`` to ``edition`` so adoptions join to their edition's registry year."""
    return rows.drop("edition").withColumnRenamed("school_year", "edition")


def school_attributes(schools: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns per school and year, deduplicating to the minimum row (nulls last)."""
    return min_per_key(
        schools.filter(not_null(*SCHOOL_YEAR_KEY)), SCHOOL_YEAR_KEY, columns
    )


def school_regions(schools: DataFrame) -> DataFrame:
    """Return the region for each school and year, taking the minimum if rows conflict."""
    registered = schools.filter(not_null(*SCHOOL_YEAR_KEY))
    return registered.groupBy(*SCHOOL_YEAR_KEY).agg(F.min("region").alias("region"))


def roll_up_territories(
    rows: DataFrame, period_col: str, **measures: Column
) -> DataFrame:
    """Roll up additive measures per period and ``scope``: ``province``, ``region`` and ``nation``.

    ``scope`` distinguishes subtotals from groups with a null region or province. Region and nation
    totals are summed from the province totals, so the input rows are aggregated only once.
    """
    province_totals = rows.groupBy(period_col, "region", "province").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    grouping_sets = [
        [period_col, "region", "province"],
        [period_col, "region"],
        [period_col],
    ]
    scope = (
        when(grouping("region") == 1, "nation")
        .when(grouping("province") == 1, "region")
        .otherwise("province")
    )
    return (
        province_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(scope.alias("scope"), *(F.sum(name).alias(name) for name in measures))
        .select(period_col, "scope", "region", "province", *measures)
    )
