"""Referential integrity checks between the registry and other tables, and their report impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lead,
    lit,
    trim,
    when,
)

from aulario.functions.text import ascii_upper, not_null
from aulario.operators.joins import lookup_join, mark_matches
from aulario.operators.ranking import min_per_key
from aulario.registry.lookups import (
    rename_year_to_edition,
    filter_years,
    school_attributes,
)
from aulario.schemas import SCHOOL_COLUMNS, SCHOOL_EDITION_KEY, SCHOOL_YEAR_KEY

LATEST_ATTRIBUTES = ("region", "province", "school_type")


def find_unmatched_school_codes(adoptions: DataFrame, registry: DataFrame) -> DataFrame:
    """Return adoption school codes not registered in their edition's year, with a likely ``cause``.

    The cause is ``no_code``; ``misspelt`` if the code matches after trimming and uppercasing;
    ``other_year`` if it is registered in a different year; or ``unknown``.
    """
    registered_df = (
        rename_year_to_edition(registry).select(*SCHOOL_EDITION_KEY).dropna().distinct()
    )
    last_years_df = registered_df.groupBy("school_code").agg(
        F.max("edition").alias("last_registry_year")
    )
    unmatched_df = (
        adoptions.groupBy(*SCHOOL_EDITION_KEY)
        .agg(count("*").alias("adoption_rows"))
        .join(registered_df, list(SCHOOL_EDITION_KEY), "left_anti")
        .join(last_years_df, "school_code", "left")
        .withColumn("tidied", ascii_upper(trim("school_code")))
    )
    code_lookup_df = registered_df.withColumnRenamed("school_code", "tidied")
    cause = (
        when(coalesce("school_code", lit("")) == "", "no_code")
        .when(col("matches_tidied"), "misspelt")
        .when(not_null("last_registry_year"), "other_year")
        .otherwise("unknown")
    )
    return mark_matches(
        unmatched_df, code_lookup_df, ["edition", "tidied"], "matches_tidied"
    ).select(
        *SCHOOL_EDITION_KEY, "adoption_rows", "last_registry_year", cause.alias("cause")
    )


def schools_without_data(
    registry: DataFrame, adoptions: DataFrame, enrolment: DataFrame, year: int
) -> DataFrame:
    """Count a year's registered schools missing adoption or enrolment data, by region and type."""
    registered_df = filter_years(registry, [year]).filter(not_null("school_code"))
    schools_df = min_per_key(registered_df, ["school_code"], ["region", "school_type"])
    sources_by_flag = {
        "has_list": adoptions.filter(col("edition") == year),
        "has_enrolment": filter_years(enrolment, [year]),
    }
    for flag_column, source_df in sources_by_flag.items():
        present_df = (
            source_df.select("school_code")
            .distinct()
            .withColumn(flag_column, lit(True))
        )
        schools_df = schools_df.join(present_df, "school_code", "left")
    no_list = isnull("has_list")
    no_enrolment = isnull("has_enrolment")
    return schools_df.groupBy("region", "school_type").agg(
        count("*").alias("schools"),
        count_if(no_list).alias("without_list"),
        count_if(no_enrolment).alias("without_enrolment"),
        count_if(no_list & no_enrolment).alias("without_both"),
    )


def find_registry_duplicates(registry: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Return schools duplicated within a year and the extra adoption rows from join fan-out."""
    duplicates_df = (
        registry.filter(not_null(*SCHOOL_YEAR_KEY))
        .groupBy(*SCHOOL_COLUMNS)
        .count()
        .groupBy(*SCHOOL_YEAR_KEY)
        .agg(F.sum("count").alias("registry_rows"), count("*").alias("variants"))
        .filter(col("registry_rows") > 1)
    )
    adoption_counts_df = adoptions.groupBy(
        col("edition").alias("school_year"), "school_code"
    ).agg(count("*").alias("adoption_rows"))
    return (
        duplicates_df.join(adoption_counts_df, list(SCHOOL_YEAR_KEY), "left")
        .fillna(0, ["adoption_rows"])
        .withColumn("excess_rows", col("adoption_rows") * (col("registry_rows") - 1))
    )


def with_latest_registry(df: DataFrame, registry: DataFrame) -> DataFrame:
    """As-of join each row to its school's latest record with ``registry_year <= school_year``.

    A school's records get non-overlapping validity ranges, so each row matches at most one.
    """
    next_year = lead("registry_year").over(
        Window.partitionBy("school_code").orderBy("registry_year")
    )
    records_df = (
        school_attributes(registry, LATEST_ATTRIBUTES)
        .withColumnRenamed("school_year", "registry_year")
        .withColumn("_next_year", next_year)
    )
    year = col("school_year")
    is_effective = (col("registry_year") <= year) & (
        isnull("_next_year") | (year < col("_next_year"))
    )
    return lookup_join(
        df, records_df, ["school_code"], where=is_effective, salted=True
    ).drop("_next_year")
