"""Uptake of listed books by school, institute, territory, grade and edition.

Every function expects adoptions with corrected ISBNs. Unlike the core reports, these count each
school once, even if it has duplicate registry records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from aulario.functions.parsing import parse_unsigned_int
from aulario.functions.text import not_null
from aulario.operators.joins import semi_join, mark_matches
from aulario.registry.lookups import (
    rename_year_to_edition,
    filter_school_type,
    is_valid_code,
    roll_up_territories,
    school_attributes,
)
from aulario.reports.adoptions import filter_isbns, mark_listed
from aulario.schemas import CLASS_KEY, PRIMARY_LEVEL, PRIMARY_SCHOOL, SCHOOL_EDITION_KEY

GRADES = (1, 2, 3, 4, 5)


def listed_share_by_school(
    adoptions: DataFrame, schools: DataFrame, listed_books: DataFrame
) -> DataFrame:
    """Compute each primary school's ratio of listed adoptions to estimated class count."""
    per_school = (
        mark_listed(adoptions, listed_books)
        .groupBy(*SCHOOL_EDITION_KEY, "title")
        .agg(count("*").alias("rows"), count_if("listed").alias("listed_rows"))
        .groupBy(*SCHOOL_EDITION_KEY)
        .agg(
            F.max("rows").alias("class_count"),
            F.sum("listed_rows").alias("listed_rows"),
        )
    )
    primary_schools = rename_year_to_edition(
        filter_school_type(schools, PRIMARY_SCHOOL)
    )
    school_keys = primary_schools.select(*SCHOOL_EDITION_KEY).distinct()
    return per_school.join(school_keys, list(SCHOOL_EDITION_KEY)).withColumn(
        "listed_share", col("listed_rows") / col("class_count")
    )


def listed_uptake_by_territory(
    adoptions: DataFrame, schools: DataFrame, listed_books: DataFrame
) -> DataFrame:
    """Compute the share of primary schools with a listed book by province, region and nation."""
    primary_schools = filter_school_type(schools, PRIMARY_SCHOOL)
    locations = rename_year_to_edition(
        school_attributes(primary_schools, ["region", "province"])
    )
    flagged_schools = mark_matches(
        semi_join(locations, adoptions, ["edition"]),
        filter_isbns(adoptions, listed_books),
        SCHOOL_EDITION_KEY,
        "adopts",
    )
    totals = roll_up_territories(
        flagged_schools,
        "edition",
        schools=count("*"),
        adopting_schools=count_if("adopts"),
    )
    return totals.withColumn("uptake", col("adopting_schools") / col("schools"))


def listed_by_institute(
    adoptions: DataFrame, schools: DataFrame, listed_books: DataFrame
) -> DataFrame:
    """Return one contact row per edition and institute whose schools adopt listed books.

    A school with no parent institute or no registry record falls back to its own school code.
    """
    per_school = (
        filter_isbns(adoptions.filter(not_null("school_code")), listed_books)
        .groupBy(*SCHOOL_EDITION_KEY)
        .count()
    )
    parents = (
        rename_year_to_edition(schools.filter(is_valid_code("parent_code")))
        .groupBy(*SCHOOL_EDITION_KEY)
        .agg(F.min("parent_code").alias("parent_code"))
    )
    per_institute = (
        per_school.join(parents, list(SCHOOL_EDITION_KEY), "left")
        .groupBy("edition", coalesce("parent_code", "school_code").alias("school_code"))
        .agg(count("*").alias("adopting_schools"), F.sum("count").alias("listed_rows"))
    )
    contacts = rename_year_to_edition(
        school_attributes(schools, ["school_name", "email"])
    )
    return per_institute.join(contacts, list(SCHOOL_EDITION_KEY), "left").select(
        "edition",
        col("school_code").alias("institute_code"),
        col("school_name").alias("institute_name"),
        "email",
        "adopting_schools",
        "listed_rows",
    )


def listed_change_between_editions(
    adoptions: DataFrame, listed_books: DataFrame, year_before: int, year_after: int
) -> DataFrame:
    """Classify schools as having ``started``, ``continued`` or ``stopped`` adopting listed books.

    A missing adoption list in either edition does not imply a change in adoption, so those
    schools are labelled ``first_list`` or ``no_list`` instead.
    """
    is_before = col("edition") == year_before
    is_after = col("edition") == year_after
    per_school = (
        mark_listed(
            adoptions.filter((is_before | is_after) & not_null("school_code")),
            listed_books,
        )
        .groupBy("school_code")
        .agg(
            count_if(is_before & col("listed")).alias("listed_before"),
            count_if(is_after & col("listed")).alias("listed_after"),
            bool_or(is_before).alias("list_before"),
            bool_or(is_after).alias("list_after"),
        )
    )
    adopted_before = col("listed_before") > 0
    adopted_after = col("listed_after") > 0
    status = (
        when(adopted_before & adopted_after, "continued")
        .when(~col("list_before"), "first_list")
        .when(~col("list_after"), "no_list")
        .when(adopted_after, "started")
        .otherwise("stopped")
    )
    return per_school.filter(adopted_before | adopted_after).select(
        "school_code", "listed_before", "listed_after", status.alias("status")
    )


def listed_books_by_grade(adoptions: DataFrame, listed_books: DataFrame) -> DataFrame:
    """Count adoptions per edition, listed book and grade, with zeros for unadopted books."""
    grade = coalesce(parse_unsigned_int(col("grade").cast("string")), lit(0))
    conditions = {f"grade_{number}": col("grade") == number for number in GRADES}
    conditions["other_grade"] = ~col("grade").isin(*GRADES)
    counts = (
        filter_isbns(adoptions, listed_books)
        .withColumn("grade", grade)
        .groupBy("edition", "isbn")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            count_distinct("school_code").alias("schools"),
        )
    )
    editions = (
        adoptions.select("edition").distinct().agg(collect_list("edition")).scalar()
    )
    all_books = listed_books.select("isbn", editions.alias("editions")).select(
        explode("editions").alias("edition"), "isbn"
    )
    return all_books.join(counts, ["edition", "isbn"], "left").fillna(
        0, [*conditions, "schools"]
    )


def class_count_check(adoptions: DataFrame) -> DataFrame:
    """Compare each primary school's distinct class count with the estimate from its top title."""
    primary_rows = adoptions.filter(
        (col("level") == PRIMARY_LEVEL) & not_null("school_code")
    )
    estimated_counts = (
        primary_rows.groupBy(*SCHOOL_EDITION_KEY, "title")
        .count()
        .groupBy(*SCHOOL_EDITION_KEY)
        .agg(F.max("count").alias("estimated_classes"))
    )
    distinct_counts = primary_rows.groupBy(*SCHOOL_EDITION_KEY).agg(
        count_distinct(*CLASS_KEY[1:]).alias("distinct_classes")
    )
    return estimated_counts.join(distinct_counts, list(SCHOOL_EDITION_KEY)).withColumn(
        "difference", col("estimated_classes") - col("distinct_classes")
    )
