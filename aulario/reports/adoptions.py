"""Core adoption reports: class counts per title and school.

The reports count joined adoption and registry rows, so duplicates on either side increase the
count. Both sides are pre-aggregated and their counts multiplied, so the join processes one row
per school and title regardless of how many input rows a school has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct

from aulario.operators.joins import broadcast_if_small, skew_left_join
from aulario.registry.lookups import filter_school_type, filter_years
from aulario.schemas import PRIMARY_SCHOOL, SCHOOL_COLUMNS

SCHOOL_IDENTITY = ("school_code", "school_name", "school_type", "town", "region")
LISTED_COLUMNS = (
    "classes",
    "title",
    "school_code",
    "parent_code",
    "school_name",
    "school_type",
    "town",
    "province",
    "region",
)
PRIMARY_COLUMNS = tuple(name for name in LISTED_COLUMNS if name != "parent_code")


def filter_isbns(adoptions: DataFrame, listed_books: DataFrame) -> DataFrame:
    """Filter adoptions to listed books. ISBN corrections must already be applied."""
    return adoptions.join(
        broadcast_if_small(listed_books.select("isbn")), "isbn", "left_semi"
    )


def mark_listed(adoptions: DataFrame, listed_books: DataFrame) -> DataFrame:
    """Add a boolean ``listed`` column that flags adoptions of listed books."""
    books = broadcast_if_small(
        listed_books.select("isbn", lit(True).alias("listed")).distinct()
    )
    return adoptions.join(books, "isbn", "left").fillna(False, ["listed"])


def listed_adoptions(
    adoptions: DataFrame, schools: DataFrame, listed_books: DataFrame, year: int
) -> DataFrame:
    """Count adopting classes per school and listed title, sorted by count descending.

    Adoptions with no matching school in that year's registry are kept and grouped into one row
    per title, with all school columns null.
    """
    title_counts = _count_titles(filter_isbns(adoptions, listed_books))
    registered = _count_registrations(
        filter_years(schools, [year]), ["parent_code", "province"]
    )
    joined = title_counts.join(registered, col("adopter") == col("school_code"), "left")
    class_count = F.sum(col("adoptions") * coalesce("registrations", lit(1)))
    report = joined.groupBy(*LISTED_COLUMNS[1:]).agg(class_count.alias("classes"))
    return report.select(*LISTED_COLUMNS).orderBy(*report_sort_order())


def listed_adoptions_with_parent(
    report: DataFrame, schools: DataFrame, year: int | None = None
) -> DataFrame:
    """Add the registry columns of each school's parent institute, prefixed with ``institute_``.

    Each report row is repeated for every matching institute row, so it appears once per registry
    year unless ``year`` is given.
    """
    institutes = schools if year is None else filter_years(schools, [year])
    aliases = {name: f"institute_{name}" for name in SCHOOL_COLUMNS}
    parent_records = institutes.select(
        col("school_code").alias("parent_code"),
        *(col(name).alias(alias) for name, alias in aliases.items()),
    )
    joined = skew_left_join(report, parent_records, ["parent_code"])
    return joined.select(*report.columns, *aliases.values())


def primary_adoptions(adoptions: DataFrame, schools: DataFrame, year: int) -> DataFrame:
    """Count classes per registered primary school and title, sorted by count descending."""
    primary_schools = filter_school_type(filter_years(schools, [year]), PRIMARY_SCHOOL)
    registered = _count_registrations(primary_schools, ["province"])
    joined = _count_titles(adoptions).join(
        registered, col("adopter") == col("school_code")
    )
    report = joined.withColumn("classes", col("adoptions") * col("registrations"))
    return report.select(*PRIMARY_COLUMNS).orderBy(*report_sort_order())


def classes_per_school(primary_report: DataFrame) -> DataFrame:
    """Estimate each primary school's number of classes from its most adopted title."""
    estimates = primary_report.groupBy("school_code").agg(
        F.max("classes").alias("class_count")
    )
    return estimates.select("class_count", "school_code")


def report_sort_order() -> list[Column | str]:
    """Return the report sort order: ``classes`` descending, with deterministic tie-breakers."""
    return [desc("classes"), "title", *SCHOOL_IDENTITY]


def _count_titles(adoptions: DataFrame) -> DataFrame:
    by_title = adoptions.groupBy(col("school_code").alias("adopter"), "title")
    return by_title.agg(count("*").alias("adoptions"))


def _count_registrations(schools: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Count registry rows per ``SCHOOL_IDENTITY``, taking ``extra_cols`` from the minimum row."""
    counts = schools.groupBy(*SCHOOL_IDENTITY).agg(
        count("*").alias("registrations"), F.min(struct(*extra_cols)).alias("carried")
    )
    return counts.select(*SCHOOL_IDENTITY, "registrations", "carried.*")
