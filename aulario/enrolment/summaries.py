"""Enrolment summaries joined to the school registry, and control totals for auditing a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from aulario.operators.joins import skew_left_join
from aulario.schemas import ENROLMENT_COLUMNS, IRC_MASKED_FLAG, SCHOOL_YEAR_KEY
from aulario.sources.typed import unmask_counts

# Coverage report labels: matched in the registry, unmatched, and total.
MATCHED_LABEL = "SÌ"
UNMATCHED_LABEL = "NO"
TOTAL_LABEL = "TOTALE"

SUMMARY_ATTRIBUTES = (
    "area",
    "region",
    "province",
    "postcode",
    "town_code",
    "town",
    "school_name",
    "school_type",
    "kind",
)


def opt_out_count() -> Column:
    """Count students not in IRC (may be negative). An unparseable IRC count is treated as zero."""
    irc_students = when(col("irc_unreadable"), 0).otherwise(col("irc_students"))
    return col("students") - irc_students


def enrolment_summary(enrolment: DataFrame, schools: DataFrame) -> DataFrame:
    """Add opt-out counts to enrolment rows and left join the registry on school and year.

    A row appears once per matching registry row. Unmatched rows are kept with null attributes.
    """
    counts = enrolment.select(*ENROLMENT_COLUMNS, opt_out_count().alias("opt_out"))
    attributes = schools.select(*SCHOOL_YEAR_KEY, *SUMMARY_ATTRIBUTES)
    return skew_left_join(counts, attributes, SCHOOL_YEAR_KEY, salted=True).select(
        *SCHOOL_YEAR_KEY,
        "students",
        "irc_students",
        "opt_out",
        *SUMMARY_ATTRIBUTES,
        "quality_flag"
    )


def registry_coverage(enrolment: DataFrame, schools: DataFrame) -> DataFrame:
    """Count ``enrolment_summary`` rows per year: matched (non-null area), unmatched and total.

    Labels with no rows are omitted. Per-key counts are multiplied to avoid the row-level join.
    """
    enrolment_counts = enrolment.groupBy(*SCHOOL_YEAR_KEY).agg(count("*").alias("rows"))
    registry_counts = schools.groupBy(*SCHOOL_YEAR_KEY).agg(
        count("*").alias("registrations"), count("area").alias("with_area")
    )
    total = F.sum(col("rows") * coalesce("registrations", lit(1)))
    matched = F.sum(col("rows") * coalesce("with_area", lit(0)))
    return (
        enrolment_counts.join(registry_counts, list(SCHOOL_YEAR_KEY), "left")
        .groupBy("school_year")
        .agg(
            matched.alias(MATCHED_LABEL),
            (total - matched).alias(UNMATCHED_LABEL),
            total.alias(TOTAL_LABEL),
        )
        .unpivot(
            "school_year",
            [MATCHED_LABEL, UNMATCHED_LABEL, TOTAL_LABEL],
            "match_label",
            "row_count",
        )
        .filter(col("row_count") > 0)
        .select("match_label", "school_year", "row_count")
        .orderBy("school_year", "match_label")
    )


def enrolment_audit(raw_enrolment: DataFrame) -> DataFrame:
    """Report loaded, rejected and masked row counts and student totals per source file."""
    is_loaded = col("students").isNotNull()

    def sum_students_if(condition: Column) -> Column:
        return F.sum(when(condition & is_loaded, col("students")).otherwise(0))

    return (
        unmask_counts(raw_enrolment)
        .groupBy("source_file", "school_year")
        .agg(
            count_if(is_loaded).alias("rows_loaded"),
            count_if(~is_loaded).alias("rows_rejected"),
            count_if(is_loaded & isnotnull("quality_flag")).alias("masked_rows"),
            sum_students_if(lit(True)).alias("students"),
            sum_students_if(col("quality_flag") == IRC_MASKED_FLAG).alias(
                "students_irc_masked"
            ),
        )
    )


def mean_irc_students(enrolment: DataFrame) -> DataFrame:
    """Compute each school's mean IRC student count over all its rows, including imputed counts."""
    return enrolment.groupBy("school_code").agg(
        avg("irc_students").alias("mean_irc_students")
    )
