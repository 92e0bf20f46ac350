"""Religious instruction opt-out metrics by territory, school type and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, when

from aulario.enrolment.anomalies import (
    DEFAULT_RULE,
    JumpRule,
    find_jumps,
    filter_valid_observations,
)
from aulario.functions.parsing import parse_unsigned_int
from aulario.functions.text import ascii_upper, not_null
from aulario.operators.joins import anti_join
from aulario.operators.ranking import median_of_ranked, rank_in_group, top_per_group
from aulario.registry.lookups import (
    roll_up_territories,
    school_attributes,
    school_regions,
)
from aulario.schemas import MASKED_COUNT_TEXT, SCHOOL_YEAR_KEY, SCHOOL_YEAR_STEP
from aulario.sources.typed import parse_head_count

TOP_SCHOOLS = 10


def yearly_totals(enrolment: DataFrame) -> DataFrame:
    """Sum ``students`` and ``opt_out`` over the valid rows of each school and year."""
    return (
        filter_valid_observations(enrolment)
        .groupBy(*SCHOOL_YEAR_KEY)
        .agg(
            F.sum("students").alias("students"),
            F.sum(col("students") - col("irc_students")).alias("opt_out"),
        )
    )


def opt_out_by_territory(
    enrolment: DataFrame, schools: DataFrame, rule: JumpRule = DEFAULT_RULE
) -> DataFrame:
    """Roll up yearly opt-outs by province, region and nation, excluding schools with a jump."""
    jumps = find_jumps(enrolment, schools, rule)
    territories = school_attributes(schools, ["region", "province"])
    with_territory = yearly_totals(enrolment).join(
        territories, list(SCHOOL_YEAR_KEY), "left"
    )
    totals = roll_up_territories(
        anti_join(with_territory, jumps, ["school_code"]),
        "school_year",
        students=F.sum("students"),
        opt_out=F.sum("opt_out"),
    )
    return totals.withColumn("opt_out_share", _share())


def opt_out_by_school_type(enrolment: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute the pooled and median per-school opt-out shares by year, kind and school type."""
    group_cols = ["school_year", "kind", "school_type"]
    school_types = school_attributes(
        schools.withColumn("school_type", ascii_upper("school_type")),
        ["kind", "school_type"],
    )
    with_type = (
        yearly_totals(enrolment)
        .join(school_types, list(SCHOOL_YEAR_KEY))
        .withColumn("share", _share())
    )
    return (
        rank_in_group(with_type, group_cols, ["share", "school_code"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("schools"),
            (F.sum("opt_out") / F.sum("students")).alias("opt_out_share"),
            median_of_ranked("share").alias("median_share"),
        )
    )


def opt_out_top_schools(
    enrolment: DataFrame, schools: DataFrame, top_n: int = TOP_SCHOOLS
) -> DataFrame:
    """Return the top schools by opt-out share per region and year, larger schools first on ties."""
    with_region = _with_region(yearly_totals(enrolment), schools).withColumn(
        "opt_out_share", _share()
    )
    order_by = [desc("opt_out_share"), desc("students"), "school_code"]
    return top_per_group(
        with_region, ["school_year", "region"], order_by, top_n
    ).select(
        "school_year",
        "region",
        "place",
        "school_code",
        "students",
        "opt_out",
        "opt_out_share",
    )


def opt_out_trend(enrolment: DataFrame, schools: DataFrame) -> DataFrame:
    """Compare each region's opt-out share year over year, using schools present in both years."""
    previous_year_window = (
        Window.partitionBy("school_code")
        .orderBy(col("school_year").cast("long"))
        .rangeBetween(-SCHOOL_YEAR_STEP, -SCHOOL_YEAR_STEP)
    )
    with_previous_year = (
        _with_region(yearly_totals(enrolment), schools)
        .withColumns(
            {
                f"{name}_before": F.sum(name).over(previous_year_window)
                for name in ("students", "opt_out")
            }
        )
        .filter(not_null("students_before"))
    )
    share_increased = _share() > col("opt_out_before") / col("students_before")
    return with_previous_year.groupBy("school_year", "region").agg(
        count("*").alias("schools"),
        (F.sum("opt_out_before") / F.sum("students_before")).alias("share_before"),
        (F.sum("opt_out") / F.sum("students")).alias("share_after"),
        count_if(share_increased).alias("schools_rising"),
    )


def opt_out_bounds(raw_enrolment: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute lower and upper bounds on opt-outs per region and year, given masked counts.

    A masked count can be anywhere from zero to the masking threshold, so this takes the raw
    published counts rather than the imputed ones.
    """

    def lower_bound(col_name: str) -> Column:
        return when(col(col_name) == MASKED_COUNT_TEXT, 0).otherwise(
            parse_unsigned_int(col_name)
        )

    def upper_bound(col_name: str) -> Column:
        return parse_head_count(col(col_name))

    row_bounds = raw_enrolment.select(
        *SCHOOL_YEAR_KEY,
        (
            (col("students") == MASKED_COUNT_TEXT)
            | (col("irc_students") == MASKED_COUNT_TEXT)
        ).alias("masked"),
        (lower_bound("students") - upper_bound("irc_students")).alias("low"),
        (upper_bound("students") - lower_bound("irc_students")).alias("high"),
    ).filter(not_null("low"))
    measures = {
        "row_count": count("*"),
        "masked_rows": count_if("masked"),
        "opt_out_min": F.sum(greatest("low", lit(0))),
        "opt_out_max": F.sum(greatest("high", lit(0))),
    }
    per_school = row_bounds.groupBy(*SCHOOL_YEAR_KEY).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return (
        _with_region(per_school, schools)
        .groupBy("school_year", "region")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _share() -> Column:
    return col("opt_out") / col("students")


def _with_region(school_year_totals: DataFrame, schools: DataFrame) -> DataFrame:
    return school_year_totals.join(
        school_regions(schools), list(SCHOOL_YEAR_KEY), "left"
    )
