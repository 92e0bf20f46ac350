"""Anomaly detection for jumps in a school's religious instruction (IRC) participation share.

Each school's valid rows are ordered by year, student count and IRC student count, and each row is
compared with the previous one, even across missing years. All functions expect the typed
enrolment table before anomaly flags are applied.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    format_string,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from aulario.functions import shares
from aulario.functions.text import not_null
from aulario.operators.joins import semi_join, mark_matches
from aulario.operators.merging import pop_partitions_with_keys
from aulario.operators.spreading import repeat_rows
from aulario.registry.lookups import filter_years
from aulario.schemas import TEMPORAL_INCONSISTENCY_FLAG, SCHOOL_YEAR_KEY
from aulario.sources.scratch import materialize
from aulario.sources.warehouse import Warehouse

OBSERVATION_COLUMNS = (*SCHOOL_YEAR_KEY, "students", "irc_students")
SWEEP_THRESHOLDS = (0.25, 0.5, 0.75, 1.0, 2.0, 4.0)


@dataclass(frozen=True)
class JumpRule:
    """Configuration for jump detection.

    Attributes:
        threshold: The change, relative to the smaller share, that a jump must exceed.
        cohort_years: Only schools registered in one of these years are checked.
        fail_on_zero: Fail the job on a zero share, for which the relative change is undefined.
            By default, a change to or from zero counts as a jump.
    """

    threshold: float = 0.75
    cohort_years: tuple[int, ...] = (202122, 202223)
    fail_on_zero: bool = False

    def jumps(self, threshold: float | None = None) -> Column:
        """Build the jump predicate, optionally overriding the rule's threshold."""
        previous = col("previous_share")
        current = col("share")
        is_jump = shares.is_jump(
            previous, current, self.threshold if threshold is None else threshold
        )
        if not self.fail_on_zero:
            return is_jump
        error_message = format_string(
            "school %s has an IRC share of zero", "school_code"
        )
        return when(previous * current == 0, raise_error(error_message)).otherwise(
            is_jump
        )


DEFAULT_RULE = JumpRule()


def filter_valid_observations(enrolment: DataFrame) -> DataFrame:
    """Keep unflagged rows with a school code, an IRC count and a positive student count."""
    return enrolment.filter(
        not_null("school_code", "irc_students")
        & isnull("quality_flag")
        & (col("students") > 0)
    )


def distinct_cohort(schools: DataFrame, rule: JumpRule = DEFAULT_RULE) -> DataFrame:
    """Return the cohort's distinct (code, type) pairs. A school with two types appears twice."""
    return (
        filter_years(schools, rule.cohort_years)
        .select("school_code", "school_type")
        .distinct()
    )


def cohort_course_length(
    schools: DataFrame, rule: JumpRule = DEFAULT_RULE
) -> DataFrame:
    """Return the cohort sorted by school code, with each type's course length in years."""
    course_years = shares.course_length(col("school_type"))
    cohort = distinct_cohort(schools, rule).withColumn("course_years", course_years)
    return cohort.orderBy("school_code", "school_type")


def count_observations(enrolment: DataFrame) -> DataFrame:
    """Deduplicate valid observations and record each one's row count in ``copies``."""
    return (
        filter_valid_observations(enrolment)
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(count("*").alias("copies"))
    )


def filter_to_cohort(
    df: DataFrame, schools: DataFrame, rule: JumpRule = DEFAULT_RULE
) -> DataFrame:
    """Keep the rows of cohort schools, across all years."""
    return semi_join(df, filter_years(schools, rule.cohort_years), ["school_code"])


def add_previous_observation(observations: DataFrame) -> DataFrame:
    """Add ``share``, ``previous_year`` and ``previous_share`` to deduplicated observations.

    The lag is computed in two stages to avoid putting all of a school's rows in one window
    partition. Rows are first ordered within groups of the same school, year and student count.
    A second window over only the first row of each group then fetches the last observation of
    the school's previous group.
    """
    group_window = Window.partitionBy(*SCHOOL_YEAR_KEY, "students")
    with_group_lag = observations.withColumns(
        {
            "irc_before": lag("irc_students").over(
                group_window.orderBy("irc_students")
            ),
            "irc_at_end": F.max("irc_students").over(group_window),
        }
    )

    def build_observation(irc_col: str) -> Column:
        share = shares.participation_ratio(col(irc_col), col("students"))
        return struct(col("school_year").alias("year"), share.alias("share"))

    has_previous_in_group = isnotnull("irc_before")
    salt = when(
        has_previous_in_group, xxhash64("school_year", "students", "irc_students")
    )
    first_rows_window = Window.partitionBy("school_code", salt).orderBy(
        "school_year", "students"
    )
    previous = when(has_previous_in_group, build_observation("irc_before")).otherwise(
        lag(build_observation("irc_at_end")).over(first_rows_window)
    )
    return with_group_lag.withColumn("previous", previous).select(
        *observations.columns,
        build_observation("irc_students")["share"].alias("share"),
        col("previous.year").alias("previous_year"),
        col("previous.share").alias("previous_share"),
    )


def cohort_series(
    enrolment: DataFrame, schools: DataFrame, rule: JumpRule = DEFAULT_RULE
) -> DataFrame:
    """Return the cohort's distinct observations, each paired with the previous one."""
    return add_previous_observation(
        filter_to_cohort(count_observations(enrolment), schools, rule)
    )


def find_jumps(
    enrolment: DataFrame, schools: DataFrame, rule: JumpRule = DEFAULT_RULE
) -> DataFrame:
    """Return each jump with both years and shares. ``change`` is null if either share is zero."""
    change = shares.symmetric_change(col("previous_share"), col("share"))
    return (
        cohort_series(enrolment, schools, rule)
        .filter(rule.jumps())
        .select(
            "school_code", "previous_year", "school_year", "previous_share", "share"
        )
        .withColumn("change", change)
    )


def signed_changes(
    enrolment: DataFrame, schools: DataFrame, rule: JumpRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the signed relative ``change`` between consecutive rows, including duplicates."""
    series = cohort_series(enrolment, schools, rule)

    def build_transition(year_col: str, share_col: str, repeat_count: Column) -> Column:
        change = shares.signed_change(col(share_col), col("share"))
        return struct(
            col(year_col).alias("previous_year"),
            change.alias("change"),
            repeat_count.alias("times"),
        )

    from_previous = build_transition(
        "previous_year", "previous_share", not_null("previous_year").cast("long")
    )
    from_duplicate = build_transition("school_year", "share", col("copies") - 1)
    transitions = series.select(
        *SCHOOL_YEAR_KEY, inline(array(from_previous, from_duplicate))
    )
    return repeat_rows(transitions, col("times")).select(
        "school_code", "previous_year", "school_year", "change"
    )


def flag_schools(enrolment: DataFrame, jumps: DataFrame) -> DataFrame:
    """Flag all rows of schools with a jump, overwriting any masked-count flag."""
    return _flag_jumps(enrolment, jumps, ["school_code"])


def flag_years(enrolment: DataFrame, jumps: DataFrame) -> DataFrame:
    """Flag only the school's rows for the year in which each jump ends."""
    return _flag_jumps(enrolment, jumps, SCHOOL_YEAR_KEY)


def store_flags(
    warehouse: Warehouse,
    schools: DataFrame,
    rule: JumpRule = DEFAULT_RULE,
    whole_schools: bool = True,
) -> None:
    """Run the anomaly check on the stored ``enrolment`` table and write the flags atomically.

    Flagged rows are no longer valid observations, so a rerun would compare the years on either
    side of them. To stay idempotent, the rule and a checksum of the head counts are stored with
    the flags, and rerunning the same check on the same counts is a no-op.
    """
    flag_fn, join_keys = (
        (flag_schools, ["school_code"])
        if whole_schools
        else (flag_years, SCHOOL_YEAR_KEY)
    )
    enrolment = warehouse.read("enrolment")
    property_key = (
        f"{flag_fn.__name__} above {rule.threshold} in {sorted(rule.cohort_years)}"
    )
    checksum = str(
        enrolment.agg(
            F.sum(xxhash64(*OBSERVATION_COLUMNS).cast("decimal(20)"))
        ).first()[0]
    )
    if warehouse.properties.get(property_key) == checksum:
        return
    jumps = materialize(find_jumps(enrolment, schools, rule).select(*join_keys))
    with warehouse.change() as txn:
        affected_rows = pop_partitions_with_keys(txn, "enrolment", jumps)
        if affected_rows is not None:
            txn.properties[property_key] = checksum
            txn.append("enrolment", flag_fn(affected_rows, jumps))


def anomaly_summary(
    enrolment: DataFrame, schools: DataFrame, rule: JumpRule = DEFAULT_RULE
) -> DataFrame:
    """Return a single row of summary metrics for the anomaly check.

    A cohort school counts as examined if it has an unflagged row, even one with no students.
    ``school_visits`` counts an examined school once per school type in the cohort, but only
    once if it has a jump, since its rows are flagged after the first visit.
    """
    metric_dfs = {
        "types": distinct_cohort(schools, rule),
        "rows": enrolment.filter(not_null("school_code") & isnull("quality_flag")),
        "jumps": find_jumps(enrolment, schools, rule),
    }
    tagged_dfs = (
        df.select("school_code", lit(name).alias("of"))
        for name, df in metric_dfs.items()
    )
    per_school = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("school_code")
        .agg(*(count_if(col("of") == name).alias(name) for name in metric_dfs))
    )
    is_examined = (col("types") > 0) & (col("rows") > 0)
    is_flagged = col("jumps") > 0
    return per_school.agg(
        F.sum("types").alias("cohort_pairs"),
        count_if(is_examined).alias("schools_examined"),
        F.sum(when(is_flagged, 1).when(is_examined, col("types"))).alias(
            "school_visits"
        ),
        count_if(is_flagged).alias("schools_flagged"),
        F.sum("jumps").alias("jumps"),
    ).fillna(0)


def school_history(
    enrolment: DataFrame, schools: DataFrame, rule: JumpRule = DEFAULT_RULE
) -> DataFrame:
    """Return the formatted history and mean share of each school with a jump.

    The history has one ``year: irc/total`` line per valid row. Only the distinct observations of
    those schools are collected into arrays; duplicates are expanded at the end.
    """
    flagged_observations = semi_join(
        count_observations(enrolment),
        find_jumps(enrolment, schools, rule),
        ["school_code"],
    )
    sorted_observations = sort_array(
        collect_list(struct("school_year", "students", "irc_students", "copies"))
    )

    def format_lines(obs: Column) -> Column:
        line = format_string(
            "%d: %d/%d", obs.school_year, obs.irc_students, obs.students
        )
        return array_repeat(line, obs.copies.cast("int"))

    share = shares.participation_ratio(col("irc_students"), col("students"))
    return flagged_observations.groupBy("school_code").agg(
        array_join(flatten(transform(sorted_observations, format_lines)), "\n").alias(
            "history"
        ),
        (F.sum(share * col("copies")) / F.sum("copies")).alias("mean_share"),
    )


def threshold_sweep(
    enrolment: DataFrame,
    schools: DataFrame,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    rule: JumpRule = DEFAULT_RULE,
) -> DataFrame:
    """Count the jumps, schools and valid rows each threshold would flag, in a single pass."""
    threshold_by_col = {
        f"jumps_{index}": float(value) for index, value in enumerate(thresholds)
    }
    per_school = (
        cohort_series(enrolment, schools, rule)
        .groupBy("school_code")
        .agg(
            F.sum("copies").alias("rows"),
            *(
                count_if(rule.jumps(value)).alias(name)
                for name, value in threshold_by_col.items()
            ),
        )
    )
    threshold_metrics = [
        struct(
            lit(value).alias("threshold"),
            F.sum(name).alias("jumps"),
            count_if(col(name) > 0).alias("schools_flagged"),
            F.sum(when(col(name) > 0, col("rows"))).alias("rows_flagged"),
        )
        for name, value in threshold_by_col.items()
    ]
    totals = per_school.agg(array(*threshold_metrics).alias("outcomes"))
    return totals.select(inline("outcomes")).fillna(0)


def _flag_jumps(
    enrolment: DataFrame, jumps: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    flag = when(col("_jumps"), TEMPORAL_INCONSISTENCY_FLAG).otherwise(
        col("quality_flag")
    )
    marked = mark_matches(enrolment, jumps, join_keys, "_jumps", salted=True)
    return marked.withColumn("quality_flag", flag).drop("_jumps")
