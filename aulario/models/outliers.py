"""Outlier scores for each school and year, relative to schools of a similar size.

The anomaly check's fixed threshold considers only shares, ignores school size, and cannot tell
which of two years is wrong. This model estimates the expected spread from the data instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    asin,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    log2,
    percentile_approx,
    size,
    sqrt,
    struct,
    when,
)

from aulario.enrolment.anomalies import DEFAULT_RULE, JumpRule, find_jumps
from aulario.functions.text import not_null
from aulario.models.histories import array_median, clamp_share, yearly_shares
from aulario.operators.joins import lookup_join, mark_matches
from aulario.schemas import SCHOOL_YEAR_KEY
from aulario.sources.scratch import materialize

# Minimum robust z-score for a year to be flagged as an outlier.
OUTLIER_THRESHOLD = 5.0

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MEASURES = ("share", "size")


def score_enrolment_outliers(
    enrolment: DataFrame,
    schools: DataFrame,
    threshold: float = OUTLIER_THRESHOLD,
    rule: JumpRule = DEFAULT_RULE,
) -> DataFrame:
    """Score every school and year that has unmasked counts.

    Each year's share and size are compared with the median of the school's other years, with the
    peer share as a tie-breaker and fallback. The spread of these residuals is estimated per
    stratum, defined by size bucket and whether the school has other years. The estimate uses
    quartiles, so it is robust to the outliers themselves.

    Returns:
        Per school and year: ``students`` and ``share`` with their expected values; ``score``, the
        larger of the two absolute robust z-scores; ``is_outlier``, also true for
        impossible counts; the ``likely_cause`` of an outlier; and ``caught_by_threshold``, whether
        the anomaly check flags the school.
    """
    unmasked = enrolment.filter(
        not_null("school_code", "irc_students") & isnull("quality_flag")
    )
    school_years = materialize(_with_expected_values(yearly_shares(unmasked, schools)))
    stratum_quartiles = school_years.groupBy("stratum").agg(
        *(
            percentile_approx(f"{measure}_gap", [0.25, 0.5, 0.75]).alias(
                f"{measure}_quartiles"
            )
            for measure in _MEASURES
        )
    )
    scored = (
        lookup_join(school_years, stratum_quartiles, ["stratum"], nulls_match=True)
        .withColumns(
            {f"{measure}_score": _robust_z_score(measure) for measure in _MEASURES}
        )
        .withColumn("score", greatest("share_score", "size_score", lit(0.0)))
        .withColumn("likely_cause", _likely_cause(threshold))
    )
    jumps = find_jumps(enrolment, schools, rule)
    return mark_matches(scored, jumps, ["school_code"], "caught_by_threshold").select(
        *SCHOOL_YEAR_KEY,
        "students",
        "expected_students",
        "share",
        "expected_share",
        "score",
        isnotnull("likely_cause").alias("is_outlier"),
        "likely_cause",
        "caught_by_threshold",
    )


def _with_expected_values(shares: DataFrame) -> DataFrame:
    history = collect_list(struct("school_year", "share", "students"))
    other_years = F.filter(
        "history", lambda entry: entry.school_year != col("school_year")
    )
    own_shares = array_compact(col("others.share"))
    # The peer share breaks the tie between two middle values, or is the fallback with no other years.
    reference_shares = array_append(
        own_shares, when(size(own_shares) % 2 == 0, col("peer_share"))
    )
    size_bucket = floor(log2(coalesce("expected_students", "students") + 1))
    stratum = struct(
        size_bucket.alias("size"), (size("others") > 0).alias("has_other_years")
    )
    return (
        shares.withColumn("history", history.over(Window.partitionBy("school_code")))
        .withColumn("others", other_years)
        .withColumns(
            {
                "expected_share": clamp_share(array_median(reference_shares)),
                "expected_students": array_median(col("others.students")),
            }
        )
        .withColumns(
            {
                "share_gap": _arcsine_transform("share")
                - _arcsine_transform("expected_share"),
                "size_gap": log1p("students") - log1p("expected_students"),
                "stratum": stratum,
            }
        )
        .drop("history", "others")
    )


def _arcsine_transform(share_col: str) -> Column:
    """Apply the variance-stabilising arcsine square root transform to a share."""
    return 2 * asin(sqrt(clamp_share(col(share_col))))


def _robust_z_score(measure: str) -> Column:
    """Return a residual's distance from its stratum median, in robust standard deviations.

    The scale is floored at half the sampling error for a school of that size, which prevents
    inflated scores in strata where most schools report the same figures every year.
    """
    q1, median, q3 = (col(f"{measure}_quartiles")[index] for index in range(3))
    sampling_error = 1 / sqrt(coalesce("expected_students", "students") + 1)
    scale = greatest((q3 - q1) / _NORMAL_IQR, sampling_error / 2)
    return F.abs(col(f"{measure}_gap") - median) / scale


def _likely_cause(threshold: float) -> Column:
    share = col("share")
    expected = col("expected_share")
    complement_fits = F.abs(1 - share - expected) < F.abs(share - expected) / 3
    return (
        when(share > 1, "more_irc_than_pupils")
        .when(col("score") < threshold, None)
        .when(col("students") == 0, "no_pupils")
        .when(col("score") == col("size_score"), "unusual_size")
        .when(share == 0, "no_irc_pupils")
        .when(complement_fits, "opt_outs_reported")
        .otherwise("unusual_share")
    )
