"""Forecast a school's share of students in religious instruction (IRC) from prior years."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
)

from aulario.enrolment.anomalies import filter_valid_observations
from aulario.functions.text import not_null
from aulario.models.histories import array_median, clamp_share, yearly_shares
from aulario.sources.scratch import materialize

# A past share further than this from the school's median is treated as a reporting error.
ERROR_DISTANCE = 0.25
REGULARISATION = 1e-4


def forecast_irc_share(
    enrolment: DataFrame, schools: DataFrame, year: int
) -> DataFrame:
    """Return each school's predicted and actual share for a year, and its latest prior share.

    Fits a linear regression on prior years. The features are the school's latest and median
    shares, its latest and mean shares excluding apparent errors, and its peer group's share.
    To avoid leakage, neither training nor features use data from the target year or later. If
    there is no training data, the prediction falls back to the median share.
    """
    observations = filter_valid_observations(enrolment).filter(
        col("school_year") <= year
    )
    examples = materialize(_with_lag_features(yearly_shares(observations, schools)))
    train_df = examples.filter(col("school_year") < year)
    target_df = examples.filter(col("school_year") == year)
    if train_df.isEmpty():
        predictions = target_df.withColumn("prediction", col("usual_share"))
    else:
        estimator = LinearRegression(
            solver="normal", regParam=REGULARISATION, standardization=False
        )
        model = estimator.fit(train_df.withColumn("label", clamp_share(col("share"))))
        predictions = model.transform(target_df)
    return predictions.select(
        "school_code",
        "last_share",
        col("share").alias("actual_share"),
        clamp_share(col("prediction")).alias("predicted_share"),
    )


def _with_lag_features(shares: DataFrame) -> DataFrame:
    """Build ``features`` from prior years only, dropping rows that have no prior year."""
    school_window = Window.partitionBy("school_code").orderBy("school_year")
    prior_window = school_window.rowsBetween(Window.unboundedPreceding, -1)

    def is_inlier(share: Column) -> Column:
        return F.abs(share - col("usual_share")) <= ERROR_DISTANCE

    inlier_mean = try_divide(
        aggregate("sound", lit(0.0), lambda acc, x: acc + x), size("sound")
    )
    features = array(
        clamp_share(col("last_share")),
        col("usual_share"),
        coalesce(try_element_at("sound", lit(-1)), "usual_share"),
        coalesce(inlier_mean, "usual_share"),
        col("last_peer_share"),
    )
    history = sort_array(
        collect_list(struct("school_year", "possible")).over(prior_window)
    )
    return (
        shares.withColumn("possible", clamp_share(col("share")))
        .withColumns(
            {
                "last_share": lag("share").over(school_window),
                "last_peer_share": lag("peer_share").over(school_window),
                "past": history["possible"],
            }
        )
        .filter(not_null("last_share"))
        .withColumn(
            "usual_share", array_median(array_append("past", col("last_peer_share")))
        )
        .withColumn("sound", F.filter("past", is_inlier))
        .select(
            "school_code",
            "school_year",
            "share",
            "last_share",
            "usual_share",
            array_to_vector(features).alias("features"),
        )
    )
