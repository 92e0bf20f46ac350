"""Predict which primary schools will adopt a listed book in the next edition."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
)

from aulario.enrolment.anomalies import filter_valid_observations
from aulario.functions.text import not_null
from aulario.models.folds import NUM_FOLDS, assign_fold
from aulario.operators.joins import lookup_join
from aulario.operators.ranking import max_per_key
from aulario.operators.spreading import run_concurrently
from aulario.reports.adoptions import mark_listed
from aulario.schemas import PRIMARY_LEVEL, PRIVATE
from aulario.sources.scratch import materialize

# Weight of the ridge penalty, in schools. It stabilises small samples and barely affects large ones.
PRIOR_SCHOOLS = 25
MAX_ITERATIONS = 15


def predict_listed_adoption(
    adoptions: DataFrame,
    listed_books: DataFrame,
    enrolment: DataFrame,
    schools: DataFrame,
    base_year: int,
    target_year: int,
) -> DataFrame:
    """Predict the target-year adoption ``probability`` of each primary school in both editions.

    Fits a logistic regression on features known in the base year: the school's list, its
    opt-outs, its kind, and the uptake in its region. Predictions are out-of-fold: each fold is
    scored by a model trained on the other folds.
    """
    dataset = _build_school_dataset(
        adoptions, listed_books, enrolment, schools, base_year, target_year
    )
    examples = materialize(
        _with_regional_uptake(materialize(dataset)).select(
            "school_code",
            "adopted_before",
            "adopted",
            col("adopted").cast("double").alias("label"),
            array_to_vector(array(*_feature_columns())).alias("features"),
            assign_fold("school_code").alias("fold"),
        )
    )
    label_counts = (
        examples.groupBy("fold", "label").agg(count("*").alias("schools")).collect()
    )

    def score_fold(fold: int) -> DataFrame:
        held_out = examples.filter(col("fold") == fold)
        train_counts = [row for row in label_counts if row.fold != fold]
        train_labels = {row.label for row in train_counts}
        if len(train_labels) < 2:
            return held_out.withColumn(
                "probability", lit(max(train_labels, default=0.5))
            )
        reg_param = PRIOR_SCHOOLS / sum(row.schools for row in train_counts)
        estimator = LogisticRegression(
            regParam=reg_param, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        model = estimator.fit(examples.filter(col("fold") != fold))
        # Score manually: the model holds its session, which is not serialisable after an Observation.
        features = vector_to_array(col("features"))
        weights = model.coefficients.toArray().tolist()
        log_odds = model.intercept + sum(
            features[i] * weight for i, weight in enumerate(weights)
        )
        return held_out.withColumn("probability", 1 / (1 + exp(-log_odds)))

    scored = reduce(
        DataFrame.union,
        run_concurrently(examples.sparkSession, score_fold, range(NUM_FOLDS)),
    )
    return scored.select("school_code", "adopted_before", "adopted", "probability")


def _build_school_dataset(
    adoptions: DataFrame,
    listed_books: DataFrame,
    enrolment: DataFrame,
    schools: DataFrame,
    base_year: int,
    target_year: int,
) -> DataFrame:
    """Build one row per school, keeping only the ``adopted`` label from the target edition."""
    is_base = col("edition") == base_year
    is_target = col("edition") == target_year
    is_primary = col("level") == PRIMARY_LEVEL
    is_listed = col("listed")
    adoption_stats = (
        mark_listed(
            adoptions.filter((is_base | is_target) & not_null("school_code")),
            listed_books,
        )
        .groupBy("school_code")
        .agg(
            (bool_or(is_base & is_primary) & bool_or(is_target & is_primary)).alias(
                "in_both"
            ),
            bool_or(is_base & is_listed).alias("adopted_before"),
            bool_or(is_target & is_listed).alias("adopted"),
            count_if(is_base).alias("rows"),
            count_if(is_base & is_listed).alias("listed_rows"),
        )
        .filter("in_both")
    )
    up_to_base_year = col("school_year") <= base_year
    opt_out = greatest(col("students") - col("irc_students"), lit(0))
    opt_out_stats = (
        filter_valid_observations(enrolment.filter(up_to_base_year))
        .groupBy("school_code")
        .agg(
            avg(opt_out).alias("opt_out"), avg(opt_out / col("students")).alias("share")
        )
    )
    latest_records = max_per_key(
        schools.filter(up_to_base_year),
        ["school_code"],
        ["school_year", "kind", "region"],
    )
    return adoption_stats.join(opt_out_stats, "school_code", "left").join(
        latest_records, "school_code", "left"
    )


def _with_regional_uptake(dataset: DataFrame) -> DataFrame:
    """Add the region's base-year adoption rate, excluding the school's own adoption."""
    region_stats = dataset.groupBy("region").agg(
        count("*").alias("peers"), count_if("adopted_before").alias("adopting_peers")
    )
    other_adopters = col("adopting_peers") - col("adopted_before").cast("long")
    return lookup_join(dataset, region_stats, ["region"], nulls_match=True).withColumn(
        "regional_uptake", other_adopters / col("peers")
    )


def _feature_columns() -> list[Column]:
    adopted_before = col("adopted_before").cast("double")
    features = [
        adopted_before,
        log1p("listed_rows"),
        log1p("rows"),
        isnotnull("share"),
        col("share"),
        col("share") * adopted_before,
        log1p("opt_out"),
        col("kind") == PRIVATE,
        col("regional_uptake"),
    ]
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
