"""The models outperform their baselines on held-out data, without target leakage."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from aulario.models import adoption, forecast, outliers, queries, sql, subjects
from aulario.models.folds import assign_fold
from aulario.sources.tables import DataFolder
from aulario.sources.typed import clean_enrolment
from tests.comparing import assert_same_rows, connect_duckdb
from tests.made_up import CORRECT_ISBN, make_df, append_table_files, records


def area_under_curve(scores, labels):
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return (np.sign(differences).mean() + 1) / 2


def test_adoption_auc_meets_previous_year_baseline(spark, sample_dir):
    schools = queries.predict_listed_adoption(spark, sample_dir).toPandas()
    outcomes = schools.drop(columns="probability").itertuples(index=False)
    assert_same_rows(
        outcomes, connect_duckdb(sample_dir).sql(sql.ADOPTION_OUTCOMES).fetchall()
    )
    labels = schools.adopted.to_numpy()
    assert schools.school_code.is_unique and schools.probability.between(0, 1).all()
    assert (
        area_under_curve(schools.probability, labels)
        >= area_under_curve(schools.adopted_before, labels) - 0.02
    )


def test_adoption_prediction_has_no_target_leakage(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    in_fold = assign_fold("school_code") == 0

    def predict_probabilities(target_isbn):
        isbn = when(in_fold & (col("edition") == 202526), target_isbn).otherwise(
            col("isbn")
        )
        predictions = adoption.predict_listed_adoption(
            data.adoptions().withColumn("isbn", isbn),
            data.listed_books(),
            data.enrolment(),
            data.schools(),
            202425,
            202526,
        )
        return dict(
            predictions.where(in_fold).select("school_code", "probability").collect()
        )

    all_adopt_scores = predict_probabilities(CORRECT_ISBN)
    assert all_adopt_scores and all_adopt_scores == pytest.approx(
        predict_probabilities("unlisted")
    )


def test_forecast_beats_last_share_baseline_without_target_leakage(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    shares = (
        queries.forecast_irc_share(spark, sample_dir)
        .toPandas()
        .set_index("school_code")
    )
    observed = shares[["last_share", "actual_share"]].itertuples()
    assert_same_rows(
        observed, connect_duckdb(sample_dir).sql(sql.LAST_AND_ACTUAL_SHARES).fetchall()
    )
    errors = shares[["predicted_share", "last_share"]].sub(shares.actual_share, axis=0)
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    assert model_rmse < 0.9 * baseline_rmse
    assert shares.predicted_share.between(0, 1).all()

    masked_irc = when(col("school_year") < 202425, col("irc_students")).otherwise(0)
    enrolment = (
        data.enrolment()
        .dropna(subset="irc_students")
        .withColumn("irc_students", masked_irc)
    )
    masked_forecast = forecast.forecast_irc_share(enrolment, data.schools(), 202425)
    assert dict(
        masked_forecast.select("school_code", "predicted_share").collect()
    ) == pytest.approx(shares.predicted_share.to_dict())


def test_subject_classifier_halves_majority_class_error_rate(spark, sample_dir):
    books = queries.classify_book_subject(spark, sample_dir).toPandas()
    labelled = books.dropna(subset="subject")
    baseline_errors = len(labelled) - labelled.subject.value_counts().max()
    assert (labelled.predicted_subject != labelled.subject).sum() <= baseline_errors / 2
    assert books.isbn.is_unique and set(books.predicted_subject) <= set(
        labelled.subject
    )


def test_subject_classifier_has_no_target_leakage(spark):
    rows = [(f"a{number}", f"NUMERI {number}x", "MATEMATICA") for number in range(12)]
    rows += [(f"b{number}", f"Città, {number}y", "STORIA") for number in range(20)]
    rows += [
        ("unique", "numeri rari", "ALGEBRA"),
        ("unfiled", "CITTA", ""),
        ("marks", "?!", None),
    ]
    adoptions = make_df(spark, "adoptions", records("isbn title subject", *rows))
    books = subjects.classify_book_subject(adoptions)
    predicted = dict(books.select("isbn", "predicted_subject").collect())
    assert [predicted[isbn] for isbn in ("unique", "unfiled", "marks")] == [
        "MATEMATICA",
        "STORIA",
        "STORIA",
    ]


def test_clusters_are_compact_and_centroid_distances_are_correct(spark, sample_dir):
    counts = connect_duckdb(sample_dir).sql(
        """SELECT school_code, publisher, count(*) FROM adoptions
           WHERE edition = 202425 AND school_code <> '' AND publisher <> '' GROUP BY ALL"""
    )
    pair_counts = Counter(
        {(school, publisher): n for school, publisher, n in counts.fetchall()}
    )
    publisher_counts = Counter(publisher for _, publisher in pair_counts.elements())
    top_publishers = sorted(
        publisher_counts, key=lambda name: (-publisher_counts[name], name)
    )[:20]
    school_counts = Counter(school for school, _ in pair_counts.elements())

    schools = queries.cluster_schools_by_publisher(spark, sample_dir).toPandas()
    assert dict(zip(schools.school_code, schools.adoption_rows)) == {
        school: count for school, count in school_counts.items() if count >= 10
    }
    features = np.array(
        [
            [
                pair_counts[school, name] / school_counts[school]
                for name in top_publishers
            ]
            for school in schools.school_code
        ]
    )
    centroids = np.array(
        [features[schools.segment == label].mean(axis=0) for label in range(6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids[None, :], axis=2)
    assert np.allclose(
        distances[np.arange(len(schools)), schools.segment], schools.distance
    )
    assert (distances.argmin(axis=1) == schools.segment).mean() >= 0.95
    assert (schools.distance**2).sum() <= 0.75 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_injected_errors_are_flagged_as_outliers_with_likely_cause(spark):
    rng = random.Random(5)
    years = range(201920, 202426, 101)
    counts = {}
    for school in range(150):
        size, share = rng.randint(80, 250), rng.uniform(0.65, 0.9)
        for year in years:
            students = int(size * rng.uniform(0.9, 1.1))
            irc_students = sum(rng.random() < share for _ in range(students))
            counts[f"S{school}", year] = students, irc_students
    # Synthetic errors, each derived from the true total and IRC count.
    error_injectors = {
        "opt_outs_reported": lambda students, irc: (students, students - irc),
        "unusual_size": lambda students, irc: (students * 10, irc * 10),
        "more_irc_than_pupils": lambda students, irc: (students, students + 1),
        "no_irc_pupils": lambda students, irc: (students, 0),
        "no_pupils": lambda students, irc: (0, 0),
    }
    expected_causes = {
        (f"S{school}", 202223): cause for school, cause in enumerate(error_injectors)
    }
    counts |= {
        key: error_injectors[cause](*counts[key])
        for key, cause in expected_causes.items()
    }
    rows = [(*key, *map(str, pair)) for key, pair in counts.items()] + [
        (None, 202223, "9", "1")
    ]
    columns = "school_code school_year students irc_students"
    enrolment = make_df(spark, "enrolment", records(columns, *rows))
    registry = make_df(
        spark, "school_registry", records("school_code school_year", *counts)
    )

    scores = outliers.score_enrolment_outliers(
        clean_enrolment(enrolment), registry
    ).collect()
    flagged = [row for row in scores if row.is_outlier]
    assert len(scores) == len(counts)
    assert {
        (row.school_code, row.school_year): row.likely_cause for row in flagged
    } == expected_causes
    assert sum(not row.caught_by_threshold for row in flagged) == 3


def test_every_school_and_year_gets_one_finite_score(spark, awkward_dir):
    scores = queries.score_enrolment_outliers(spark, awkward_dir).toPandas()
    assert len(scores) and not scores.duplicated(["school_year", "school_code"]).any()
    assert np.isfinite(scores.score).all() and scores.is_outlier[scores.share > 1].all()


def test_models_handle_minimal_training_data(spark, tmp_path):
    data_dir = append_table_files(
        tmp_path,
        adoptions=records(
            "edition school_code level isbn title subject publisher",
            *[
                (edition, "S", "EE", "1", "T", "STORIA", "P")
                for edition in (202425, 202526)
            ]
            * 10,
        ),
        enrolment=records(
            "school_code school_year students irc_students",
            ("S", 202223, "10", "12"),
            ("S", 202425, "10", "5"),
        ),
    )
    expected = {
        queries.predict_listed_adoption: ("S", False, False, 0.5),
        queries.forecast_irc_share: ("S", 1.2, 0.5, 1.0),
        queries.classify_book_subject: ("1", "T", "STORIA", None),
        queries.cluster_schools_by_publisher: ("S", 10, 0, 0.0),
    }
    for query, row in expected.items():
        assert_same_rows(query(spark, data_dir).collect(), [row])
