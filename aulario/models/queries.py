"""Entry points that train and apply the models on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from aulario.editions import EDITION_2024, EDITION_2025
from aulario.models import adoption, forecast, outliers, segments, subjects
from aulario.sources.tables import DataFolder


def predict_listed_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each primary school's probability of adopting a listed book in 2025-26 from 2024-25."""
    data = DataFolder(spark, data_dir)
    return adoption.predict_listed_adoption(
        data.corrected_adoptions(),
        data.listed_books(),
        data.enrolment(),
        data.schools(),
        EDITION_2024.year,
        EDITION_2025.year,
    )


def forecast_irc_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each school's 2024-25 religious instruction share from prior years."""
    data = DataFolder(spark, data_dir)
    return forecast.forecast_irc_share(
        data.enrolment(), data.schools(), EDITION_2024.year
    )


def classify_book_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's subject from its title, and return it with the recorded subject."""
    return subjects.classify_book_subject(DataFolder(spark, data_dir).adoptions())


def cluster_schools_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the 2024-25 schools into six segments by their mix of the top 20 publishers."""
    adoptions = DataFolder(spark, data_dir).adoptions(EDITION_2024)
    return segments.cluster_schools_by_publisher(adoptions)


def score_enrolment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an enrolment outlier score per school and year, with each outlier's likely cause."""
    data = DataFolder(spark, data_dir)
    return outliers.score_enrolment_outliers(data.enrolment(), data.schools())
