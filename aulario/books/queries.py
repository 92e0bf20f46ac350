"""Entry points for running the book jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from aulario.books import catalogue, lists, market, prices, subjects
from aulario.editions import EDITION_2024, EDITION_2025
from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import Warehouse


def book_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one catalogue record per edition and ISBN."""
    books = catalogue.book_catalogue(DataFolder(spark, data_dir).corrected_adoptions())
    return Warehouse(spark, output_dir).save("book_catalogue", books)


def suggest_isbn_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ISBNs that are likely wrong and suggest a correction for each."""
    return catalogue.suggest_isbn_corrections(DataFolder(spark, data_dir).adoptions())


def book_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ISBN to a family of related ISBNs and title variants."""
    return catalogue.book_families(DataFolder(spark, data_dir).adoptions())


def unlisted_alternative_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternative-activity books that are missing from the ISBN list."""
    data_folder = DataFolder(spark, data_dir)
    return subjects.unlisted_alternative_books(
        data_folder.corrected_adoptions(), data_folder.listed_books()
    )


def pruning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and schools that pruning ordinary subjects would drop from the main report."""
    data_folder = DataFolder(spark, data_dir)
    return subjects.pruning_impact(
        data_folder.corrected_adoptions(), data_folder.listed_books()
    )


def subject_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subject labels and their spellings between 2024-25 and 2025-26."""
    adoptions = DataFolder(spark, data_dir).adoptions()
    return subjects.subject_label_drift(adoptions, EDITION_2024.year, EDITION_2025.year)


def top_books_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five books by school count for each region, level and subject."""
    data_folder = DataFolder(spark, data_dir)
    return market.top_books_by_region(data_folder.adoptions(), data_folder.schools())


def publisher_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's share of adoptions per level and subject."""
    return market.publisher_share(DataFolder(spark, data_dir).adoptions())


def approx_publisher_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct schools and classes per publisher."""
    return market.approx_publisher_reach(DataFolder(spark, data_dir).adoptions())


def approx_frequent_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most adopted books in each edition with their estimated row counts."""
    return market.approx_frequent_books(DataFolder(spark, data_dir).adoptions())


def class_book_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total cost of each class's required books."""
    return prices.class_book_cost(DataFolder(spark, data_dir).adoptions())


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each book's most common price in 2024-25 and 2025-26, and compute the cost impact."""
    adoptions = DataFolder(spark, data_dir).adoptions()
    return prices.price_changes(adoptions, EDITION_2024.year, EDITION_2025.year)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th price percentiles per level and subject."""
    return prices.approx_price_quantiles(DataFolder(spark, data_dir).adoptions())


def book_list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's book list turnover between 2024-25 and 2025-26."""
    adoptions = DataFolder(spark, data_dir).corrected_adoptions()
    return lists.book_list_turnover(adoptions, EDITION_2024.year, EDITION_2025.year)


def frequent_book_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to five books frequently adopted together by primary classes in 2024-25."""
    return lists.frequent_book_sets(DataFolder(spark, data_dir).adoptions(EDITION_2024))


def similar_school_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school pairs with near-duplicate 2024-25 book lists (jointly chosen or copied)."""
    return lists.similar_school_lists(
        DataFolder(spark, data_dir).adoptions(EDITION_2024)
    )
