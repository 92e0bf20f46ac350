"""Entry points that run the registry jobs against the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from aulario.editions import EDITION_2024, EDITION_2025
from aulario.registry import coverage, history, institutes, successors
from aulario.schemas import ENROLMENT_COLUMNS
from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import Warehouse


def unmatched_school_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adoption school codes with no registry match, and the likely cause of each."""
    data = DataFolder(spark, data_dir)
    return coverage.find_unmatched_school_codes(
        data.adoptions(), data.raw("school_registry")
    )


def schools_without_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schools registered in 2024-25 that are missing a book list or enrolment data."""
    data = DataFolder(spark, data_dir)
    return coverage.schools_without_data(
        data.raw("school_registry"),
        data.adoptions(),
        data.raw("enrolment"),
        EDITION_2024.year,
    )


def registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools duplicated within a registry year and count the extra report rows they cause."""
    data = DataFolder(spark, data_dir)
    return coverage.find_registry_duplicates(
        data.raw("school_registry"), data.adoptions()
    )


def enrolment_latest_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each enrolment row to its school's latest registry record as of that year."""
    data = DataFolder(spark, data_dir)
    enrolment = data.raw("enrolment").drop("source_file")
    return coverage.with_latest_registry(enrolment, data.raw("school_registry"))


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each school's version history (SCD Type 2), with the validity range of each version."""
    return history.build_registry_history(
        DataFolder(spark, data_dir).raw("school_registry")
    )


def upsert_school_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the school directory from the 2024-25 edition and upsert 2025-26 into it."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    for edition in (EDITION_2024, EDITION_2025):
        history.upsert_directory(
            warehouse, data.raw("school_registry", edition), edition.year
        )
    return warehouse.read(history.DIRECTORY)


def institute_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root institute per school and year, flagging parent chains that reach a cycle."""
    return institutes.institute_roots(
        DataFolder(spark, data_dir).raw("school_registry")
    )


def institute_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of schools and institutes, using parent links from all years."""
    return institutes.institute_networks(
        DataFolder(spark, data_dir).raw("school_registry")
    )


def link_recoded_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link retired school codes to the new codes assigned to the same schools."""
    return successors.link_recoded_schools(
        DataFolder(spark, data_dir).raw("school_registry")
    )


def enrolment_by_current_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each school's current code to enrolment so its history spans code changes."""
    enrolment = DataFolder(spark, data_dir).enrolment().select(*ENROLMENT_COLUMNS)
    return successors.with_current_code(
        enrolment, link_recoded_schools(spark, data_dir)
    )
