"""Entry points that run the adoption reports on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from aulario.editions import EDITION_2024, EDITION_2025
from aulario.registry.lookups import filter_years
from aulario.reports import adoptions, outreach, publication, regional, uptake, views
from aulario.sources.scratch import ScratchFolder
from aulario.sources.tables import DataFolder


def listed_adoptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: adopting classes per school and listed title in 2024-25."""
    data = DataFolder(spark, data_dir)
    return adoptions.listed_adoptions(
        data.corrected_adoptions(EDITION_2024),
        data.schools(),
        data.listed_books(),
        EDITION_2024.year,
    )


def listed_adoptions_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report for 2025-26, an edition without corrections or private schools."""
    data = DataFolder(spark, data_dir)
    return adoptions.listed_adoptions(
        data.corrected_adoptions(EDITION_2025),
        data.raw("school_registry"),
        data.listed_books(),
        EDITION_2025.year,
    )


def listed_adoptions_with_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the main report to all parent institute records in the 2024-25 edition."""
    schools = DataFolder(spark, data_dir).schools(EDITION_2024)
    return adoptions.listed_adoptions_with_parent(
        listed_adoptions(spark, data_dir), schools
    )


def listed_adoptions_with_current_parent(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Join the main report to 2024-25 institute records only, avoiding per-year duplicates."""
    schools = DataFolder(spark, data_dir).schools(EDITION_2024)
    report = listed_adoptions(spark, data_dir)
    return adoptions.listed_adoptions_with_parent(report, schools, EDITION_2024.year)


def primary_adoptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adopting classes per primary school and title in 2024-25, including unlisted titles."""
    data = DataFolder(spark, data_dir)
    return adoptions.primary_adoptions(
        data.adoptions(EDITION_2024), data.schools(), EDITION_2024.year
    )


def classes_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each primary school's 2024-25 class count from its most adopted title."""
    return adoptions.classes_per_school(primary_adoptions(spark, data_dir))


def query_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the typed 2024-25 tables and six reports as views and return per-report totals."""
    database = views.register_data_folder(DataFolder(spark, data_dir), EDITION_2024)
    return views.view_totals(spark, database)


def publish_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 2024-25 tables and reports to one directory and summarise its contents."""
    data = DataFolder(spark, data_dir)
    publish_dir = str(output_dir or ScratchFolder(spark).path)
    tables = {
        "schools": data.schools(EDITION_2024),
        "adoptions": data.corrected_adoptions(EDITION_2024),
        "enrolment": data.enrolment(),
        "listed_books": data.listed_books(),
    }
    publication.publish(spark, tables, EDITION_2024.year, publish_dir)
    return publication.describe_publication(spark, publish_dir)


def export_regional_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the main report as CSV partitioned by region and return the exported totals."""
    report = listed_adoptions(spark, data_dir)
    return regional.export_by_region(report, output_dir or ScratchFolder(spark).path)


def listed_share_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listed adoptions per estimated class for each primary school and edition."""
    data = DataFolder(spark, data_dir)
    return uptake.listed_share_by_school(
        data.corrected_adoptions(), data.schools(), data.listed_books()
    )


def listed_uptake_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of primary schools with a listed book by province, region and nation."""
    data = DataFolder(spark, data_dir)
    return uptake.listed_uptake_by_territory(
        data.corrected_adoptions(), data.schools(), data.listed_books()
    )


def listed_by_institute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mailing list of the institutes whose schools adopt listed books."""
    data = DataFolder(spark, data_dir)
    return uptake.listed_by_institute(
        data.corrected_adoptions(), data.schools(), data.listed_books()
    )


def listed_change_between_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify schools by how their adoption of listed books changed from 2024-25 to 2025-26."""
    data = DataFolder(spark, data_dir)
    return uptake.listed_change_between_editions(
        data.corrected_adoptions(),
        data.listed_books(),
        EDITION_2024.year,
        EDITION_2025.year,
    )


def listed_books_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adoptions of each listed book by grade, including books with no adoptions."""
    data = DataFolder(spark, data_dir)
    return uptake.listed_books_by_grade(data.corrected_adoptions(), data.listed_books())


def class_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each primary school's estimated class count with the classes in its adoption list."""
    return uptake.class_count_check(DataFolder(spark, data_dir).adoptions())


def opt_out_without_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank primary schools with opt-outs and no listed book in 2024-25 within each region."""
    data = DataFolder(spark, data_dir)
    return outreach.opt_out_without_book(
        filter_years(data.enrolment(), [EDITION_2024.year]),
        data.schools(),
        data.corrected_adoptions(EDITION_2024),
        data.listed_books(),
    )


def unserved_pupils_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 2024-25 opt-outs by territory at primary schools with and without a listed book."""
    data = DataFolder(spark, data_dir)
    return outreach.unserved_pupils_by_territory(
        filter_years(data.enrolment(), [EDITION_2024.year]),
        data.schools(),
        data.corrected_adoptions(EDITION_2024),
        data.listed_books(),
    )


def uptake_by_opt_out_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uptake of listed books in 2024-25, with schools binned by opt-out rate."""
    data = DataFolder(spark, data_dir)
    return outreach.uptake_by_opt_out_band(
        filter_years(data.enrolment(), [EDITION_2024.year]),
        data.corrected_adoptions(EDITION_2024),
        data.listed_books(),
    )
