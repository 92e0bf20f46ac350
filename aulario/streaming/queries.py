"""Entry points that run each stream on a data folder until all available input is processed.

When rerun with the same output folder, each stream resumes from its checkpoint and reads only
new files.
"""

from pyspark.sql import DataFrame, SparkSession

from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import Warehouse
from aulario.streaming import adoptions, enrolment, reissues


def stream_adoption_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the offices' adoption files exactly once as they arrive, applying ISBN corrections."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    adoptions.create_adoption_file_loader(
        warehouse, data.stream("csv_files")
    ).catch_up()
    return warehouse.read("adoptions")


def stream_listed_adoptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the regional counts of each listed book as adoptions arrive."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    adoptions.listed_adoption_counter(
        warehouse, data.stream("adoptions"), data.schools(), data.listed_books()
    ).catch_up()
    return adoptions.LISTED_BY_REGION.read(warehouse)


def stream_latest_reissue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each school's latest reissued list as reissues arrive."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    reissues.create_latest_reissue_tracker(
        warehouse, data.stream("adoption_reissues"), data.listed_books()
    ).catch_up()
    latest = warehouse.read(reissues.LATEST_REISSUES_TABLE)
    return latest.select("edition", "school_code", "reissue_id", "books", "has_listed")


def stream_reissue_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of reissued lists, deliveries and late lists."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    reissues.create_reissue_activity_monitor(
        warehouse, data.stream("adoption_reissues")
    ).catch_up()
    return reissues.REISSUE_ACTIVITY.read(warehouse)


def stream_enrolment_jumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise and retract anomaly alerts as enrolment data arrives, including late data."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    enrolment.jump_alerter(
        warehouse, data.stream("enrolment"), data.schools()
    ).catch_up()
    return warehouse.read(enrolment.JUMP_ALERTS_TABLE)


def stream_registry_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each year's registry coverage as enrolment and registry data arrive."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    enrolment.create_coverage_monitor(
        warehouse, data.stream("enrolment"), data.stream("school_registry")
    ).catch_up()
    return enrolment.COVERAGE_BY_YEAR.read(warehouse)
