"""Entry points for the load jobs that run on a data folder's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aulario.editions import EDITION_2024, EDITION_2025
from aulario.operators.spreading import ensure_min_parallelism
from aulario.plans import (
    completeness,
    file_loads,
    imports,
    profiles,
    regions,
    resumable,
)
from aulario.schemas import ADOPTION_FIELDS, ENROLMENT_COLUMNS
from aulario.sources import office_files
from aulario.sources.archives import decompress_archives, verify_archives
from aulario.sources.deliveries import union_sources
from aulario.sources.scratch import ScratchFolder
from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import Warehouse


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of every office file to catch malformed files before a build."""
    files_df = DataFolder(spark, data_dir).raw("csv_files")
    return office_files.validate_files(ensure_min_parallelism(files_df, "file_name"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 records of every registry file, to inspect layouts before a load."""
    return office_files.preview_rows(_files_of(spark, data_dir, "registry"))


def load_adoptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the offices' adoption files into a typed table, rejecting malformed files."""
    return _load(spark, data_dir, output_dir, "adoptions")


def load_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load public and private registry files of any layout into one table of schools."""
    return _load(spark, data_dir, output_dir, "registry")


def load_enrolment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the offices' head counts, imputing and flagging masked values."""
    return _load(spark, data_dir, output_dir, "enrolment").select(
        "file_name", *ENROLMENT_COLUMNS
    )


def load_gzip_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived adoption files, gzipped or plain, rejecting corrupt and malformed files."""
    archives_df = ensure_min_parallelism(
        DataFolder(spark, data_dir).raw("gzip_archives"), "file_name"
    )
    warehouse = Warehouse(spark, output_dir)
    return file_loads.load_files(
        warehouse, decompress_archives(archives_df), "adoptions"
    )


def files_to_listed_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the 2024-25 office files and write the report on the listed books."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    files_df = ensure_min_parallelism(data.raw("csv_files", EDITION_2024), "file_name")
    return file_loads.files_to_listed_report(
        warehouse, files_df, data.listed_books(), EDITION_2024
    )


def resume_stopped_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 5,
) -> DataFrame:
    """Load the 2025-26 adoptions, stopping after ``stop_after`` files, then restart twice.

    Each restart reopens the output folder and relies only on the persisted state. The first
    loads the remaining files, and the second is a no-op.
    """
    adoptions = DataFolder(spark, data_dir).adoptions(EDITION_2025)
    warehouse = Warehouse(spark, output_dir)
    resumable.load_missing_files(warehouse, adoptions, stop_after)
    for _ in range(2):
        resumable.load_missing_files(Warehouse(spark, warehouse.folder), adoptions)
    return warehouse.read("adoptions").select("source_file", *ADOPTION_FIELDS)


def rows_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per delivered file, including empty and unrecorded files."""
    return imports.rows_per_source(DataFolder(spark, data_dir))


def verify_archive_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived file decompresses to valid UTF-8 and locate any encoding errors."""
    archives_df = DataFolder(spark, data_dir).raw("gzip_archives")
    return verify_archives(ensure_min_parallelism(archives_df, "file_name"))


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, empty, padded and most frequent values for each column of each source file."""
    data = DataFolder(spark, data_dir)
    return union_sources(
        profiles.profile_columns(data.raw(table), dataset)
        for dataset, table in imports.DATASET_TABLES.items()
    )


def build_when_complete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attempt each edition's build on every day it receives a file, until none are missing."""
    folder = output_dir or ScratchFolder(spark).path
    return completeness.attempt_daily_builds(DataFolder(spark, data_dir), folder)


def check_regional_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each region has its own adoption file in each edition."""
    data = DataFolder(spark, data_dir)
    return regions.regional_files(data.raw("school_registry"), data.adoptions())


def _files_of(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    files_df = (
        DataFolder(spark, data_dir).raw("csv_files").filter(col("dataset") == dataset)
    )
    return ensure_min_parallelism(files_df, "file_name")


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, dataset: str
) -> DataFrame:
    files_df = _files_of(spark, data_dir, dataset)
    return file_loads.load_files(Warehouse(spark, output_dir), files_df, dataset)
