"""Entry points that run the maintenance jobs on the tables in a data folder.

Jobs that modify a stored table first write it to the output folder if it does not exist yet.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aulario.editions import EDITION_2024, EDITIONS, Edition
from aulario.maintenance import cleaning, quality, reissues, replay
from aulario.operators.merging import range_partition_by
from aulario.schemas import ADOPTION_FIELDS
from aulario.sources.partitioning import (
    MAX_OPEN_FILES,
    get_school_partitioning,
    get_subject_partitioning,
    get_shard_count,
)
from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import Warehouse


def correct_isbn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    corrections: Mapping[str, str] = EDITION_2024.isbn_corrections,
) -> DataFrame:
    """Apply ISBN corrections to the stored 2024-25 adoptions."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.save_if_absent(
        "adoptions",
        data.adoptions(EDITION_2024),
        get_subject_partitioning([EDITION_2024]),
    )
    cleaning.correct_stored_isbns(warehouse, corrections)
    return warehouse.read("adoptions").select(*ADOPTION_FIELDS)


def prune_subjects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    editions: Sequence[Edition] = EDITIONS,
) -> DataFrame:
    """Delete the stored adoptions of ordinary subjects, using each edition's subject labels."""
    years = [edition.year for edition in editions]
    adoptions = (
        DataFolder(spark, data_dir).adoptions().filter(col("edition").isin(years))
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.save_if_absent("adoptions", adoptions, get_subject_partitioning(editions))
    cleaning.prune_stored_subjects(warehouse, editions)
    return warehouse.read("adoptions").select("edition", *ADOPTION_FIELDS)


def validate_adoptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split adoptions into clean and quarantine tables, and count validation results per file."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return quality.validate_adoptions(
        warehouse, data.adoptions(), data.raw("school_registry")
    )


def dedupe_adoptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store adoptions deduplicated by class and book, and report the removed duplicates."""
    adoptions = DataFolder(spark, data_dir).adoptions()
    return quality.dedupe_adoptions(Warehouse(spark, output_dir), adoptions)


def merge_reissued_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each school's stored adoptions with its latest reissued list."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    original_rows = reissues.with_null_version(data.adoptions())
    partitioning = get_school_partitioning(spark)
    if get_shard_count(spark) >= MAX_OPEN_FILES:
        # A task cannot keep a file open for every shard, so repartition to a few shards per task.
        original_rows = range_partition_by(
            original_rows, list(partitioning.columns().values())
        )
    warehouse.save_if_absent("adoptions", original_rows, partitioning)
    reissues.merge_reissues(warehouse, data.raw("adoption_reissues"))
    return warehouse.read("adoptions").drop("issued_at")


def refresh_listed_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored counts of listed adoptions from the reissues, and return the changes."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    listed_books = data.listed_books()
    counts = reissues.count_listed(data.adoptions(), listed_books)
    warehouse.save_if_absent(reissues.LISTED_COUNTS, counts)
    return reissues.refresh_listed_counts(
        warehouse, data.raw("adoption_reissues"), listed_books
    )


def current_listed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each school's distinct classes with a listed book, after applying reissues."""
    data = DataFolder(spark, data_dir)
    return reissues.current_listed_classes(
        data.adoptions(), data.raw("adoption_reissues"), data.listed_books()
    )


def listed_counts_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national counts of listed adoptions as of each day a reissue was received."""
    data = DataFolder(spark, data_dir)
    return replay.replay_listed_counts(
        data.adoptions(), data.raw("adoption_reissues"), data.listed_books()
    )
