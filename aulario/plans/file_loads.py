"""Bulk loading of small files, rejecting invalid files without failing the load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnull, lit, min_by, when

from aulario.editions import Edition
from aulario.functions.corrections import corrected_isbn
from aulario.operators.joins import semi_join, anti_join
from aulario.operators.merging import pop_partitions_with_keys
from aulario.operators.spreading import run_concurrently
from aulario.reports.adoptions import report_sort_order, listed_adoptions
from aulario.schemas import OFFICE_TABLE_SCHEMAS
from aulario.sources.office_files import METADATA_COLUMN_BY_DATASET, parse_files
from aulario.sources.warehouse import Change, Warehouse

TABLES = {"adoptions": "adoptions", "registry": "schools", "enrolment": "enrolment"}
REJECTED_FILES = "rejected_files"
REPORT = "listed_adoptions_report"

# In priority order: if a file has several rejection reasons, only the first is recorded.
_REJECTION_REASONS = (
    "bad_gzip bad_encoding empty bad_width long_record bad_header bad_total".split()
)


def create_load_tables(txn: Change, dataset: str) -> None:
    """Create the dataset's target table and ``rejected_files`` if they do not exist."""
    txn.create(TABLES[dataset], OFFICE_TABLE_SCHEMAS[TABLES[dataset]], exist_ok=True)
    txn.create(REJECTED_FILES, OFFICE_TABLE_SCHEMAS[REJECTED_FILES], exist_ok=True)


def add_files(
    txn: Change,
    files_df: DataFrame,
    dataset: str,
    correction_editions: Sequence[Edition] = (),
) -> None:
    """Append rows from valid files to the target table and log invalid files in ``rejected_files``.

    Each file is parsed once, and both tables are written in a single pass.

    Args:
        txn: Transaction to write in. Missing tables are created.
        files_df: Files of one dataset in the ``parse_files`` input format, each in one or more
            chunks identified by ``piece``.
        dataset: ``adoptions``, ``registry`` or ``enrolment``.
        correction_editions: Editions whose ISBN corrections are applied to adoptions.
    """
    chunk_observation = Observation() if "piece" in files_df.columns else None
    if chunk_observation:
        files_df = files_df.observe(chunk_observation, F.max("piece"))
    parsed_df = parse_files(files_df, dataset).withColumn("dataset", lit(dataset))
    if dataset == "adoptions":
        parsed_df = parsed_df.withColumn("isbn", corrected_isbn(correction_editions))
    create_load_tables(txn, dataset)
    target_table = when(isnull("reason"), TABLES[dataset]).otherwise(REJECTED_FILES)
    added = txn.route(parsed_df, target_table)
    if (
        REJECTED_FILES in added
        and chunk_observation
        and any(chunk_observation.get.values())
    ):
        _reject_whole_files(txn, TABLES[dataset], added)


def load_files(warehouse: Warehouse, files_df: DataFrame, dataset: str) -> DataFrame:
    """Atomically load the files of one dataset and return the target table.

    Previously loaded files are skipped. Rejected files are retried, so they can be fixed and
    resubmitted under the same name; ``rejected_files`` reflects only the latest attempt.
    """
    with warehouse.change() as txn:
        _clear_rejections(warehouse, txn, files_df.withColumn("dataset", lit(dataset)))
        add_files(txn, _filter_unloaded_files(warehouse, files_df, dataset), dataset)
    return warehouse.read(TABLES[dataset])


def files_to_listed_report(
    warehouse: Warehouse, files_df: DataFrame, listed_books: DataFrame, edition: Edition
) -> DataFrame:
    """Load an edition's registry and adoption files, then write the listed adoptions report."""
    datasets = ["registry", "adoptions"]
    with warehouse.change() as txn:
        _clear_rejections(
            warehouse, txn, files_df.filter(col("dataset").isin(datasets))
        )

        def load_dataset(dataset: str) -> None:
            dataset_df = files_df.filter(col("dataset") == dataset)
            add_files(
                txn,
                _filter_unloaded_files(warehouse, dataset_df, dataset),
                dataset,
                [edition],
            )

        run_concurrently(warehouse.spark, load_dataset, datasets)
    report_df = listed_adoptions(
        warehouse.read("adoptions"),
        warehouse.read("schools"),
        listed_books,
        edition.year,
    )
    return warehouse.save(REPORT, report_df).orderBy(*report_sort_order())


def _reject_whole_files(txn: Change, table: str, added: dict[str, list[str]]) -> None:
    """Record one rejection per file with an invalid chunk, and remove its valid chunks' rows."""
    first_reason = min_by(
        "reason", array_position(lit(_REJECTION_REASONS), col("reason"))
    )
    by_file = txn.read(REJECTED_FILES, added[REJECTED_FILES]).groupBy(
        "file_name", "dataset"
    )
    txn.drop(REJECTED_FILES, added[REJECTED_FILES])
    rejected_df = txn.append(REJECTED_FILES, by_file.agg(first_reason.alias("reason")))
    added_df = txn.read(table, added.get(table, []))
    if not semi_join(added_df, rejected_df, ["file_name"]).isEmpty():
        txn.drop(table, added[table])
        txn.append(table, anti_join(added_df, rejected_df, ["file_name"], salted=True))


def _clear_rejections(warehouse: Warehouse, txn: Change, files_df: DataFrame) -> None:
    if REJECTED_FILES in warehouse.tables:
        retried_df = files_df.select("file_name", "dataset")
        affected_df = pop_partitions_with_keys(txn, REJECTED_FILES, retried_df)
        if affected_df is not None:
            txn.append(
                REJECTED_FILES, anti_join(affected_df, retried_df, retried_df.columns)
            )


def _filter_unloaded_files(
    warehouse: Warehouse, files_df: DataFrame, dataset: str
) -> DataFrame:
    if TABLES[dataset] not in warehouse.tables:
        return files_df
    loaded_df = warehouse.read(TABLES[dataset])
    return anti_join(
        files_df,
        loaded_df,
        ["file_name", METADATA_COLUMN_BY_DATASET[dataset]],
        nulls_match=True,
    )
