"""Completeness check that blocks a build until all expected files have arrived."""

import warnings
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aulario.editions import EDITIONS
from aulario.functions.parsing import utc_day
from aulario.sources.deliveries import MissingFilesError, require_files
from aulario.sources.partitioning import get_subject_partitioning
from aulario.sources.tables import DataFolder, create_literal_df
from aulario.sources.typed import cast_adoptions, normalize_schools
from aulario.sources.warehouse import Warehouse

_ATTEMPT_SCHEMA = (
    "edition int, attempt_day date, status string, present_files bigint, absent_files bigint, "
    "first_absent string, school_rows bigint, adoption_rows bigint"
)


def build_if_complete(
    data: DataFolder,
    warehouse: Warehouse,
    year: int,
    expected: dict[str, str],
    delivered: Collection[str],
) -> None:
    """Atomically write an edition's ``schools`` and ``adoptions`` tables from its expected files.

    Args:
        data: Data folder containing the source rows.
        warehouse: Target warehouse. Tables from a previous build are overwritten.
        year: Edition to build.
        expected: Mapping of each expected file name to its dataset.
        delivered: Names of the files received. Unexpected files are listed in a warning.

    Raises:
        MissingFilesError: An expected file has not arrived. Nothing is written.
    """
    if unexpected := require_files(expected, delivered):
        warnings.warn(
            f"not expected and not loaded: {', '.join(unexpected)}", stacklevel=2
        )
    sources = {
        "schools": ("registry", normalize_schools(data.raw("school_registry"))),
        "adoptions": ("adoptions", cast_adoptions(data.corrected_adoptions())),
    }
    with warehouse.change() as txn:
        for table, (dataset, df) in sources.items():
            file_names = [
                name
                for name, file_dataset in expected.items()
                if file_dataset == dataset
            ]
            is_expected = (col("edition") == year) & col("source_file").isin(file_names)
            txn.create(table, df.schema, exist_ok=True)
            partitioning = (
                get_subject_partitioning(EDITIONS) if table == "adoptions" else None
            )
            txn.replace(table, df.filter(is_expected), partitioning)


def attempt_daily_builds(data: DataFolder, output_dir: str) -> DataFrame:
    """Attempt each edition's build at the end of every UTC day on which one of its files arrives.

    Expected files and arrival times come from ``source_files``. Each edition is built in its own
    subdirectory of ``output_dir``. Returns one row per attempt with its outcome.
    """
    files_df = data.raw("source_files").filter(
        col("dataset").isin("registry", "adoptions")
    )
    received_files = files_df.withColumn("day", utc_day("received_at")).collect()

    def run_attempts(year: int) -> Iterator[tuple]:
        edition_files = [file for file in received_files if file.edition == year]
        expected = {file.source_file: file.dataset for file in edition_files}
        warehouse = Warehouse(data.spark, f"{output_dir}/{year}")
        for day in sorted({file.day for file in edition_files}):
            present = [file.source_file for file in edition_files if file.day <= day]
            try:
                build_if_complete(data, warehouse, year, expected, present)
            except MissingFilesError as error:
                yield year, day, "stopped", len(present), len(
                    error.absent
                ), error.absent[0], 0, 0
            else:
                row_counts = (
                    warehouse.read(table).count() for table in ("schools", "adoptions")
                )
                yield year, day, "built", len(present), 0, None, *row_counts

    years = sorted({file.edition for file in received_files})
    return create_literal_df(
        data.spark,
        (row for year in years for row in run_attempts(year)),
        _ATTEMPT_SCHEMA,
    )
