"""Resumable adoption load that processes source files in batches and is safe to interrupt."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aulario.editions import EDITIONS
from aulario.operators.joins import anti_join, lookup_join
from aulario.schemas import ADOPTIONS_SCHEMA
from aulario.sources.partitioning import get_subject_partitioning
from aulario.sources.scratch import materialize
from aulario.sources.typed import cast_adoptions
from aulario.sources.warehouse import Warehouse

FINISHED_FILES = "finished_files"

_FILE_NAME = StructType([ADOPTIONS_SCHEMA["source_file"]])


def load_missing_files(
    warehouse: Warehouse, adoptions: DataFrame, stop_after: int | None = None
) -> int:
    """Load pending source files and return the number of files loaded.

    Rows are read once and committed in the same transaction as their ``finished_files`` entries.
    Wherever the job fails, each file is either fully loaded and recorded or not loaded at all.

    Args:
        warehouse: Warehouse for the ``adoptions`` table, which is created if missing.
        adoptions: Raw rows from all source files.
        stop_after: Maximum number of files to load in this run, limiting the work lost on failure.
    """
    with warehouse.change() as txn:
        txn.create(
            "adoptions",
            ADOPTIONS_SCHEMA,
            get_subject_partitioning(EDITIONS),
            exist_ok=True,
        )
        txn.create(FINISHED_FILES, _FILE_NAME, exist_ok=True)

    files_df = adoptions.select("source_file").distinct()
    pending_df = anti_join(files_df, warehouse.read(FINISHED_FILES), files_df.columns)
    if stop_after is not None:
        pending_df = pending_df.orderBy("source_file").limit(stop_after)
    pending_df = materialize(pending_df)
    if not (file_count := pending_df.count()):
        return 0

    batch_df = cast_adoptions(
        lookup_join(adoptions, pending_df, ["source_file"], "left_semi", salted=True)
    )
    with warehouse.change() as txn:
        txn.append("adoptions", batch_df)
        txn.append(FINISHED_FILES, pending_df)
    return file_count
