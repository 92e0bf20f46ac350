"""Apply corrections and deletions to DataFrames and stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from aulario.editions import Edition
from aulario.functions.corrections import corrected, corrected_isbn, is_pruned
from aulario.operators.merging import delete_where, pop_partitions
from aulario.sources.warehouse import Warehouse


def correct_values(
    df: DataFrame, column: str, corrections: Mapping[str, str]
) -> DataFrame:
    """Apply exact-match ``corrections`` to one column, leaving the other columns unchanged."""
    return df.withColumn(column, corrected(column, corrections))


def prune_subjects(adoptions: DataFrame, editions: Sequence[Edition]) -> DataFrame:
    """Drop adoptions whose subject is excluded by their edition. Null subjects are kept.

    Pruning is opt-in because the reports on all primary books need the ordinary subjects.
    """
    return adoptions.filter(~is_pruned(editions))


def correct_stored_isbns(warehouse: Warehouse, corrections: Mapping[str, str]) -> None:
    """Atomically correct ISBNs in the stored adoptions, rewriting only the affected partitions.

    The scan for those partitions skips row groups whose dictionary or Bloom filter lacks the ISBNs.
    """
    _apply_isbn_corrections(
        warehouse, list(corrections), corrected("isbn", corrections)
    )


def correct_stored_editions(warehouse: Warehouse, editions: Sequence[Edition]) -> None:
    """Apply each edition's own ISBN corrections, in the same way as ``correct_stored_isbns``."""
    candidate_isbns = [
        isbn for edition in editions for isbn in edition.isbn_corrections
    ]
    _apply_isbn_corrections(warehouse, candidate_isbns, corrected_isbn(editions))


def prune_stored_subjects(
    warehouse: Warehouse, editions: Sequence[Edition]
) -> list[str]:
    """Atomically delete excluded subjects from the stored adoptions and reclaim their storage.

    For a table using ``get_subject_partitioning``, this drops partitions without writing any rows.

    Returns the replaced files written by an earlier run, which their owner must delete.
    """
    with warehouse.change() as txn:
        delete_where(txn, "adoptions", is_pruned(editions))
    return warehouse.free_space()


def _apply_isbn_corrections(
    warehouse: Warehouse, candidate_isbns: Sequence[str], new_isbn: Column
) -> None:
    needs_correction = col("isbn").isin(candidate_isbns) & (col("isbn") != new_isbn)
    with warehouse.change() as txn:
        affected_df = pop_partitions(
            txn, "adoptions", lambda df: df.filter(needs_correction)
        )
        if affected_df is not None:
            txn.append("adoptions", affected_df.withColumn("isbn", new_isbn))
