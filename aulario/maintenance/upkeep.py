"""Routine maintenance of stored adoptions: merge, correct, prune and reclaim storage."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from aulario.editions import EDITIONS, Edition
from aulario.maintenance.cleaning import correct_stored_editions, prune_stored_subjects
from aulario.maintenance.reissues import merge_whole_lists
from aulario.reports.adoptions import filter_isbns
from aulario.sources.filesystem import FileSystem
from aulario.sources.leftovers import list_partitions_on_disk
from aulario.sources.scratch import materialize
from aulario.sources.tables import create_literal_df
from aulario.sources.warehouse import Warehouse


def run_maintenance(
    spark: SparkSession,
    folder: str,
    reissues: DataFrame,
    listed_books: DataFrame,
    editions: Sequence[Edition] = EDITIONS,
) -> DataFrame:
    """Apply reissues, ISBN corrections and pruning to an existing warehouse, each atomically.

    Returns each edition's ``rows_before``, ``rows_after``, ``listed_rows`` and ``rows_on_disk``.
    The last covers all data files, including stale ones, so it exceeds ``rows_after`` while files
    from an earlier application remain; ``Warehouse.free_space`` lists those. The job is
    idempotent.
    """
    warehouse = Warehouse(spark, folder)
    if "adoptions" not in warehouse.tables:
        raise FileNotFoundError(f"there is no table adoptions in {warehouse.folder}")
    years = [edition.year for edition in editions]

    def count_by_edition(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("edition").agg(count("*").alias(alias))

    counts_before = materialize(
        count_by_edition(warehouse.read("adoptions"), "rows_before")
    )
    merge_whole_lists(warehouse, reissues.filter(col("edition").isin(years)))
    correct_stored_editions(warehouse, editions)
    prune_stored_subjects(warehouse, editions)

    updated = warehouse.read("adoptions")
    counts = [
        counts_before,
        count_by_edition(updated, "rows_after"),
        count_by_edition(filter_isbns(updated, listed_books), "listed_rows"),
        count_by_edition(rows_on_disk(warehouse, "adoptions"), "rows_on_disk"),
    ]
    editions_df = create_literal_df(spark, zip(years), "edition int")
    return reduce(
        lambda left, right: left.join(right, "edition", "left"), counts, editions_df
    ).fillna(0)


def rows_on_disk(warehouse: Warehouse, table: str) -> DataFrame:
    """Read all of a table's data files that are still on disk, including stale ones."""
    snapshot = warehouse.current()
    partitions_by_layout = defaultdict(list)
    fs = FileSystem(warehouse.spark, warehouse.folder)
    # A single scan cannot span partitions written with different partition columns.
    for partition in list_partitions_on_disk(fs, snapshot.folder(table)):
        partitions_by_layout[re.sub("=[^/]*", "", partition)].append(partition)
    scans = (
        snapshot.read(table, partitions) for partitions in partitions_by_layout.values()
    )
    return reduce(DataFrame.union, scans, snapshot.read(table, []))
