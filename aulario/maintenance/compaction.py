"""Compact the small files that frequent small appends leave in a table."""

from urllib.parse import unquote

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    lit,
    regexp_replace,
)

from aulario.operators.merging import PARTITION, read_with_partition_path
from aulario.operators.spreading import run_concurrently
from aulario.sources.partitioning import Partitioning
from aulario.sources.warehouse import Change, Warehouse

TARGET_FILE_BYTES = 128 * 2**20


def compact_table(
    warehouse: Warehouse, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact a table's small files where that reduces the file count, preserving all rows.

    Partitions whose average file size is at least half the target are skipped. The rest are merged
    across batches, without a shuffle unless they are bucketed. Readers see the old files until all
    new files are written.

    Returns the replaced files written by an earlier run, which their owner must delete.
    """
    with warehouse.change() as txn:
        partitioning = txn.partitioning(table)

        def compact_group(group: Row) -> list[str]:
            partitions = list(map(unquote, group.partitions))
            df = txn.read(table, partitions)
            if partitioning.bucket_by:
                txn.append(table, partitioning.gather(df))
            else:
                txn.append(table, df.coalesce(group.needed))
            return partitions

        for compacted in run_concurrently(
            warehouse.spark,
            compact_group,
            _find_fragmented_partitions(txn, table, file_bytes),
        ):
            txn.drop(table, compacted)
    return warehouse.free_space()


def repartition_table(
    warehouse: Warehouse, table: str, partitioning: Partitioning
) -> list[str]:
    """Rewrite a whole table with a new partitioning, into few files like ``compact_table``."""
    warehouse.save(table, partitioning.gather(warehouse.read(table)), partitioning)
    return warehouse.free_space()


def _find_fragmented_partitions(txn: Change, table: str, file_bytes: int) -> list[Row]:
    """Return ``partitions`` and target file count (``needed``) per fragmented partition value."""
    if not txn.partitions(table):
        return []
    buckets = txn.partitioning(table).buckets
    target_file_count = greatest(ceil(F.sum("bytes") / file_bytes), lit(buckets))
    return (
        read_with_partition_path(txn, table)
        .select(PARTITION, "_metadata.file_name", "_metadata.file_size")
        .distinct()
        .groupBy(PARTITION)
        .agg(count("*").alias("files"), F.sum("file_size").alias("bytes"))
        .filter(col("bytes") / col("files") < file_bytes / 2)
        .groupBy(regexp_replace(PARTITION, "^batch=[^/]*", ""))
        .agg(
            collect_list(PARTITION).alias("partitions"),
            F.sum("files").alias("files"),
            target_file_count.alias("needed"),
        )
        .filter("files > needed")
        .collect()
    )
