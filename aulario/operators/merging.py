"""Copy-on-write upserts and deletes that rewrite or drop only the affected partitions."""

from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    every,
    lit,
    some,
    spark_partition_id,
    substring_index,
)

from aulario.operators.joins import estimated_bytes, lookup_join, exclude_keys
from aulario.sources.partitioning import Partitioning
from aulario.sources.warehouse import Change, WarehouseVersion

PARTITION = "_partition"

# Stored data grows about tenfold in a shuffle, so shuffling only pays off to avoid tiny files.
GATHERED_BYTES = 4 * 2**20

RANGES_PER_SCAN_TASK = 8


def range_partition_by(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by key so that each task writes to few output partitions.

    The input partition ID is the last range key, so a hot key is still written by many tasks,
    even if its rows are identical. The number of ranges scales with the input size.
    """
    min_ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(min_ranges, RANGES_PER_SCAN_TASK * rows.rdd.getNumPartitions())
    with_partition_id = rows.withColumn("_origin", spark_partition_id())
    return with_partition_id.repartitionByRange(num_ranges, *keys, "_origin").drop(
        "_origin"
    )


def read_with_partition_path(tables: WarehouseVersion, table: str) -> DataFrame:
    """Read a table, adding each row's URL-encoded partition path as the ``PARTITION`` column."""
    relative_path = concat(
        lit("batch="), substring_index("_metadata.file_path", "/batch=", -1)
    )
    depth = 1 + len(tables.partitioning(table).by)
    return tables.scan(table).withColumn(
        PARTITION, substring_index(relative_path, "/", depth)
    )


def pop_partitions(
    txn: Change, table: str, row_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Drop the partitions with a row matching ``row_filter`` and return all their rows, or None.

    The caller appends the replacement rows. Only partition paths are collected to the driver.
    """
    if not txn.partitions(table):
        return None
    matched_paths = (
        row_filter(read_with_partition_path(txn, table)).select(PARTITION).distinct()
    )
    if not (partitions := [unquote(path) for (path,) in matched_paths.collect()]):
        return None
    txn.drop(table, partitions)
    return txn.read(table, partitions)


def pop_partitions_with_keys(
    txn: Change, table: str, keys: DataFrame
) -> DataFrame | None:
    """Pop the partitions containing any of the keys, scanning only key columns to find them."""

    def filter_by_keys(scan: DataFrame) -> DataFrame:
        stored_keys = scan.select(*keys.columns, PARTITION).distinct()
        return lookup_join(
            stored_keys, keys, keys.columns, "left_semi", nulls_match=True
        )

    return pop_partitions(txn, table, filter_by_keys)


def in_shards_of(
    keys: DataFrame, partitioning: Partitioning, scan: DataFrame
) -> DataFrame:
    """Prune a scan of a sharded table to the shards that the keys map to."""
    shards = keys.select(partitioning.columns()["shard"]).distinct().collect()
    return scan.filter(col("shard").isin([shard for (shard,) in shards]))


def replace_keys(txn: Change, table: str, keys: DataFrame, rows: DataFrame) -> None:
    """Delete the stored rows matching the distinct ``keys``, then append ``rows``.

    This covers inserts, updates and deletes. Key matching is null-safe. Partitions with no
    matching key are left unchanged, and in a sharded table they are not even read.

    Unless the affected partitions are small, their retained rows are rewritten without a
    shuffle. The new rows then go to separate files, which ``compact_table`` can merge later.
    """
    partitioning = txn.partitioning(table)
    if "shard" in partitioning.by:
        affected = pop_partitions(txn, table, partial(in_shards_of, keys, partitioning))
    else:
        affected = pop_partitions_with_keys(txn, table, keys)
    if affected is None:
        txn.append(table, partitioning.gather(rows))
        return
    retained = exclude_keys(affected, keys)
    rows = rows.select(affected.columns)
    if estimated_bytes(affected) <= GATHERED_BYTES:
        txn.append(table, partitioning.gather(retained.union(rows)))
    else:
        txn.append(table, retained.union(partitioning.gather(rows)))


def delete_where(txn: Change, table: str, condition: Column) -> None:
    """Delete the rows for which ``condition`` is true.

    Fully matching partitions are dropped without a write; partially matching ones are rewritten.
    The condition is evaluated per row, so a wrong or missing partition value cannot cause an
    accidental delete.
    """
    if not txn.partitions(table):
        return
    condition = condition.eqNullSafe(True)
    by_partition = read_with_partition_path(txn, table).groupBy(PARTITION)
    affected = (
        by_partition.agg(some(condition).alias("some"), every(condition))
        .filter("some")
        .collect()
    )
    txn.drop(table, [unquote(path) for path, _, _ in affected])
    if to_rewrite := [
        unquote(path) for path, _, all_match in affected if not all_match
    ]:
        # Few rows may remain, so rebalance to avoid small files.
        txn.append(
            table, txn.read(table, to_rewrite).filter(~condition).hint("rebalance")
        )
