"""Joins that stay parallel on skewed keys.

A side is broadcast only if it is small enough. Otherwise, hot keys are split in one of two ways.
Adaptive query execution (AQE) splits partitions by byte size, which is enough for aggregated
data. Raw rows are also salted, because duplicates compress so well that a third of a table can
fit in a normal-sized partition without being detected as skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from aulario.functions.text import not_null

SMALL_TABLE_BYTES = 2**20

# A key gets one salt value per this many rows. Only the most frequent keys are salted, which
# bounds the map sent to every task; any remaining skew is left to AQE.
ROWS_PER_SALT = 10_000
MAX_SALTED_KEYS = 100

# Maximum number of 64-bit words in the Bloom filter used for key sets too large to broadcast.
FILTER_WORDS = 2**19


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is at most ``SMALL_TABLE_BYTES``."""
    return broadcast(table) if estimated_bytes(table) <= SMALL_TABLE_BYTES else table


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
    salted: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A table just
    grouped by the join keys reuses its partitioning, which would leave a hot key in a single task.
    Null-safe equality forces a separate shuffle for that side.

    Args:
        rows: The large side. Its key columns are the ones returned.
        table: The lookup table.
        keys: The join keys, present on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        nulls_match: Whether null keys match each other. By default they match nothing.
        where: An additional join condition on the columns of both sides.
        salted: Salt the hot keys if the table is too large to broadcast. Detecting them scans the
            key columns of ``rows`` again, so this is meant for rows read directly from files.
    """
    if not nulls_match:
        table = table.filter(not_null(*keys))
    if salted and not _fits_broadcast(table):
        rows, table = _salt_hot_keys(rows, table, keys, "_salt")
        keys = [*keys, "_salt"]
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    joined = rows.join(table.withColumnsRenamed(aliases), conditions, how)
    return joined.drop("_salt", *aliases.values())


def semi_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], **options: bool
) -> DataFrame:
    """Return the rows with a matching key in ``right``. See ``lookup_join`` for options."""
    return lookup_join(
        rows, right.select(*keys).distinct(), keys, "left_semi", **options
    )


def anti_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], **options: bool
) -> DataFrame:
    """Return the rows with no matching key in ``right``. See ``lookup_join`` for options."""
    return lookup_join(
        rows, right.select(*keys).distinct(), keys, "left_anti", **options
    )


def exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join rows read directly from files against distinct keys, using null-safe equality.

    If the keys are too large to broadcast, a bounded single-hash Bloom filter is broadcast
    instead. Only rows that hit the filter are shuffled for an exact comparison with the keys.
    """
    key_cols = keys.columns
    if _fits_broadcast(keys):
        return lookup_join(rows, keys, key_cols, "left_anti", nulls_match=True)
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in key_cols)
    )
    word_index = pmod(shiftright(key_hash, 6), FILTER_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_hit = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    hits, misses = (
        joined.filter(condition).select(rows.columns) for condition in (is_hit, ~is_hit)
    )
    return misses.union(
        lookup_join(hits, keys, key_cols, "left_anti", nulls_match=True, salted=True)
    )


def mark_matches(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], mark: str, **options: bool
) -> DataFrame:
    """Add a boolean column for whether the key is in ``right``. See ``lookup_join`` for options."""
    right_keys = right.select(*keys).distinct().withColumn(mark, lit(True))
    return lookup_join(rows, right_keys, keys, **options).withColumn(
        mark, not_null(mark)
    )


def skew_left_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], *, salted: bool = False
) -> DataFrame:
    """Left-join to a right side that is read directly from files and may also be skewed.

    The right side of a left join cannot be split, but either side of an inner join can. The
    result is therefore computed as the union of an inner join and the unmatched left rows.
    """
    if _fits_broadcast(right):
        return lookup_join(rows, right, keys)
    unmatched = anti_join(rows, right, keys, salted=salted)
    right, rows = _salt_hot_keys(
        right.filter(not_null(*keys)), rows, keys, "_partner_salt"
    )
    matched = lookup_join(rows, right, [*keys, "_partner_salt"], "inner", salted=salted)
    return matched.drop("_partner_salt").unionByName(
        unmatched, allowMissingColumns=True
    )


def _salt_hot_keys(
    skewed: DataFrame, other: DataFrame, keys: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of the skewed side and replicate the other side's rows for each salt.

    The salt is derived from the row's input partition ID, so it also spreads identical rows, and
    a task retried after executor loss produces the same salts.
    """
    key_hash = xxhash64(*(col(name).cast("string") for name in keys))
    num_partitions = int(skewed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_needed = least(
        ceil(col("count") / ROWS_PER_SALT), lit(4 * num_partitions)
    ).cast("int")
    salt_counts_by_key = (
        skewed.groupBy(key_hash.alias("key"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "key")
        .limit(MAX_SALTED_KEYS)
        .agg(map_from_entries(collect_list(struct("key", salts_needed))))
        .scalar()
    )
    num_salts = coalesce(try_element_at(salt_counts_by_key, key_hash), lit(1))
    all_salts = explode(sequence(lit(0), col(salt_col) - 1))
    return (
        skewed.withColumn(salt_col, pmod(spark_partition_id(), num_salts)),
        other.withColumn(salt_col, num_salts).withColumn(salt_col, all_salts),
    )


def _fits_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on the underlying file sizes."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
