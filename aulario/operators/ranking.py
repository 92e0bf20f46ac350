"""Row selection and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, spark_partition_id, struct, when

from aulario.operators.joins import lookup_join
from aulario.sources.scratch import materialize


def least_row(columns: Sequence[str]) -> Column:
    """Return an aggregate for the lexicographically smallest struct of the columns, nulls last."""
    fields = [
        field for name in columns for field in (isnull(name).alias(f"_no_{name}"), name)
    ]
    return F.min(struct(*fields))


def min_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the minimum tuple of ``columns`` per key, taken from a single row, nulls last."""
    min_rows = df.groupBy(*keys).agg(least_row(columns).alias("_least"))
    return min_rows.select(*keys, *(f"_least.{name}" for name in columns))


def max_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of ``columns`` per key, treating null as the smallest value."""
    max_rows = df.groupBy(*keys).agg(F.max(struct(*columns)).alias("_greatest"))
    return max_rows.select(*keys, "_greatest.*")


def most_frequent(value: Column, count: Column) -> Column:
    """Return an aggregate for the mode, given one row per value with its count.

    Ties resolve to the smallest value. Null values and zero counts are ignored.
    """
    candidate = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull() & (count > 0), candidate))["value"]


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``place``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled
    to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def rank_in_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    A window over the group would sort it in a single task. Instead, the rows are range-partitioned
    into slices of similar size, numbered within each slice, and offset by the row count of the
    preceding slices. ``order_by`` should end in a unique column so that ties can be split.
    """
    # Range boundaries are sampled, so materialize to give both uses the same slices.
    sliced = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_key = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    offsets = (
        sliced.groupBy(*slice_key)
        .count()
        .select(
            *slice_key,
            (F.sum("count").over(group_window.orderBy("_slice")) - col("count")).alias(
                "_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*slice_key).orderBy(*order_by)
    )
    return (
        lookup_join(
            sliced.withColumn("place", slice_row_number),
            offsets,
            slice_key,
            nulls_match=True,
        )
        .withColumn("place", col("_before") + col("place"))
        .drop("_slice", "_before")
    )


def median_of_ranked(column: str) -> Column:
    """Return an aggregate for the exact median of a column ranked with ``rank_in_group``."""
    is_middle_row = (2 * col("place") - col("group_size")).between(0, 2)
    return avg(when(is_middle_row, col(column)))
