"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth cannot limit itemset size, so a few long, similar baskets make it enumerate all
their subsets. This implementation extends itemsets one item at a time, up to the requested size.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from aulario.operators.joins import broadcast_if_small
from aulario.sources.scratch import Snapshot, materialize


def find_frequent_itemsets(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    max_size: int,
    min_baskets: int,
    min_share: Fraction,
) -> DataFrame:
    """Return the frequent itemsets of two to ``max_size`` items, with exact support counts.

    Args:
        basket_items: Rows assigning a non-null ``item`` to a basket. Duplicates are allowed.
        basket_keys: The columns that identify a basket.
        max_size: The maximum itemset size, at least two.
        min_baskets: The minimum support, as a number of baskets.
        min_share: The minimum support, as a fraction of all baskets. It also bounds the
            intermediate arrays regardless of input size: they contain only frequent items, whose
            number is at most the average row count per basket divided by this fraction.

    Returns:
        ``items``, a sorted array, and ``baskets``, the number of baskets that contain it.
    """
    if max_size < 2 or min_share <= 0:
        raise ValueError("max_size must be 2 or more and min_share above 0")
    basket_count = basket_items.select(*basket_keys).distinct().count()
    min_support = max(min_baskets, math.ceil(basket_count * min_share))

    branches = _frequent_items_by_basket(basket_items, basket_keys, min_support)
    snapshots, frequent_by_size = [], []
    for _ in range(2, max_size + 1):
        snapshots.append(Snapshot(_merge_duplicate_branches(branches)))
        candidates = _extend_itemsets(snapshots[-1].rows)
        counts = candidates.groupBy("stem", "item").agg(
            F.sum("baskets").alias("baskets")
        )
        frequent_by_size.append(
            materialize(counts.filter(col("baskets") >= min_support))
        )
        frequent = broadcast_if_small(frequent_by_size[-1].select("stem", "item"))
        branches = (
            candidates.join(frequent, ["stem", "item"], "left_semi")
            .groupBy("branch", "stem", "baskets")
            .agg(sort_array(collect_list("item")).alias("endings"))
        )
    for snapshot in snapshots:
        snapshot.discard()
    return reduce(DataFrame.union, frequent_by_size).select(
        array_append("stem", col("item")).alias("items"), "baskets"
    )


def _frequent_items_by_basket(
    basket_items: DataFrame, basket_keys: Sequence[str], min_support: int
) -> DataFrame:
    """Collect each basket's items, pruning those with too few rows to reach ``min_support``."""
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    return (
        basket_items.join(broadcast_if_small(frequent_items), "item", "left_semi")
        .groupBy(*basket_keys)
        .agg(sort_array(collect_set("item")).alias("endings"))
        .select(
            F.slice("endings", 1, 0).alias("stem"), "endings", lit(1).alias("baskets")
        )
    )


def _merge_duplicate_branches(branches: DataFrame) -> DataFrame:
    """Merge identical branches into one row, weighted by basket count.

    A branch is a frequent prefix (``stem``) plus the items of a basket that each extend it to a
    frequent itemset (``endings``). Branch IDs are fixed on write, before anything depends on them.
    """
    return (
        branches.filter(size("endings") > 1)
        .groupBy("stem", "endings")
        .agg(F.sum("baskets").alias("baskets"))
        .withColumn("branch", monotonically_increasing_id())
    )


def _extend_itemsets(branches: DataFrame) -> DataFrame:
    """Generate candidate (k+1)-itemsets from each pair of frequent k-itemsets in a branch."""
    exploded = branches.select("*", posexplode("endings").alias("position", "added"))
    remaining_items = F.slice("endings", col("position") + 2, size("endings"))
    return exploded.select(
        "branch",
        array_append("stem", col("added")).alias("stem"),
        "baskets",
        explode(remaining_items).alias("item"),
    )
