"""Near-duplicate set detection: MinHash LSH candidates, verified by exact Jaccard similarity.

A set is never collected into one row. Signatures and intersections are plain aggregates over
(owner, item) rows, so even a very large set is distributed across many tasks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from aulario.operators.joins import lookup_join
from aulario.sources.scratch import materialize

# False negative rate for pairs exactly at the threshold. It is lower for more similar pairs.
MISS_RATE = 0.002
# Typical similarity of unrelated sets. Bands are made wide enough that such sets rarely collide.
CHANCE_SIMILARITY = 0.2
# Large buckets are compared in tiles of about this many members per side.
TILE_SIZE = 1000


def band_layout(num_sets: int, threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and the band width.

    The width grows logarithmically with the number of sets, which keeps random collisions roughly
    linear in the input size rather than quadratic. The number of bands then restores recall.
    """
    band_width = max(4, math.ceil(math.log(max(num_sets, 1), 1 / CHANCE_SIMILARITY)))
    if threshold == 1:
        return 1, band_width
    return (
        math.ceil(math.log(MISS_RATE) / math.log1p(-(threshold**band_width))),
        band_width,
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return the pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    Args:
        members: Rows of non-null ``owner`` and ``item``. Duplicates are ignored.
        threshold: The minimum similarity, above 0 and at most 1.
        min_size: The minimum set size. Smaller sets are excluded.

    Returns:
        ``owner_a`` < ``owner_b``, their ``shared`` item count and their ``similarity``. There are
        no false positives; about ``MISS_RATE`` of the pairs exactly at the threshold are missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    # Clustering by owner aggregates most sets within one task; rebalancing still splits huge ones.
    deduplicated = members.select("owner", "item").distinct()
    members = materialize(
        deduplicated.hint("rebalance", "owner").sortWithinPartitions("owner")
    )
    owners = materialize(_group_identical_sets(members, min_size))
    canonical_owners = owners.filter(col("owner") == col("original"))

    candidates = _find_candidate_pairs(
        members, canonical_owners.select("owner", "size"), threshold
    )
    similar = _compute_pair_overlap(candidates, members).filter(
        col("similarity") >= threshold
    )
    identical = canonical_owners.filter(col("copies") > 1).select(
        col("owner").alias("original_a"),
        col("owner").alias("original_b"),
        col("size").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    return _expand_to_duplicates(
        similar.unionByName(identical), owners, canonical_owners
    )


def expand_pair_items(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each (``owner``, ``partner``) pair to one row for each of the owner's ``size`` items.

    An owner may have very many partners, items, or both. Both are split into tiles, so no task
    produces much more than ``TILE_SIZE`` squared rows for one join key.
    """
    owner_counts = pairs.groupBy("owner", "size").count()
    tile_counts = {"partner": _tile_count("count"), "item": _tile_count("size")}

    def add_tiles(rows: DataFrame, tile_by: str, replicate_by: str) -> DataFrame:
        return (
            lookup_join(rows, owner_counts, ["owner"], "inner", salted=True)
            .withColumn(f"{tile_by}_tile", _assign_tile(tile_by, tile_counts[tile_by]))
            .withColumn(
                f"{replicate_by}_tile", _explode_tiles(tile_counts[replicate_by])
            )
            .drop("count", "size")
        )

    tile_keys = ["owner", "partner_tile", "item_tile"]
    return (
        _repartition_tiles(add_tiles(pairs.drop("size"), "partner", "item"), tile_keys)
        .join(
            _repartition_tiles(add_tiles(members, "item", "partner"), tile_keys),
            tile_keys,
        )
        .drop("partner_tile", "item_tile")
    )


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Assign one canonical owner (``original``) to sets with the same 128-bit fingerprint."""
    hashes = [
        bit_xor(xxhash64(lit(half), "item")).alias(half) for half in ("low", "high")
    ]
    fingerprint_cols = ["size", "low", "high"]
    owners = (
        members.groupBy("owner")
        .agg(count("*").alias("size"), *hashes)
        .filter(col("size") >= min_size)
    )
    groups = owners.groupBy(*fingerprint_cols).agg(
        F.min("owner").alias("original"), count("*").alias("copies")
    )
    return lookup_join(owners, groups, fingerprint_cols, "inner").drop("low", "high")


def _find_candidate_pairs(
    members: DataFrame, set_sizes: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs of sets that share an LSH bucket and whose sizes can meet the threshold."""
    num_bands, band_width = band_layout(set_sizes.count(), threshold)
    band_ids = sequence(lit(0), lit(num_bands - 1))
    min_hashes = [
        F.min(xxhash64("item_hash", "band", lit(i))) for i in range(band_width)
    ]
    bucket_entries = materialize(
        lookup_join(members, set_sizes, ["owner"], "inner")
        .select("owner", "size", xxhash64("item").alias("item_hash"))
        .withColumn("band", explode(band_ids))
        .groupBy("owner", "size", "band")
        .agg(xxhash64("band", *min_hashes).alias("bucket"))
        .drop("band")
    )
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .count()
        .filter(col("count") > 1)
        .select("bucket", _tile_count("count").alias("tiles"))
    )
    collisions = lookup_join(bucket_entries, shared_buckets, ["bucket"], "inner")

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return collisions.select(
            "bucket",
            col("owner").alias(f"original_{side}"),
            col("size").alias(f"size_{side}"),
            _assign_tile("owner", col("tiles")).alias(f"tile_{side}"),
            _explode_tiles(col("tiles")).alias(f"tile_{other_side}"),
        )

    tile_keys = ["bucket", "tile_a", "tile_b"]
    max_similarity = least("size_a", "size_b") / greatest("size_a", "size_b")
    return (
        _repartition_tiles(build_join_side("a", "b"), tile_keys)
        .join(build_join_side("b", "a"), tile_keys)
        .filter((col("original_a") < col("original_b")) & (max_similarity >= threshold))
        .drop(*tile_keys)
        .distinct()
    )


def _compute_pair_overlap(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity by looking up the smaller set's items in the larger set."""
    sides = [
        struct(
            col(f"size_{side}").alias("size"), col(f"original_{side}").alias("owner")
        )
        for side in "ab"
    ]
    smaller = least(*sides)
    larger = greatest(*sides)
    pairs = materialize(
        candidates.withColumns(
            {
                "owner": smaller["owner"],
                "size": smaller["size"],
                "partner": larger["owner"],
            }
        )
    )
    partner_items = members.withColumnRenamed("owner", "partner")
    intersection = expand_pair_items(pairs, members).join(
        partner_items, ["partner", "item"]
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        intersection.groupBy("original_a", "original_b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .withColumn("similarity", col("shared") / union_size)
        .drop("size_a", "size_b")
    )


def _expand_to_duplicates(
    pairs: DataFrame, owners: DataFrame, canonical_owners: DataFrame
) -> DataFrame:
    """Expand pairs of canonical owners to all owners of the same sets, using tiled joins."""
    for side in "ab":
        canonical_col = f"original_{side}"
        copy_counts = canonical_owners.select(
            col("owner").alias(canonical_col), "copies"
        )
        pairs = (
            lookup_join(pairs, copy_counts, [canonical_col], "inner")
            .withColumn(f"tile_{side}", _explode_tiles(_tile_count("copies")))
            .drop("copies")
        )
    for side in "ab":
        tile_keys = [f"original_{side}", f"tile_{side}"]
        tiled_owners = owners.select(
            "original", _assign_tile("owner", _tile_count("copies")), "owner"
        )
        pairs = _repartition_tiles(pairs, tile_keys).join(
            tiled_owners.toDF(*tile_keys, f"owner_{side}"), tile_keys
        )
    is_unique_pair = (col("original_a") != col("original_b")) | (
        col("owner_a") < col("owner_b")
    )
    return pairs.filter(is_unique_pair).select(
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        "similarity",
    )


def _tile_count(count_col: str) -> Column:
    return ceil(col(count_col) / TILE_SIZE)


def _assign_tile(column: str, num_tiles: Column) -> Column:
    return pmod(xxhash64(column), num_tiles)


def _explode_tiles(num_tiles: Column) -> Column:
    return explode(sequence(lit(0), num_tiles - 1))


def _repartition_tiles(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition to a fixed count, since tile inputs are small and AQE would coalesce them."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
