"""Cluster documents into classes of exact and near duplicates.

1. Deduplicate identical texts and compute ProbMinHash band keys for each distinct text.
2. The document with the lowest id for a band key is its leader. Documents sharing a key with a
   leader form its candidate group, so a pair that matches in many bands lands in only a few groups.
3. Split candidate groups into bounded-size blocks, replicating the leader to each. A task verifies
   a block with exact similarity and returns a spanning forest rather than all matching pairs.
4. If a group spans multiple blocks and still has multiple classes, compare the documents that could
   still join another class across pairs of blocks. No candidate is dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from aulario.llm.batches import annotate, list_array, sizes_to_offsets, to_valid_text
from aulario.llm.probminhash import (
    TOLERANCE,
    band_keys,
    merge_similar,
    weighted_shingles,
)
from aulario.operators.graphs import connected_components
from aulario.operators.joins import semi_join, anti_join, lookup_join
from aulario.sources.scratch import Snapshot, materialize

MAX_BROADCAST_IDS = 2_000_000

# Shorter texts are counted as this size, which also bounds the number of documents per block.
MIN_DOCUMENT_BYTES = 4096

SKETCH_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** rows) ** bands. With the
    defaults, that is 6e-5 at 0.8 and 3e-11 at 0.9. ``block_bytes`` is the text size per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    block_bytes: int = 2 * 2**20


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the lowest id in its duplicate class.

    Matches are transitive. A null ``text`` is treated as empty, and a text with no words matches
    only its exact duplicates. Rows with a null id are dropped. Rows sharing an id count as one
    document; if their texts differ, it is assigned the lowest of their class ids. Extra columns are
    ignored, and empty input produces empty output. A very long text needs about 16 times its size
    in memory.
    """
    sketches = Snapshot(_sketch(docs.filter(col("doc_id").isNotNull()), config))
    # One doc_id can have multiple texts, so give each text a surrogate key in doc_id order.
    distinct_sketches = Snapshot(
        sketches.rows.groupBy("digest", "load", "keys")
        .agg(F.min("doc_id").alias("doc_id"))
        .orderBy("doc_id", "digest")
        .withColumn("text_id", monotonically_increasing_id())
    )
    members = Snapshot(_build_candidate_groups(distinct_sketches.rows))
    id_map = distinct_sketches.rows.select("text_id", "doc_id", "digest")
    candidate_ids = Snapshot(semi_join(id_map, members.rows, ["text_id"]))
    doc_texts = docs.select("doc_id", to_valid_text().alias("text"))
    texts = Snapshot(
        filter_by_ids(doc_texts, candidate_ids.rows.select("doc_id"), "left_semi")
        .groupBy(_digest())
        .agg(first("text").alias("text"))
        .join(candidate_ids.rows, "digest")
        .select("text_id", "text")
    )

    merges = [_verify_candidates(_assign_blocks(members.rows), texts.rows, config)]
    multi_block = members.rows.filter(col("blocks") > 1).withColumn(
        "class_id", col("text_id")
    )
    if not multi_block.isEmpty():
        unresolved = _find_unresolved_members(
            _apply_class_merges(multi_block, merges[0]), texts.rows, config
        )
        if not unresolved.rows.isEmpty():
            merges.append(
                _verify_candidates(_block_pairs(unresolved.rows), texts.rows, config)
            )
        unresolved.discard()

    text_classes = distinct_sketches.rows.select(
        "digest", col("text_id").alias("class_id")
    )
    for merge in merges:
        text_classes = _apply_class_merges(text_classes, merge)
    min_ids = id_map.select(
        col("text_id").alias("class_id"), col("doc_id").alias("least_id")
    )
    text_classes = materialize(
        lookup_join(text_classes, min_ids, ["class_id"], "inner", salted=True)
    )
    classes = materialize(
        lookup_join(
            sketches.rows.select("doc_id", "digest"),
            text_classes,
            ["digest"],
            "inner",
            salted=True,
        )
        .groupBy("doc_id")
        .agg(F.min("least_id").alias("class_id"))
    )
    for snapshot in (sketches, distinct_sketches, members, candidate_ids, texts):
        snapshot.discard()
    return classes


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the lowest ``doc_id`` in each class.

    Rows with a null id are dropped. Among rows sharing an id, the first in JSON sort order is kept.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    classes = near_duplicate_classes(valid_docs, config)
    # The document whose id labels a class may belong to a lower class via another of its texts.
    canonical_ids = classes.groupBy("class_id").agg(F.min("doc_id").alias("doc_id"))
    ids_to_drop = materialize(
        anti_join(classes.select("doc_id"), canonical_ids, ["doc_id"])
    )
    deduped = filter_by_ids(valid_docs, ids_to_drop, "left_anti")
    repeated_ids = materialize(
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not repeated_ids.isEmpty():
        conflicts = filter_by_ids(deduped, repeated_ids, "left_semi").select(
            struct("*").alias("row")
        )
        resolved = conflicts.groupBy("row.doc_id").agg(
            min_by("row", to_json("row")).alias("row")
        )
        deduped = filter_by_ids(deduped, repeated_ids, "left_anti").union(
            resolved.select("row.*")
        )
    return deduped


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter by materialized ids, broadcasting them when small enough to avoid shuffling text."""
    lookup = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs.join(lookup, docs["doc_id"] == lookup["doc_id"], how)


def _digest() -> Column:
    return substring(unhex(sha2("text", 256)), 1, 16).alias("digest")


def _sketch(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_band_keys(texts: pa.Array) -> list[pa.Array]:
        shingles = weighted_shingles(texts, config.shingle_words)
        has_words = np.diff(shingles.offsets) > 0
        keys = band_keys(shingles, config.bands, config.rows)[has_words]
        return [list_array(keys.ravel(), sizes_to_offsets(has_words * config.bands))]

    size = greatest(octet_length("text"), lit(MIN_DOCUMENT_BYTES))
    prepared = docs.select("doc_id", to_valid_text().alias("text")).select(
        "*",
        _digest(),
        (size / config.block_bytes).alias("load"),
    )
    return annotate(
        prepared,
        lambda: compute_band_keys,
        "keys array<long>",
        [col("text")],
        SKETCH_SLICE_BYTES,
    ).drop("text")


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return the members per ``leader``, with their ``load`` in blocks and the total ``blocks``."""
    entries = sketches.select("text_id", explode("keys").alias("key"))
    leaders = (
        entries.groupBy("key")
        .agg(F.min("text_id").alias("leader"), count("*").alias("count"))
        .filter("count > 1")
    )
    with_leader = lookup_join(
        entries, leaders.drop("count"), ["key"], "inner", salted=True
    )
    pairs = with_leader.select("leader", "text_id").distinct()
    members = materialize(
        lookup_join(pairs, sketches.select("text_id", "load"), ["text_id"], "inner")
    )
    block_counts = members.groupBy("leader").agg(ceil(F.sum("load")).alias("blocks"))
    return lookup_join(members, block_counts, ["leader"], "inner", salted=True)


def _hash_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("leader", "text_id"), num_blocks_col)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one ``tile`` per candidate group, replicating the leader to all."""
    is_leader = col("text_id") == col("leader")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block = explode(
        when(is_leader, all_blocks).otherwise(array(_hash_block_id("blocks")))
    )
    return members.withColumn("block", block).select(
        struct("leader", "block").alias("tile"),
        "text_id",
        col("text_id").alias("class_id"),
    )


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> Snapshot:
    """Return the members that may still have a near duplicate in another class of their group.

    A document qualifies if the fraction of its shingle weight shared with other classes reaches the
    threshold. This prunes large groups that only have boilerplate in common.
    """

    def compute_shares(batch: pa.Array) -> list[pa.Array]:
        shingles = weighted_shingles(batch, config.shingle_words)
        columns = (shingles.hashes.view(np.int64), shingles.shares())
        return [list_array(values, shingles.offsets) for values in columns]

    multi_class = Snapshot(
        semi_join(members, _find_multi_class_keys(members, "leader"), ["leader"])
    )
    if multi_class.rows.isEmpty():
        return multi_class
    docs = texts.join(
        multi_class.rows.select("text_id", "class_id").distinct(), "text_id"
    )
    shingles = Snapshot(
        annotate(
            docs, lambda: compute_shares, "shingle array<long>, share array<double>"
        ).select("text_id", "class_id", inline(arrays_zip("shingle", "share")))
    )
    shared_shingles = _find_multi_class_keys(shingles.rows, "shingle")
    merge_candidates = (
        lookup_join(
            shingles.rows, shared_shingles, ["shingle"], "left_semi", salted=True
        )
        .groupBy("text_id")
        .agg(F.sum("share").alias("share"))
        .filter(col("share") >= config.threshold - 2 * TOLERANCE)
    )
    unresolved = Snapshot(semi_join(multi_class.rows, merge_candidates, ["text_id"]))
    multi_class.discard()
    shingles.discard()
    return unresolved


def _find_multi_class_keys(df: DataFrame, key: str) -> DataFrame:
    has_multiple_classes = (F.min("class_id") < F.max("class_id")).alias("several")
    return df.groupBy(key).agg(has_multiple_classes).filter("several").select(key)


def _block_pairs(members: DataFrame) -> DataFrame:
    """Build two-block tiles that cover every cross-class pair within a candidate group.

    The largest class gets dedicated blocks, which do not need to be compared with each other.
    """
    class_loads = members.groupBy("leader", "class_id").agg(F.sum("load").alias("load"))
    layouts = materialize(
        class_loads.groupBy("leader")
        .agg(
            F.max(struct("load", "class_id"))["class_id"].alias("major"),
            ceil(F.max("load")).alias("majors"),
            ceil(F.sum("load") - F.max("load")).alias("minors"),
        )
        .filter("minors > 0")
    )
    is_major = col("class_id") == col("major")
    num_minor = col("minors")
    block = when(is_major, num_minor + _hash_block_id("majors")).otherwise(
        _hash_block_id("minors")
    )
    num_partners = when(is_major, num_minor).otherwise(num_minor + col("majors"))
    tile = struct("leader", least(block, "partner"), greatest(block, "partner"))
    return (
        lookup_join(members, layouts, ["leader"], "inner", salted=True)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(tile.alias("tile"), "text_id", "class_id")
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the texts in each tile and map each matched ``class_id`` to its ``merged`` class."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for tile in batch["members"]:
                class_ids, tile_texts = tile.values.flatten()
                old_ids = class_ids.to_numpy()
                shingles = weighted_shingles(tile_texts, config.shingle_words)
                new_ids = merge_similar(shingles, old_ids, config.threshold)
                edges.append(np.stack([old_ids, new_ids])[:, old_ids != new_ids])
            yield pa.record_batch(list(np.hstack(edges)), ["source", "target"])

    member = struct(col("class_id").cast("long"), "text")
    edges = materialize(
        tiles.join(texts, "text_id")
        # This stage is CPU-heavy per byte, so prevent AQE from coalescing small partitions.
        .repartition(
            int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tile"
        )
        .groupBy("tile")
        .agg(collect_list(member).alias("members"))
        .select("members")
        .mapInArrow(find_edges, "source long, target long")
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    components = connected_components(nodes, edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("merged"))
    return lookup_join(components, min_ids, ["component"], "inner", salted=True).select(
        col("node").alias("class_id"), "merged"
    )


def _apply_class_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup_join(df, merges, ["class_id"])
    return joined.withColumn("class_id", coalesce("merged", "class_id")).drop("merged")
