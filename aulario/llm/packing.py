"""Pack documents into bounded-length training sequences without unnecessary splits.

Best-fit decreasing assigns each piece, longest first, to the smallest gap (free space in a
sequence) that fits it (Ding et al., "Fewer truncations improve language modeling", 2024). This
implementation runs in rounds, each processing all pieces within a range of lengths:

1. Range-partition and sort pieces and gaps together by descending size.
2. A sequential sweep would push each gap onto a stack and pop one for each piece, its successor by
   size. The stack depth is a running count, which each partition derives from the totals of the
   preceding partitions.
3. Match each piece to the last preceding gap at the same depth. Pieces competing for the same gap
   are thus assigned in rank order, each to the next best fit.
4. Subtract the matched pieces from their gaps and carry unmatched pieces over to the next round.

The number of rounds depends on the capacity, not on the number of pieces. Only counts by size are
collected to the driver.
"""

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from aulario.llm.batches import (
    Kernel,
    annotate,
    binary_array,
    list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from aulario.llm.byte_pairs import Encoder
from aulario.sources.scratch import Snapshot, materialize
from aulario.sources.tables import create_literal_df

# Minimum piece length in a round, as a fraction of the longest pending piece. Shorter pieces are
# deferred because they are needed to fill leftover space and would use up gaps too early.
ROUND_SPAN = 0.25

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
POSITION_BITS = 33

# Encoding needs about 30 times the size of each text slice in memory.
ENCODING_SLICE_BYTES = 2**20


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (encoded as
    little-endian uint32). Only a document's first piece can be shorter than the capacity. A null or
    empty text produces just the EOS token. Duplicate rows produce duplicate pieces, extra columns
    are ignored, and empty input produces empty output. A very long text needs about 16 times its
    size in memory.
    """

    def make_kernel() -> Kernel:
        encoder = Encoder(vocabulary)
        return lambda texts: [
            _chunk_token_ids(*encoder.encode(texts), capacity, eos_id)
        ]

    output_schema = (
        "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    )
    chunked = annotate(
        docs, make_kernel, output_schema, slice_bytes=ENCODING_SLICE_BYTES
    )
    return chunked.select("doc_id", inline("pieces"))


def pack_best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Sequences are filled contiguously from offset 0. Duplicate rows count as separate pieces. Pieces
    of equal length are assigned in input order, so reordering the input may swap their positions
    but does not change the number of sequences. Raises ``ValueError`` if a length is null, below 1
    or above the capacity. Empty input produces empty output, and existing columns with the output
    names are overwritten.
    """
    spark = pieces.sparkSession
    join_key = f"_{uuid.uuid4().hex}"
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            join_key, monotonically_increasing_id()
        )
    )
    sizes = indexed.select(
        col(join_key).alias("id"), col("length").cast("long").alias("size")
    )
    if not sizes.filter(~coalesce("size", lit(0)).between(1, capacity)).isEmpty():
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    pending, gaps = sizes, sizes.limit(0)
    assigned = gaps.withColumn("sequence_id", col("id"))
    next_id = 0
    round_snapshots = []
    gap_snapshots = []
    while True:
        piece_counts, gap_counts = _counts_by_size(pending, gaps, capacity)
        if not piece_counts.any():
            break
        min_size = int(np.ceil(np.flatnonzero(piece_counts)[-1] * ROUND_SPAN))
        piece_counts[:min_size] = 0
        num_new = _min_new_sequences(piece_counts, gap_counts)
        gaps = gaps.union(
            spark.range(next_id, next_id + num_new).withColumn("size", lit(capacity))
        )
        gap_counts[capacity] += num_new
        next_id += num_new

        slots = gaps.withColumn(
            "_", explode(_allocate_gap_slots(piece_counts, gap_counts))
        ).drop("_")
        round_snapshots.append(_sweep(pending.filter(col("size") >= min_size), slots))
        matched = round_snapshots[-1].rows.filter("sequence_id IS NOT NULL")
        unmatched = (
            round_snapshots[-1].rows.filter("sequence_id IS NULL").drop("sequence_id")
        )
        pending = unmatched.union(sizes.filter(col("size") < min_size))
        assigned = assigned.union(matched)
        gap_snapshots.append(Snapshot(_remaining_gaps(gaps, matched)))
        gaps = gap_snapshots[-1].rows

    # Window partitions are bounded: a sequence has at most as many pieces as tokens.
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
    offset = (F.sum("size").over(sequence_window) - col("size")).alias("offset")
    positions = materialize(
        assigned.select(col("id").alias(join_key), "sequence_id", offset)
    )
    for snapshot in round_snapshots + gap_snapshots:
        snapshot.discard()
    return indexed.join(positions, join_key).drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and piece start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets"))
    )


def _chunk_token_ids(
    ids: np.ndarray, doc_offsets: np.ndarray, capacity: int, eos_id: int
) -> pa.Array:
    token_counts = np.diff(doc_offsets) + 1
    piece_counts = -(-token_counts // capacity)
    piece_offsets = sizes_to_offsets(piece_counts)
    doc_idx = offsets_to_segment_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    end = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    with_eos = np.insert(ids, doc_offsets[1:], eos_id).astype("<u4", copy=False)
    id_bytes = binary_array(
        with_eos, sizes_to_offsets(end - start) * with_eos.itemsize
    ).cast(pa.binary())
    columns = [piece_idx.astype(np.int32), start, end - start, id_bytes]
    names = ["piece", "start", "length", "ids"]
    return list_array(pa.StructArray.from_arrays(columns, names), piece_offsets)


def _union_pieces_and_gaps(pieces: DataFrame, gaps: DataFrame) -> DataFrame:
    """Union pieces and gaps, adding the change in stack depth as ``step`` (piece -1, gap +1)."""
    return pieces.withColumn("step", lit(-1)).union(gaps.withColumn("step", lit(1)))


def _counts_by_size(pieces: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros((2, capacity + 1), np.int64)
    for step, size, count in (
        _union_pieces_and_gaps(pieces, gaps).groupBy("step", "size").count().collect()
    ):
        counts[int(step > 0), size] = count
    return counts


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, so that none is opened unnecessarily.

    For every size, the pieces at least that large must fit into the gaps at least that large, both
    by total size and by count.
    """
    capacity, required = len(piece_counts) - 1, 0
    net_tokens = (piece_counts - gap_counts) * np.arange(capacity + 1)
    excess, cum_pieces, cum_gaps = (
        np.cumsum(counts[::-1])[::-1]
        for counts in (net_tokens, piece_counts, gap_counts)
    )
    for size in np.flatnonzero(piece_counts):
        overflow = cum_pieces[size] - cum_gaps[size::size].sum()
        required = max(
            required, -(-excess[size] // capacity), -(-overflow // (capacity // size))
        )
    return int(required)


def _allocate_gap_slots(piece_counts: np.ndarray, gap_counts: np.ndarray) -> Column:
    """Return an array column with one element per piece that a gap can accept in this round.

    Slots are sized for the longest piece, so a gap cannot overflow. Gaps are skipped if they are
    too small, or if smaller gaps already provide enough slots for all pieces.
    """
    shortest, longest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    slot_offsets = sizes_to_offsets(
        gap_counts * (np.arange(len(gap_counts)) // longest)
    )
    cutoff = int(slot_offsets.searchsorted(piece_counts.sum())) - 1
    size = col("size")
    slots = (
        when(size < shortest, 0)
        .when(size < longest, 1)
        .when(size < cutoff, size / longest)
    )
    if cutoff < len(gap_counts):
        cutoff_slots = -(
            -(piece_counts.sum() - slot_offsets[cutoff]) // gap_counts[cutoff]
        )
        slots = slots.when(size == cutoff, int(cutoff_slots))
    return array_repeat(lit(0), slots.cast("int"))


def _sweep(pieces: DataFrame, gaps: DataFrame) -> Snapshot:
    """Return each piece with the ``sequence_id`` of its matched gap, or null if unmatched."""
    order_by = [desc("size"), desc("step"), "id"]
    # Range boundaries are sampled, so materialize the result before reading it twice.
    sorted_snapshot = Snapshot(
        _union_pieces_and_gaps(pieces, gaps)
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("position", monotonically_increasing_id())
    )
    df = sorted_snapshot.rows.withColumn("range", shiftright("position", POSITION_BITS))

    # Safe to collect: there are at most two runs per size, plus one per range partition.
    runs = (
        df.groupBy("range", "size", "step")
        .agg(F.min("position"), F.count("*"))
        .collect()
    )
    depth, bases = 0, []
    for *run_key, step, first_position, count in sorted(runs, key=lambda run: run[3]):
        bases.append((*run_key, step, depth + (step > 0) - step * first_position))
        depth += step * count
    base_df = create_literal_df(
        df.sparkSession, bases, "range long, size long, step int, base long"
    )

    # Gaps and pieces alternate at a given depth, and each size crosses that depth at most twice.
    depth_window = Window.partitionBy(col("base") + col("step") * col("position"))
    matches = Snapshot(
        df.join(broadcast(base_df), ["range", "size", "step"])
        .withColumn("sequence_id", lag("id").over(depth_window.orderBy("position")))
        .filter("step < 0")
        .select("id", "size", "sequence_id")
    )
    sorted_snapshot.discard()
    return matches


def _remaining_gaps(gaps: DataFrame, matched: DataFrame) -> DataFrame:
    size_deltas = gaps.union(matched.select("sequence_id", -col("size")))
    return size_deltas.groupBy("id").agg(F.sum("size").alias("size")).filter("size > 0")
