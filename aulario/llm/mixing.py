"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative size of its queue, including itself, divided by the source's share of the budget
(Demers et al., "Analysis and simulation of a fair queueing algorithm", 1989). Sorting all documents
by finish time interleaves the sources so that every contiguous span of the mix has the target
proportions. The mix is truncated at the budget.

Both cumulative sums (per source and global) are computed over equal-sized range partitions, so a
skewed source is spread across many tasks. Text is never shuffled, and only scalar aggregates are
collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from aulario.operators.joins import lookup_join
from aulario.operators.ranking import rank_in_group
from aulario.sources.scratch import materialize


@dataclass(frozen=True)
class Mix:
    """A mixing plan computed from document sizes only.

    Attributes:
        documents: The ``doc_id``, ``source`` and ``size`` of each input row, plus a unique ``row``.
        sources: One row per ``source`` with its ``source_size``, ``weight`` and ``target``.
        schedule: One row per sampled copy of a document, with the ``documents`` columns, the
            zero-based ``epoch``, the ``finish_time``, and the ``offset`` (total size of all
            preceding rows).
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def by_document(self) -> DataFrame:
        """Return each input row with its source stats, ``copies`` and sampled size (``taken``)."""
        copies = self.schedule.groupBy("row").agg(count("*").alias("copies"))
        joined = _with_source(self.documents, self.sources).join(copies, "row", "left")
        return joined.fillna(0, "copies").withColumn(
            "taken", col("copies") * col("size")
        )


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked = rank_in_group(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a mix of documents (``doc_id``, ``source``, ``text``) by ``source`` and ``weight``.

    The budget is allocated in proportion to weight. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed to the other sources. Documents are never
    split, regardless of length. The mix never exceeds the budget, and each source deviates from its
    target by less than one of its own documents. Within a source, no document is repeated until
    all have been sampled.

    Null sources and ids are treated as regular values. Sources without a positive weight are not
    sampled, and multiple weights for one source are summed. A null or non-positive size is treated
    as 0, and that document is never sampled. Duplicate rows count as separate documents. Ties in
    finish time are broken by source. Empty input produces an empty mix, extra columns are ignored,
    and the result is independent of partitioning.

    Args:
        docs: Documents to mix.
        weights: Weight of each source.
        budget_share: Size of the mix as a multiple of the total size of all documents.
        max_epochs: Maximum number of times a document can be sampled.
        size: Document size expression, such as a token count. Defaults to the word count.
        seed: Random seed for the document order in each epoch.
    """
    doc_size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    row_id = monotonically_increasing_id().alias("row")
    documents = materialize(
        docs.select("doc_id", "source", doc_size.alias("size"), row_id)
    )
    sources = materialize(_weighted_sizes(documents, weights))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = sources.withColumn(
        "target", _allocate_budget(sources, budget, max_epochs)
    )

    epoch = explode(lit(list(range(max_epochs))).cast("array<int>"))
    epoch_docs = documents.filter("size > 0").withColumn("epoch", epoch)
    doc_order = [
        "epoch",
        xxhash64(lit(seed), "epoch", "doc_id"),
        "doc_id",
        "size",
        "row",
    ]
    # Truncate each queue after the document that reaches the source's target.
    queues = _with_source(_with_offsets(epoch_docs, ["source"], doc_order), sources)
    finish_time = (col("offset") + col("size")) / (col("target") / budget)
    sampled = queues.filter("offset < target").select(
        *documents.columns, "epoch", finish_time.alias("finish_time")
    )
    schedule = _with_offsets(
        sampled, [], ["finish_time", asc_nulls_last("source"), *doc_order]
    )
    return Mix(
        documents, sources, schedule.filter(col("offset") + col("size") <= budget)
    )


def _weighted_sizes(documents: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    return lookup_join(sizes, source_weights, ["source"], nulls_match=True).fillna(
        0, "weight"
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the budget by weight, redistributing the excess until no new source is capped."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    allocation, prev_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= cap
        num_capped, spent, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_capped or not uncapped_weight:
            return least(allocation, cap.cast("double"))
        allocation = weight * (budget - (spent or 0)) / uncapped_weight
        prev_capped = num_capped


def _with_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup_join(df, sources, ["source"], "inner", nulls_match=True, salted=True)


def _with_offsets(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add an ``offset`` column: the cumulative ``size`` of the preceding rows in each group."""
    # Range boundaries are sampled, so materialize the result before reading it twice.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    keys, size = [*group_by, "range"], col("size")
    # This window sees at most one row per range partition for each group.
    range_window = Window.partitionBy(*group_by).orderBy("range")
    base_offsets = (
        partitioned.groupBy(*keys)
        .agg(F.sum(size).alias("size"))
        .select(*keys, (F.sum(size).over(range_window) - size).alias("base"))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets = partitioned.withColumn("offset", F.sum(size).over(window) - size)
    return (
        lookup_join(local_offsets, base_offsets, keys, "inner", nulls_match=True)
        .withColumn("offset", col("base") + col("offset"))
        .drop("range", "base")
    )
