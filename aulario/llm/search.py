"""Exact top-k BM25 search over an inverted index that is sharded by document.

Each shard is searched independently, using global document frequencies and the global average
document length. Scores therefore do not depend on shard assignment, and merging the per-shard top
hits is exact.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    xxhash64,
)

from aulario.llm.batches import (
    limit_batch_bytes,
    list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_by_bytes,
    to_valid_text,
)
from aulario.llm.block_max import (
    CURSOR_TERMS,
    Queries,
    SearchParams,
    Searcher,
    Shard,
    posting_blocks,
)
from aulario.llm.words import splitmix64_mix, split_words
from aulario.operators.joins import lookup_join
from aulario.operators.ranking import top_per_group
from aulario.sources.scratch import Snapshot, materialize
from aulario.sources.tables import create_literal_df

SHARD_BYTES = 8 * 2**20
SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<int>, terms array<binary>, list_sizes array<int>, "
    "documents binary, counts binary, block_counts binary, block_spacings binary, turn double"
)
ARRAY_FIELDS = 4
HIT_SCHEMA = "query_id long, doc_id long, score double"

# Parquet buffers and decodes whole row groups, and first checks their size after 100 rows. With
# one shard per row group, a task holds one shard at a time and a wave skips other waves' shards.
# Column statistics would retain a copy of each shard's postings until the file is closed.
INDEX_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.column.statistics.enabled": False,
    "parquet.column.statistics.enabled#turn": True,
}

# Shards are searched in waves of increasing size, each seeded with the score thresholds so far.
# Few hits exceed them, so a wave returns a small multiple of k hits per query regardless of size.
FIRST_WAVE_SHARDS = 2
WAVE_GROWTH_FACTOR = 4


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index the full ``text`` by ``doc_id``, one row per shard of up to ``shard_bytes`` of text.

    Terms are lowercased words. Null or empty text is indexed as a document with no terms. Rows with
    a null id are dropped, duplicate ids are deduplicated by keeping ``max(text)``, and other
    columns are ignored. Empty input gives an empty index, which returns no hits. A text larger than
    ``shard_bytes`` gets its own shard and is loaded in full by one task. The result can be written
    to Parquet with ``INDEX_OPTIONS`` and searched later.
    """
    limit_batch_bytes(docs.sparkSession)
    return _deduplicate_texts(docs).mapInArrow(
        lambda batches: map(_serialize_shard, _build_shards(batches, shard_bytes)),
        SHARD_SCHEMA,
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    k1: float = 1.2,
    b: float = 0.75,
    block_size: int = 512,
    cursor_terms: int = CURSOR_TERMS,
    terms_per_pass: int = 4_000_000,
) -> DataFrame:
    """Return the top k hits (``rank``, ``doc_id``, ``score``) per query (``query_id``, ``text``).

    The score is BM25 over the distinct terms of the full query, with the IDF
    ln(1 + (N - n + 0.5) / (n + 0.5)), rounded to six decimals. Ties are broken by smallest id. A
    hit must share a term with the query, so a null or empty query has no hits. Null and duplicate
    query ids are handled like document ids in ``build_index``.

    The index should be materialized, because it is read several times. Queries are broadcast in
    batches of about ``terms_per_pass`` terms, with one pass over the index per batch. This setting
    affects only performance, as do ``block_size`` and ``cursor_terms`` (see ``SearchParams``).
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 not negative, and b from 0 to 1")
    limit_batch_bytes(index.sparkSession)
    n_docs, n_words, n_shards = index.agg(
        F.sum(F.size("doc_ids")),
        F.sum(
            aggregate("lengths", lit(0).cast("long"), lambda acc, length: acc + length)
        ),
        count("*"),
    ).first()
    if not n_words:
        return _empty_results(index.sparkSession)
    params = SearchParams(k, k1, b, n_words / n_docs, block_size, cursor_terms)

    query_terms = Snapshot(_extract_query_terms(queries))
    doc_freqs = Snapshot(
        index.select(inline(arrays_zip("terms", "list_sizes")))
        .groupBy(col("terms").alias("term"))
        .agg(F.sum("list_sizes").alias("frequency"))
    )
    n_passes = (
        query_terms.rows.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    ) // terms_per_pass + 1
    waves = _split_into_waves(index, n_shards)
    results = []
    for pass_idx in range(n_passes):
        query_batch = query_terms.rows.filter(
            pmod(xxhash64("query_id"), n_passes) == pass_idx
        )
        encoded_queries = _collect_queries(query_batch, doc_freqs.rows, n_docs)
        results.append(_search_in_waves(waves, encoded_queries, params))
    query_terms.discard()
    doc_freqs.discard()
    return reduce(DataFrame.union, results)


def build_index_shard(doc_ids: np.ndarray, texts: pa.Array) -> Shard:
    """Build the inverted index for one shard of documents.

    Documents are sorted by their dominant term and then by length. Clustering similar documents
    lowers the per-block maximum scores, so more blocks can be skipped.
    """
    word_ids, offsets, vocabulary = split_words(pc.utf8_lower(texts))[:3]
    posting_keys, counts = np.unique(
        word_ids * np.int64(len(texts)) + offsets_to_segment_ids(offsets),
        return_counts=True,
    )
    term_ids, doc_indices = np.divmod(posting_keys, len(texts))
    list_sizes = np.bincount(term_ids)
    lengths = np.diff(offsets)

    dominant_term_keys = np.zeros(len(texts), np.int64)
    np.maximum.at(
        dominant_term_keys,
        doc_indices,
        counts * list_sizes[term_ids] * len(vocabulary) + term_ids,
    )
    doc_order = np.lexsort((-lengths, dominant_term_keys % max(len(vocabulary), 1)))
    local_doc_ids = np.argsort(doc_order)[doc_indices]
    posting_order = np.argsort(term_ids * len(texts) + local_doc_ids)
    lengths = lengths[doc_order]
    local_doc_ids = local_doc_ids[posting_order]
    counts = counts[posting_order]

    block_starts = posting_blocks(list_sizes)[1][:-1]
    block_counts = np.maximum.reduceat(counts, block_starts)
    block_spacings = np.minimum.reduceat(lengths[local_doc_ids] // counts, block_starts)
    int_fields = (
        lengths,
        list_sizes,
        local_doc_ids,
        counts,
        block_counts,
        block_spacings,
    )
    lengths, *posting_arrays = (values.astype("<i4") for values in int_fields)
    return Shard(
        doc_ids[doc_order], lengths, vocabulary.cast(pa.binary()), *posting_arrays
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), to_valid_text().alias("text"))
    texts = texts.filter(col("doc_id").isNotNull())
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return texts
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[Shard]:
    for batch in _rebatch_by_size(batches, shard_bytes):
        yield build_index_shard(batch["doc_id"].to_numpy(), batch["text"])
        pa.default_memory_pool().release_unused()


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge or split batches to hold up to ``max_bytes`` of text each, never splitting a text."""
    remainder = []
    for batch in filter(len, batches):
        (combined,) = (
            pa.Table.from_batches([*remainder, batch]).combine_chunks().to_batches()
        )
        chunks = [
            combined[batch_slice]
            for batch_slice in slice_by_bytes(combined["text"], max_bytes)
        ]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def _serialize_shard(shard: Shard) -> pa.RecordBatch:
    array_columns = [
        list_array(values, np.array([0, len(values)]))
        for values in shard[:ARRAY_FIELDS]
    ]
    postings = [pa.array([values.tobytes()]) for values in shard[ARRAY_FIELDS:]]
    sort_key = splitmix64_mix(shard.doc_ids[:1].view(np.uint64)) / 2.0**64
    return pa.record_batch(
        [*array_columns, *postings, sort_key], [*Shard._fields, "turn"]
    )


def _deserialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for doc_ids, lengths, terms, sizes, *postings in zip(
            *batch.select(Shard._fields).columns
        ):
            doc_ids, lengths, sizes = (
                cell.values.to_numpy() for cell in (doc_ids, lengths, sizes)
            )
            postings = (np.frombuffer(cell.as_py(), "<i4") for cell in postings)
            yield Shard(doc_ids, lengths, terms.values, sizes, *postings)


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    """Extract each query's distinct terms by indexing it, so it is tokenized like a document."""

    def to_forward_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _build_shards(batches, SHARD_BYTES):
            order = np.argsort(shard.documents, stable=True)
            term_ids = np.repeat(np.arange(len(shard.terms)), shard.list_sizes)[order]
            offsets = shard.documents[order].searchsorted(
                np.arange(len(shard.doc_ids) + 1)
            )
            term_lists = list_array(shard.terms.take(term_ids), offsets)
            yield pa.record_batch([shard.doc_ids, term_lists], ["query_id", "terms"])

    query_docs = queries.select(col("query_id").alias("doc_id"), "text")
    return _deduplicate_texts(query_docs).mapInArrow(
        to_forward_index, "query_id long, terms array<binary>"
    )


def _collect_queries(
    query_batch: DataFrame, doc_freqs: DataFrame, n_docs: int
) -> Queries:
    """Collect a batch of queries and their term IDFs into a compact form for broadcasting."""
    distinct_terms = query_batch.select(explode("terms").alias("term")).distinct()
    term_stats = (
        lookup_join(distinct_terms, doc_freqs, ["term"])
        .fillna(0)
        .toArrow()
        .sort_by("frequency")
    )
    vocabulary = term_stats["term"].combine_chunks()
    frequency = term_stats["frequency"].to_numpy()
    idf = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5))

    query_table = query_batch.toArrow()
    term_ids = pc.index_in(pc.list_flatten(query_table["terms"]), vocabulary).to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(query_table["terms"]).to_numpy())
    return Queries(
        query_table["query_id"].to_numpy(), offsets, term_ids, vocabulary, idf
    )


def _split_into_waves(index: DataFrame, n_shards: int) -> list[DataFrame]:
    """Split the shards into waves by ranges of their pseudorandom sort key, ``turn``."""
    sizes = (
        FIRST_WAVE_SHARDS * WAVE_GROWTH_FACTOR**wave
        for wave in range(n_shards.bit_length())
    )
    fractions = [size / n_shards for size in sizes if 2 * size <= n_shards]
    bounds = index.approxQuantile("turn", fractions, 1e-5) if fractions else []
    sort_key = col("turn")
    return [
        index.filter((sort_key > low) & (sort_key <= high))
        for low, high in pairwise([-1, *bounds, 1])
    ]


def _search_in_waves(
    waves: list[DataFrame], queries: Queries, params: SearchParams
) -> DataFrame:
    spark = waves[0].sparkSession
    top_hits = _empty_results(spark)
    broadcast_queries = spark.sparkContext.broadcast(tuple(queries))
    for shards in waves:
        kth_scores = dict(
            top_hits.filter(col("rank") == params.k)
            .select("query_id", "score")
            .collect()
        )
        thresholds = np.array(
            [kth_scores.get(query_id, 0.0) for query_id in queries.ids.tolist()]
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = None
            for shard in _deserialize_shards(batches):
                searcher = searcher or Searcher(
                    Queries(*broadcast_queries.value), params, thresholds
                )
                searcher.search(shard)
            if searcher:
                yield pa.record_batch(searcher.hits(), ["query_id", "doc_id", "score"])

        hits = shards.mapInArrow(search_partition, HIT_SCHEMA).union(
            top_hits.drop("rank")
        )
        top_hits = materialize(_rank_top_k(hits, params.k))
    broadcast_queries.destroy()
    return top_hits


def _empty_results(spark: SparkSession) -> DataFrame:
    return create_literal_df(
        spark, [], "query_id long, rank int, doc_id long, score double"
    ).limit(0)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "doc_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "doc_id", "score")
