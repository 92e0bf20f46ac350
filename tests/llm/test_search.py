"""Tests for top-k search against brute-force BM25 scoring of every query-document pair."""

import math
import re
from collections import Counter
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aulario.llm import queries
from aulario.llm.block_max import Queries, SearchParams, Searcher
from aulario.llm.cursors import Cursor, iter_pivots
from aulario.llm.search import build_index, build_index_shard, search
from aulario.sources.scratch import materialize
from tests.llm.made_up import documents, prose
from tests.plan_checks import get_scan_metric


def search_by_brute_force(texts, query_texts, k):
    def count_terms(text):
        return Counter(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        )

    term_counts = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    doc_freq = Counter(term for tf in term_counts.values() for term in tf)
    idf = {
        term: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    mean_length = sum(tf.total() for tf in term_counts.values()) / len(texts)
    hits = {}
    for query_id, query in query_texts.items():
        query_terms, scored = count_terms(query).keys(), []
        for doc_id, tf in term_counts.items():
            norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
            term_scores = [
                idf[t] * 2.2 * tf[t] / (tf[t] + norm) for t in query_terms & tf.keys()
            ]
            if term_scores:
                scored.append((-round(math.fsum(term_scores), 6), doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            hits[query_id, rank, doc_id] = -score
    return pytest.approx(hits, abs=2e-6)


def to_hit_scores(results):
    rows = results.collect()
    assert len({row[:3] for row in rows}) == len(rows)
    return {row[:3]: row.score for row in rows}


@pytest.mark.parametrize("cursor_terms", [0, 16, 10**6])
def test_matches_brute_force_across_shards_blocks_and_passes(spark, cursor_terms):
    texts = {n: prose(n, 5 + n % 70, ["north", "south"][n % 2]) for n in range(300)}
    texts |= {-n: texts[7] for n in range(1, 12)} | {
        300: None,
        301: "",
        302: prose(1, 30_000),
    }
    query_texts = {
        0: texts[7],
        1: "MA ri",
        2: "unknown",
        3: None,
        4: "",
        5: texts[302],
        6: texts[40],
    }
    docs = documents(spark, texts, "terms", "count")
    index = materialize(build_index(docs.union(docs.limit(5)), shard_bytes=3000))
    query_df = documents(spark, query_texts).withColumnRenamed("doc_id", "query_id")
    options = {"block_size": 4, "cursor_terms": cursor_terms, "terms_per_pass": 5000}
    results = search(index, query_df.union(query_df), 5, **options)
    assert index.count() > 16 and to_hit_scores(results) == search_by_brute_force(
        texts, query_texts, 5
    )


def test_short_query_prunes_most_documents():
    texts = [f"the {prose(n, 20)}" + " rare" * (n % 400 == 0) for n in range(4000)]
    vocabulary = pa.array([b"the", b"rare"])
    idf = np.array([0.01, 6.0])
    query = Queries(np.array([0]), np.array([0, 2]), np.array([0, 1]), vocabulary, idf)
    params = SearchParams(k=1, k1=1.2, b=0.75, mean_length=21, block_size=16)
    searcher = Searcher(query, params, floors=np.zeros(1))
    searcher.search(build_index_shard(np.arange(len(texts)), pa.array(texts)))
    assert searcher.hits()[1].tolist() == [0] and searcher.evaluated < len(texts) / 20


def build_searcher_and_postings(texts, query_texts, k, cursor_terms):
    """Search the texts as one shard and return the searcher and the query terms' posting count."""
    shard = build_index_shard(np.arange(len(texts)), pa.array(texts))
    term_ids = {term.decode(): i for i, term in enumerate(shard.terms.to_pylist())}
    query_terms = [
        [term_ids[t] for t in set(q.split()) & term_ids.keys()] for q in query_texts
    ]
    offsets = np.cumsum([0, *map(len, query_terms)])
    terms = np.concatenate(query_terms).astype(int)
    idf = np.log1p((len(texts) - shard.list_sizes + 0.5) / (shard.list_sizes + 0.5))
    query_batch = Queries(np.arange(len(query_texts)), offsets, terms, shard.terms, idf)
    params = SearchParams(k, 1.2, 0.75, shard.lengths.mean(), 64, cursor_terms)
    searcher = Searcher(query_batch, params, np.zeros(len(query_texts)))
    searcher.search(shard)
    return searcher, shard.list_sizes[terms].sum()


def make_skewed_texts(seed, count, max_words):
    rng = np.random.default_rng(seed)
    samples = (
        rng.zipf(1.3, size) % 500 for size in rng.integers(1, max_words + 1, count)
    )
    return [" ".join(f"w{word_id}" for word_id in word_ids) for word_ids in samples]


@pytest.mark.parametrize("cursor_terms", [0, 4, 100])
@pytest.mark.parametrize("k", [1, 10, 2000])
def test_matches_brute_force_with_multi_block_postings_and_ties(k, cursor_terms):
    texts = make_skewed_texts(1, 500, 40) * 2
    query_texts = make_skewed_texts(2, 40, 12)
    hits = zip(
        *build_searcher_and_postings(texts, query_texts, k, cursor_terms)[0].hits()
    )
    actual = {
        (query_id, rank, doc_id): score
        for query_id, query_hits in groupby(hits, lambda hit: hit[0])
        for rank, (_, doc_id, score) in enumerate(query_hits, 1)
    }
    assert actual == search_by_brute_force(
        dict(enumerate(texts)), dict(enumerate(query_texts)), k
    )


def test_cursors_skip_most_postings_and_count_scored_postings(monkeypatch):
    calls, original_score = [], Cursor.score
    monkeypatch.setattr(
        Cursor, "score", lambda *args: calls.append(args) or original_score(*args)
    )
    searcher, postings = build_searcher_and_postings(
        make_skewed_texts(3, 8000, 80), make_skewed_texts(4, 30, 8), 10, 16
    )
    assert searcher.postings_scored == len(calls) and 0 < len(calls) < postings / 5


def test_skips_blocks_with_max_score_below_threshold():
    common = Cursor(range(12), [1] * 12, 1.0, [3, 7, 11], [0.2, 0.9, 0.2])
    rare = Cursor([1, 5, 10], [1] * 3, 1.0, [10], [0.5])
    pivots = [
        [c.document for c in cursors]
        for cursors in iter_pivots([common, rare], lambda: 1.0)
    ]
    assert pivots == [[5, 5]]


@pytest.mark.parametrize("cursor_terms", [0, 16])
def test_skips_shards_without_terms(spark, cursor_terms):
    index = materialize(
        build_index(documents(spark, ["?!", "a b", "...", "c"]), shard_bytes=1)
    )
    query_df = documents(spark, ["b", None]).withColumnRenamed("doc_id", "query_id")
    assert list(to_hit_scores(search(index, query_df, cursor_terms=cursor_terms))) == [
        (0, 1, 1)
    ]


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), ([None, "?"], ["a"]), (["a"], [])]
)
def test_empty_index_or_queries_return_no_hits(spark, texts, asked):
    query_df = documents(spark, asked).withColumnRenamed("doc_id", "query_id")
    assert search(build_index(documents(spark, texts)), query_df).collect() == []


def test_similar_documents_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    query_texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 20 == 0}
    results = queries.similar_documents(spark, sample_dir)
    assert to_hit_scores(results) == search_by_brute_force(texts, query_texts, 10)


def test_stored_index_is_read_one_shard_at_a_time(spark, tmp_path, monkeypatch):
    texts = {n: prose(n, 40) for n in range(100)}
    documents(spark, texts).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def search_spy(index, query_df):
        (file,) = index.inputFiles()
        metadata = pq.read_metadata(file)
        assert metadata.num_row_groups == metadata.num_rows > 4
        batch = index.filter(
            index.turn <= min(turn for (turn,) in index.select("turn").collect())
        )
        assert len(batch.collect()) == get_scan_metric(batch, "numOutputRows") == 1
        return search(index, query_df)

    monkeypatch.setattr(queries, "build_index", partial(build_index, shard_bytes=3000))
    monkeypatch.setattr(queries, "search", search_spy)
    results = queries.similar_documents(spark, str(tmp_path))
    assert to_hit_scores(results) == search_by_brute_force(
        texts, {n: texts[n] for n in range(0, 100, 20)}, 10
    )
