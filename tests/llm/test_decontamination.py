"""Tests that compare the FM-index and benchmark passage detection with brute-force scans."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulario.llm import queries, sql
from aulario.llm.decontamination import mark_benchmark_passages, text_without_spans
from aulario.llm.fm_index import NO_SYMBOL, FMIndex, suffix_array
from aulario.sources.tables import create_literal_df
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.made_up import documents, prose

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@settings(deadline=None, database=None)
@given(
    unit=st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=40),
    times=st.integers(1, 9),
    size=st.integers(1, 4),
)
def test_fm_index_locates_all_occurrences(unit, times, size):
    text = unit * times
    terminated_text = [*text, 0]
    assert suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    index = FMIndex(np.array(text))
    for phrase in (text[:size], text[::-1][:size]):
        (row,), (count,) = index.search(np.array([phrase + [NO_SYMBOL]]))
        assert sorted(index.locate(np.arange(row, row + count))) == [
            start
            for start in range(len(text))
            if text[start : start + len(phrase)] == phrase
        ]


def scan(text, items):
    def tokenize(string):
        return [word.encode().lower() for word in WORD_PATTERN.findall(string or "")]

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 100, "block_bytes": 250}], ids=str
)
def test_marked_passages_match_brute_force_scan(spark, sizes):
    question = prose(1, 25).split()
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[5:17])),
        *[(3, "Été Short one")] * 2,
        (None, "nameless item"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        f"é {', '.join(question[3:20])}! tail",
        " ".join(question[:9]),
        " ".join(question[9:18]),
        "Été SHORT-one Été short one; ÉTÉ short one, nameless item",
        f"{prose(2, 60_000)} {' '.join(question)}",
        *[None, "", "...", "a a " * 3000],
    ]
    docs = documents(spark, texts, "spans", "item_ids", "n_hit")
    benchmark = create_literal_df(spark, items, "item_id long, text string")
    marked_df = mark_benchmark_passages(docs.union(docs), benchmark, **sizes)
    rows = (
        marked_df.withColumn("rest", text_without_spans()).orderBy("doc_id").collect()
    )
    assert rows[::2] == rows[1::2]
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows[::2]] == [
        scan(text, items) for text in texts
    ]
    assert [row.rest for row in rows[::2]] == [
        *["é ! tail", *texts[1:3], "; ÉTÉ short one, ", prose(2, 60_000) + " "],
        *texts[5:],
    ]


def test_handles_empty_benchmark_and_documents(spark):
    benchmark = create_literal_df(spark, [], "item_id long, text string")
    marked_df = mark_benchmark_passages(documents(spark, ["two words"]), benchmark)
    assert marked_df.select("n_words", "n_hit", "spans", "item_ids").collect() == [
        (2, 0, [], [])
    ]
    assert mark_benchmark_passages(documents(spark, []), benchmark).collect() == []


def test_sample_overlap_matches_reference_sql(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    overlap = queries.benchmark_overlap(spark, sample_dir).collect()
    assert any(row.contaminated for row in overlap)
    assert_same_rows(overlap, connection.sql(sql.BENCHMARK_OVERLAP).fetchall())
