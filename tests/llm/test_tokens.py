"""Tests that segmented encoding and incremental token counts match encoding the full text."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from aulario.llm import byte_pairs, token_counts
from aulario.llm.token_counts import apply_edits, count_tokens
from aulario.sources.tables import create_literal_df
from tests.llm.made_up import documents, prose

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "'",
    "'s",
    "ll",
    "the",
    "é",
    "à",
    "😀",
    "12",
    ".",
    ",",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS * 6 + WHITESPACE_CHARS)
    | st.characters(codec="utf-8"),
    max_size=120,
).map("".join)


@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_segmented_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(plain_ids, texts)
    )


def test_encoding_is_correct_after_cache_eviction(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 100)
    for text in (prose(1, 2000), prose(2, 2000)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_rejects_tokenizer_with_normalizer(vocabulary, tmp_path):
    path = tmp_path / "lowering.json"
    path.write_text(
        json.dumps(json.loads(vocabulary) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        byte_pairs.read_vocabulary(str(path))


@settings(deadline=None, max_examples=200, database=None)
@given(text=TEXTS, padding=st.integers(0, 60), data=st.data())
def test_token_tree_stays_consistent_after_random_edits(
    encoder, plain_ids, text, padding, data
):
    text += prose(3, padding)
    tree = next(token_counts._build_trees(pa.array([text]), encoder))
    for _ in range(6):
        start, stop = sorted(data.draw(st.integers(0, len(text))) for _ in range(2))
        replacement = data.draw(st.sampled_from(["", *TEXT_FRAGMENTS, prose(4, 150)]))
        expected = text[:start] + replacement + text[stop:]
        text, _ = tree.edit(text, start, stop, replacement, encoder)
        assert (text, tree.tokens) == (expected, len(plain_ids(expected)))
    first_leaf = len(tree.nodes) // 2
    assert (tree.nodes[1:first_leaf] == tree.nodes[2::2] + tree.nodes[3::2]).all()


def test_stored_trees_apply_edge_case_edits_incrementally(
    spark, vocabulary, plain_ids, tmp_path
):
    long = prose(5, 50_000)
    cases = [
        (
            long,
            [(1000, 3, "X Y"), (0, 0, "Z")],
            "Z" + long[:1000] + "X Y" + long[1003:],
        ),
        (None, [(5, 5, "new text")], "new text"),
        ("", None, ""),
        (
            "one two",
            [None, (None, 1, "x"), (3, None, ","), (4, 99, None), (-2, 3, "O")],
            "One,",
        ),
    ]
    schema = "doc_id long, edits array<struct<start: long, length: long, replacement: string>>"
    edits = create_literal_df(spark, enumerate(case[1] for case in cases), schema)
    docs = documents(
        spark, [case[0] for case in cases], "n_tokens", "token_tree", "n_recoded"
    )
    count_tokens(docs.union(docs), vocabulary).write.parquet(str(tmp_path / "trees"))
    stored = spark.read.parquet(str(tmp_path / "trees"))
    assert all(row.n_tokens == len(plain_ids(row.text)) for row in stored.collect())

    rows = (
        apply_edits(stored.join(edits, "doc_id"), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[::2] == rows[1::2] and rows[0].n_recoded < 400
    assert [(row.text, row.n_tokens) for row in rows[::2]] == [
        (case[2], len(plain_ids(case[2]))) for case in cases
    ]
    stale = (
        stored.join(edits, "doc_id")
        .filter("doc_id = 2")
        .withColumn("text", lit("a b c"))
    )
    assert apply_edits(stale, vocabulary).first().n_tokens == 3
    assert count_tokens(docs.limit(0), vocabulary).collect() == []
