"""Tests that packing preserves all tokens and uses about as few sequences as serial best fit."""

import bisect
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from aulario.llm import queries
from aulario.llm.packing import assemble_sequences, tokenize_and_chunk, pack_best_fit
from aulario.sources.tables import create_literal_df
from tests.llm.made_up import documents, prose


def count_best_fit_sequences(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


def validate_and_count_sequences(rows, capacity):
    """Assert that all sequences are contiguous and within capacity, and return their count."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "lengths",
    [
        [min(256, 1 + int(random.Random(n).lognormvariate(4, 1))) for n in range(3000)],
        [90] * 501,
        [1] * 3000 + [200] * 5,
        [],
    ],
    ids=["mixed", "all equal", "tiny", "none"],
)
def test_sequence_count_is_close_to_serial_best_fit(spark, lengths):
    rows = [(length, "in the way", "in the way") for length in lengths]
    packed = pack_best_fit(
        create_literal_df(spark, rows, "length int, id string, offset string"), 256
    )
    rows = packed.collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert validate_and_count_sequences(rows, 256) <= 1.003 * count_best_fit_sequences(
        lengths, 256
    )


@pytest.mark.parametrize("length", [None, 0, 257])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_best_fit(create_literal_df(spark, [(length,)], "length int"), 256)


def test_token_ids_round_trip_through_chunking_and_packing(
    spark, vocabulary, plain_ids
):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        prose(1, 2000),
        "!<|endoftext|>",
    ]
    chunks = tokenize_and_chunk(
        documents(spark, texts, "pieces", "length"), vocabulary, 64
    )
    packed = pack_best_fit(chunks, 64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    restored = {doc_id: [] for doc_id in range(len(texts))}
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.length == 64 or row.piece == 0
        )
        assert row.offset in sequences[row.sequence_id].offsets
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert list(restored.values()) == [plain_ids(text) + [0] for text in texts]


def test_manifest_has_checksum_for_each_duplicate_row(spark, plain_ids):
    docs = documents(spark, ["Some words."])
    rows = queries.packing_manifest(docs.union(docs)).collect()
    checksum = zlib.crc32(np.array(plain_ids("Some words.") + [0], "<u4"))
    assert [row.ids_crc32 for row in rows] == [
        checksum
    ] * 2 and validate_and_count_sequences(rows, 2048) == 1
