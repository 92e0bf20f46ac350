"""Tests for ProbMinHash signatures against exact similarity, and clustering against brute force."""

import math
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from aulario.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from aulario.llm.probminhash import signatures, weighted_shingles
from tests.llm.made_up import documents, prose, replace_random_words


def weights_of(text, size=5):
    words = re.findall(r"\w+", (text or "").lower())
    starts = range(max(len(words) - size + 1, bool(words)))
    counts = Counter(tuple(words[start : start + size]) for start in starts)
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def probability_jaccard(x, y):
    union = list(x.keys() | y.keys())
    counts = Counter((x[i], y[i]) for i in x.keys() & y.keys())
    return sum(
        n / sum(max(x[j] / a, y[j] / b) for j in union) for (a, b), n in counts.items()
    )


def cluster_by_brute_force(texts):
    weights, classes = list(map(weights_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        is_exact_match = (texts[a] or "") == (texts[b] or "")
        if is_exact_match or probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9:
            min_id, max_id = sorted((classes[a], classes[b]))
            classes = [
                min_id if class_id == max_id else class_id for class_id in classes
            ]
    return dict(enumerate(classes))


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a " * 500 + "b c", "a b b b c d"),
        (prose(1, 300), prose(2, 500)),
        ("a", "A!"),
        ("a b", "c d"),
    ],
)
def test_signature_collision_rate_matches_similarity(one, other):
    expected = probability_jaccard(weights_of(one, 1), weights_of(other, 1))
    shingles = weighted_shingles(pa.array([one, "", other]), 1)
    assert shingles.similarity(0, 2) == pytest.approx(expected)
    signature_a, _, signature_b = signatures(shingles, 4096)
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)
    assert (
        signatures(weighted_shingles(pa.array([other]), 1), 4096)[0] == signature_b
    ).all()


@pytest.mark.parametrize(
    "block_bytes", [2**21, 3 * 4096], ids=["one block", "many blocks"]
)
def test_classes_match_brute_force_clustering(spark, block_bytes):
    variants = [replace_random_words(prose(1, 150), n, 1 + n % 4) for n in range(50)]
    chain = [prose(2, 200)]
    for step in range(6):
        chain.append(replace_random_words(chain[-1], 100 + step, 3))
    boilerplate = [f"{prose(3, 120)} {prose(10 + n, 25)}" for n in range(20)]
    words = [f"w{n}" for n in range(24)]
    borderline = [" ".join(words[:size]) for size in (24, 20, 16)]
    long = [prose(4, 30_000), replace_random_words(prose(4, 30_000), 7, 100)]
    edge_cases = [None, "", "?!", "?!", "...", "Two words", "two, WORDS", "other words"]
    texts = (
        variants[::-1]
        + chain
        + boilerplate
        + borderline
        + long
        + edge_cases
        + chain[:1] * 40
    )

    docs = documents(spark, texts, "class_id", "load", "keys", "digest")
    classes = near_duplicate_classes(
        docs, SimilarityConfig(block_bytes=block_bytes)
    ).collect()
    assert len(classes) == len(texts) and dict(classes) == cluster_by_brute_force(texts)


def test_keeps_one_full_row_per_class(spark):
    text = prose(5, 100)
    texts = {
        7: text,
        -3: replace_random_words(text, 1, 1),
        9: prose(6, 100),
        None: "no id",
    }
    docs = documents(spark, texts, "class_id", "count")
    deduped = drop_near_duplicates(docs.union(docs))
    assert sorted(deduped.collect()) == [
        (n, texts[n], "in the way", "in the way") for n in (-3, 9)
    ]


def test_compares_all_texts_with_duplicate_id(spark):
    first = f"a {prose(7, 100)}"
    last = f"z {prose(8, 100)}"
    texts = {
        1: first,
        2: replace_random_words(first, 1, 1),
        3: first,
        4: replace_random_words(last, 2, 1),
    }
    docs = documents(spark, texts).union(documents(spark, {1: last, 5: prose(9, 100)}))
    assert dict(near_duplicate_classes(docs).collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 5,
    }


def test_class_keeps_row_when_min_id_is_assigned_to_another_class(spark):
    text_a, text_b = prose(7, 100), prose(8, 100)
    docs = documents(spark, {1: text_a, 2: text_a, 3: text_b}).union(
        documents(spark, {2: text_b})
    )
    assert sorted(drop_near_duplicates(docs).collect()) == [(1, text_a), (3, text_b)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
