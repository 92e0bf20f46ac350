"""Test vector codes against a brute-force k-means reference implementation."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from aulario.llm import queries
from aulario.llm.vector_codes import (
    decode_vector,
    encode_vectors,
    find_nearest_entries,
    train_codebooks,
)
from aulario.sources.tables import create_literal_df
from tests.comparing import assert_same_rows
from tests.plan_checks import get_physical_plan

SCHEMA = "vec_id long, embedding array<float>, label int"


def find_nearest_centroid(subvector, codebook):
    distances = (
        sum((a - b) ** 2 for a, b in zip(subvector, centroid)) for centroid in codebook
    )
    return min((distance, index) for index, distance in enumerate(distances))


def encode_by_brute_force(rows):
    """Compute the expected rows of ``queries.vector_codes`` with arbitrary-precision integers."""
    valid_rows = sorted(
        (vec_id is None, vec_id or 0, vector, label is None, label or 0, vec_id, label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    sub_dim = -(-max([len(row[2]) for row in valid_rows] + [1]) // 8)
    quantized = [
        [math.floor(4096 * Fraction(x)) for x in row[2]] + [0] * 8 * sub_dim
        for row in valid_rows
    ]
    subspaces = [
        [vector[start : start + sub_dim] for vector in quantized]
        for start in range(0, 8 * sub_dim, sub_dim)
    ]
    codebooks = [subvectors[:16] for subvectors in subspaces]
    for _ in range(6):
        for subvectors, codebook in zip(subspaces, codebooks):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, cluster in zip(subvectors, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ]

    nearest = list(
        zip(
            *(
                [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
                for subvectors, codebook in zip(subspaces, codebooks)
            )
        )
    )
    errors = [sum(distance for distance, _ in row) for row in nearest]
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[-1]] += error
    serialized = ",".join(
        str(value)
        for codebook in codebooks
        for centroid in codebook
        for value in centroid
    )
    digest = hashlib.sha256(serialized.encode()).hexdigest()
    return [
        (
            row[-2],
            bytes(index for _, index in code).hex(),
            error,
            error_by_label[row[-1]],
            digest,
        )
        for row, code, error in zip(valid_rows, nearest, errors)
    ]


def assert_matches_brute_force(spark, data_dir):
    embeddings_df = queries.read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codes_df = queries.vector_codes(spark, data_dir)
    assert codes_df.schema.simpleString() == (
        "struct<vec_id:bigint,code:string,error:bigint,label_error:bigint,codebooks_sha256:string>"
    )
    assert_same_rows(codes_df.collect(), encode_by_brute_force(embeddings_df.collect()))


def make_random_rows(num_rows, size=16, spread=1.0):
    rng = random.Random(num_rows)
    return [
        (n, [rng.uniform(-spread, spread) for _ in range(size)], n % 3)
        for n in range(num_rows)
    ]


small_subvectors = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1
)


@given(parts=small_subvectors, entries=small_subvectors)
@settings(deadline=None, max_examples=300)
def test_search_returns_nearest_centroid_with_lowest_index(parts, entries):
    result = find_nearest_entries(np.array(parts), np.array(entries))
    assert list(zip(result.distance, result.index)) == [
        find_nearest_centroid(part, entries) for part in parts
    ]


def test_search_continues_when_bound_equals_best_distance():
    assert find_nearest_entries(
        np.array([[0, 0]]), np.array([[1, 1], [1, -1]])
    ).index == [0]


def test_search_prunes_centroids_with_distant_sums():
    rng = np.random.default_rng(0)
    centroids = np.arange(0, 6400, 100)[:, None] + rng.integers(-9, 9, (64, 8))
    subvectors = centroids[rng.integers(64, size=1000)] + rng.integers(-9, 9, (1000, 8))
    assert find_nearest_entries(subvectors, centroids).tried == len(subvectors)


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    assert_matches_brute_force(spark, sample_dir)


EDGE_CASE_TABLES = {
    "empty": [],
    "nothing usable": [(0, None, 1), (1, [math.nan] * 8, 1)],
    "fewer rows than entries": make_random_rows(3),
    "all equal": [(n, [0.25] * 8, None) for n in range(20)],
    "ties": [(n, [(n * k % 3 - 1) / 4096 for k in range(8)], n % 2) for n in range(40)],
    "beyond 53 bits": make_random_rows(30, spread=3e4),
    "odd rows": [
        *make_random_rows(40) * 2,
        *(
            (-n, [0.5] * 15 + [invalid_value], 0)
            for n, invalid_value in enumerate([None, math.nan, -math.inf], 1)
        ),
        (-4, None, None),
        (-5, [-1e-9] * 16, None),
        (None, [0.1] * 16, None),
        (3, [0.7] * 16, 2),
        (50, [], 1),
        (51, [0.3] * 5, 1),
    ],
    "not a multiple of the parts": make_random_rows(25, size=13),
}


@pytest.mark.parametrize("name", EDGE_CASE_TABLES)
def test_edge_cases_match_brute_force(spark, tmp_path, name):
    df = create_literal_df(spark, EDGE_CASE_TABLES[name], SCHEMA).repartition(3)
    conflicting_columns = dict.fromkeys(
        ["code", "error", "label_error", "cell"], lit("in the way")
    )
    df.withColumns(conflicting_columns).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_brute_force(spark, str(tmp_path))


def test_error_is_null_on_int64_overflow(spark):
    vectors_df = create_literal_df(
        spark, [(0, [3e38] * 8, 0), (1, [-3e38] * 8, 0)], SCHEMA
    )
    codes_df = encode_vectors(
        vectors_df, train_codebooks(vectors_df, entries=1, rounds=1)
    )
    assert codes_df.select("code", "error").collect() == [(bytes(8), None)] * 2


def test_reconstruction_error_matches_reported_error(spark):
    vectors_df = create_literal_df(spark, make_random_rows(60), SCHEMA).coalesce(2)
    codebooks = train_codebooks(vectors_df, parts=4, entries=8, rounds=2)
    codes_df = encode_vectors(vectors_df, codebooks)
    assert "Exchange" not in get_physical_plan(codes_df)
    for row in codes_df.withColumn("decoded", decode_vector(codebooks)).collect():
        quantized = np.floor(4096 * np.array([row.embedding, row.decoded]))
        assert ((quantized[0] - quantized[1]) ** 2).sum() == row.error
    decoded_null = decode_vector(codebooks, lit(None).cast("binary"))
    assert spark.range(1).select(decoded_null).first() == (None,)
