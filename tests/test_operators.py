"""Test the generic operators against brute-force results and under key skew."""

import itertools
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, md5, spark_partition_id, when

from aulario.operators import (
    graphs,
    itemsets,
    joins,
    merging,
    ranking,
    similarity,
    spreading,
)
from aulario.sources.tables import create_literal_df
from tests.comparing import assert_same_rows
from tests.plan_checks import assert_plan_scales, get_physical_plan

# Simulate terabyte-scale behaviour on a few megabytes: disable broadcasts, lower skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark, set_conf):
    """Return a skewed DataFrame in which every third row has key 0."""
    set_conf(LARGE_DATA_CONF)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), md5(F.hex("id")).alias("load")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition(skewed, how):
    joined_df = joins.lookup_join(
        skewed, skewed.filter("key < 9000").groupBy("key").count(), ["key"], how
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture
def copies(skewed, set_conf, monkeypatch):
    """Disable AQE and return only the skewed key column, so hot-key rows are exact duplicates."""
    set_conf({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    return skewed.select(col("key").cast("int"))


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    ("how", "known", "expected"),
    [
        ("left", 1, 30_000),
        ("inner", 0, 30_000),
        ("left_semi", 0, 30_000),
        ("left_anti", 1, 10_000),
    ],
)
def test_salting_distributes_duplicate_rows(spark, copies, how, known, expected):
    lookup_df = spark.range(known, 30_000).toDF("key")
    sizes = count_rows_per_partition(
        joins.lookup_join(copies, lookup_df, ["key"], how, salted=True)
    )
    assert sum(sizes) == expected and max(sizes) < 5000


def test_skew_left_join_distributes_right_side_hot_key(spark, copies):
    left_df = spark.range(-1, 3).toDF("key")
    sizes = count_rows_per_partition(
        joins.skew_left_join(left_df, copies, ["key"], salted=True)
    )
    assert sum(sizes) == 10_003 and max(sizes) < 5000


def test_range_partitioning_distributes_duplicate_rows(copies):
    sizes = count_rows_per_partition(merging.range_partition_by(copies, ["key"]))
    assert sum(sizes) == 30_000 and max(sizes) < 5000


def test_broadcast_hint_applies_only_to_small_tables(spark, skewed):
    for size, is_broadcast in ((10, True), (10**9, False)):
        joined_df = skewed.join(
            joins.broadcast_if_small(spark.range(size).toDF("key")), "key"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) is is_broadcast


def test_null_safe_matching_is_opt_in(spark):
    left_df = create_literal_df(spark, [("a",), ("",), (None,)], "key string")
    right_df = create_literal_df(spark, [("a",), ("a",), (None,)], "key string")
    match_flags = dict(
        joins.mark_matches(left_df, right_df, ["key"], "found").collect()
    )
    assert match_flags == {"a": True, "": False, None: False}
    assert joins.anti_join(left_df, right_df, ["key"], nulls_match=True).collect() == [
        ("",)
    ]


def test_plan_check_rejects_unpartitioned_window(spark):
    with pytest.raises(AssertionError):
        assert_plan_scales(
            spark.range(0, 9, 1, 2).selectExpr("rank() OVER (ORDER BY -id)")
        )


def test_top_per_group_limits_rows_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(
        ranking.top_per_group(skewed, ["key"], ["load"], 3)
    )


def test_ranks_and_medians_are_correct_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    groups = ["hot"] * 200 + [None] * 31 + ["pair"] * 2 + ["single"]
    rows = [
        (group, float(rng.randrange(9)), row_id) for row_id, group in enumerate(groups)
    ]
    df = create_literal_df(spark, rows, "group string, value double, name int")
    ranked_df = ranking.rank_in_group(df, ["group"], ["value", "name"])

    members = {
        group: sorted(row[1:] for row in rows if row[0] == group)
        for group in set(groups)
    }
    expected = [
        (*row, members[row[0]].index(row[1:]) + 1, len(members[row[0]])) for row in rows
    ]
    assert_same_rows(ranked_df.collect(), expected)
    assert dict(
        ranked_df.groupBy("group").agg(ranking.median_of_ranked("value")).collect()
    ) == {
        group: statistics.median(value for value, _ in group_rows)
        for group, group_rows in members.items()
    }


def test_repeat_rows_spans_multiple_chunks(spark):
    df = create_literal_df(
        spark, [("a", 0), ("b", 1), ("b", 1), ("c", 10)], "name string, n bigint"
    )
    repeated_df = spreading.repeat_rows(df, col("n"), run=4)
    assert Counter(row.name for row in repeated_df.collect()) == {"b": 2, "c": 10}


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain = [(f"c{depth}", f"c{depth - 1}") for depth in range(20)]
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("into loop", "x")]
    roots = [("s", "s"), ("n", None)]
    nodes_df = create_literal_df(
        spark, chain + cycle + roots, "node string, parent string"
    )
    expected = [(f"c{depth}", "c0", depth) for depth in range(20)]
    expected += [(node, None, None) for node, _ in cycle] + [
        ("s", "s", 0),
        ("n", "n", 0),
    ]
    assert_same_rows(graphs.find_roots(nodes_df).collect(), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(50, leaf) for leaf in range(50, 99)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    expected = {node: {node} for node in range(200)}
    for source, target in edges:
        merged = expected[source] | expected[target]
        expected.update(dict.fromkeys(merged, merged))

    components_df = graphs.connected_components(
        spark.range(200).toDF("node"),
        create_literal_df(spark, edges, "source bigint, target bigint"),
    )
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in actual} == set(
        map(frozenset, expected.values())
    )


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(3)
    baskets = [rng.sample(range(12), rng.randint(1, 7)) for _ in range(60)] + [
        range(30)
    ] * 4
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2
    support_counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in itertools.combinations(sorted(basket), size)
    )
    basket_items_df = create_literal_df(spark, rows, "basket int, item int")
    itemsets_df = itemsets.find_frequent_itemsets(
        basket_items_df, ["basket"], 3, 2, min_share=Fraction(1, 16)
    )
    assert_same_rows(
        itemsets_df.collect(),
        [(list(items), n) for items, n in support_counts.items() if n >= 4],
    )


def test_find_similar_sets_handles_skewed_buckets_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_SIZE", 4)
    rng = random.Random(4)
    sets = [set(range(20))] * 11 + [
        set(range(20)) | {100 + extra} for extra in range(11)
    ]
    sets += [set(rng.sample(range(40), 12)) for _ in range(30)] + [{1, 2}, {1, 2}]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(range(len(sets) - 2), 2)
    ]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items] * 2
    pairs_df = similarity.find_similar_sets(
        create_literal_df(spark, rows, "owner int, item int"), 0.8, 5
    )
    assert_same_rows(pairs_df.collect(), [pair for pair in expected if pair[3] >= 0.8])


@pytest.mark.parametrize(("partners", "items"), [(2000, 5), (5, 2000)])
def test_expand_pair_items_distributes_one_owner_across_partitions(
    spark, set_conf, monkeypatch, partners, items
):
    set_conf(LARGE_DATA_CONF)
    monkeypatch.setattr(similarity, "TILE_SIZE", 20)
    pairs_df = spark.range(partners).selectExpr(
        "-1 AS owner", f"{items} AS size", "id AS partner"
    )
    members_df = spark.range(items).selectExpr("-1 AS owner", "id AS item")
    sizes = count_rows_per_partition(similarity.expand_pair_items(pairs_df, members_df))
    assert sum(sizes) == 10_000 and max(sizes) < 2000


@pytest.mark.parametrize("sets", [0, 1000, 10**9])
def test_lsh_band_layout_maintains_recall_at_any_scale(sets):
    num_bands, rows_per_band = similarity.band_layout(sets, 0.8)
    assert (1 - 0.8**rows_per_band) ** num_bands <= similarity.MISS_RATE
    assert sets * similarity.CHANCE_SIMILARITY**rows_per_band <= 1
