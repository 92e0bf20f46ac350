"""Tests that source mixing matches a serial fair queue and keeps each source near its target."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, xxhash64

from aulario.llm import queries
from aulario.llm.mixing import mix_sources
from aulario.sources.tables import create_literal_df
from tests.comparing import assert_same_rows
from tests.plan_checks import get_physical_plan

SCHEMA = "doc_id long, source string, text string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_exact_targets(sizes, weights, budget, epochs):
    targets, remaining = {}, dict(weights)
    while remaining:
        scale = Fraction(budget - sum(targets.values())) / sum(remaining.values())
        capped = [
            name for name in remaining if scale * remaining[name] > epochs * sizes[name]
        ]
        for source in capped or list(remaining):
            targets[source] = min(scale * remaining.pop(source), epochs * sizes[source])
    return targets


def assert_mix_matches_targets(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").collect()
    doc_sizes = [
        (row.doc_id, row.source, len((row.text or "").encode().split())) for row in docs
    ]
    sizes = Counter()
    max_doc_size = Counter()
    sampled_sizes = Counter()
    for _, source, size in doc_sizes:
        sizes[source] += size
        max_doc_size[source] = max(max_doc_size[source], size)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_exact_targets(
        sizes, zip(sources, cycle([3, 1, 2])), 1.5 * sizes.total(), 2
    )

    mix = queries.training_mix(spark, data_dir)
    assert mix.select(mix.columns[:5]).schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint>"
    )
    rows = mix.collect()
    assert_same_rows(
        [
            (row.doc_id, row.source, row.size, row.source_size, row.target)
            for row in rows
        ],
        [(*row, sizes[row[1]], float(targets[row[1]])) for row in doc_sizes],
    )
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes.total() <= 1.5 * sizes.total()
    assert all(
        abs(sampled_sizes[s] - targets[s]) < max(max_doc_size[s], 1) for s in sizes
    )


def make_skewed_rows(count=300):
    rng = random.Random(0)
    sources = rng.choices(["hot", "a", "b", "rare", None], [30, 8, 8, 1, 4], k=count)
    return [(n, source, "w " * rng.randint(1, 40)) for n, source in enumerate(sources)]


def test_mix_matches_targets_on_sample_documents(spark, sample_dir):
    assert_mix_matches_targets(spark, sample_dir)


EDGE_CASE_TABLES = {
    "empty": [],
    "no words": [(0, "a", None), (1, None, " \n")],
    "odd rows": [
        *make_skewed_rows(60) * 2,
        *(
            (100 + n, name, "x\ty\x0bz\xa0z")
            for n, name in enumerate(["", "B", "～", "😀"])
        ),
        (200, "blank", ""),
        (None, "a", "no id"),
        (201, "b", "long " * 50_000),
    ],
}


@pytest.mark.parametrize("name", EDGE_CASE_TABLES)
def test_mix_matches_targets_on_edge_cases(spark, tmp_path, name):
    conflicts = dict.fromkeys(
        ["size", "row", "weight", "target", "place"], lit("in the way")
    )
    docs = (
        create_literal_df(spark, EDGE_CASE_TABLES[name], SCHEMA)
        .coalesce(2)
        .withColumns(conflicts)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_mix_matches_targets(spark, str(tmp_path))


def test_schedule_matches_serial_fair_queue(spark, set_conf):
    set_conf(NO_COALESCE_CONF)
    weights = {"hot": 2, "a": 1, "b": 3, "rare": 5, None: 1}
    weights_df = create_literal_df(spark, weights.items(), "source string, weight int")
    docs = create_literal_df(spark, make_skewed_rows(), SCHEMA)
    hash_cols = [xxhash64(lit(7), lit(epoch), "doc_id") for epoch in range(3)]
    sizes, queues = Counter(), defaultdict(list)
    for doc_id, source, text, *hashes in docs.select("*", *hash_cols).collect():
        sizes[source] += len(text.split())
        queues[source] += [
            (*sort_key, doc_id, len(text.split())) for sort_key in enumerate(hashes)
        ]
    budget = 1.25 * sizes.total()

    scheduled = []
    for source, target in compute_exact_targets(sizes, weights, budget, 3).items():
        cumulative_size = 0
        for epoch, _, doc_id, size in sorted(queues[source]):
            if cumulative_size < target:
                cumulative_size += size
                finish_time = cumulative_size / (float(target) / budget)
                scheduled.append(
                    (finish_time, source is None, source, doc_id, epoch, size)
                )
    expected, offset = [], 0
    for *_, doc_id, epoch, size in sorted(scheduled):
        if offset + size <= budget:
            expected.append((offset, doc_id, epoch))
        offset += size

    for num_partitions in (1, 5):
        repartitioned = docs.repartition(num_partitions)
        mix = mix_sources(
            repartitioned, weights_df, budget_share=1.25, max_epochs=3, seed=7
        )
        assert (
            sorted(mix.schedule.select("offset", "doc_id", "epoch").collect())
            == expected
        )


def test_unweighted_sources_are_excluded_despite_unused_budget(spark):
    docs = create_literal_df(
        spark, [(n, "abcd"[n], "") for n in range(4)], SCHEMA
    ).coalesce(1)
    weights = [("a", 1.0), ("a", 2.0), ("b", 0.0), ("c", float("nan")), ("absent", 9.0)]
    weights_df = create_literal_df(spark, weights, "source string, weight double")
    mix = mix_sources(docs, weights_df, budget_share=9, max_epochs=2, size=lit(10))
    actual = mix.by_document().select("source", "target", "taken")
    assert sorted(actual.collect()) == [
        ("a", 20, 20),
        ("b", 0, 0),
        ("c", 0, 0),
        ("d", 0, 0),
    ]


def test_all_steps_run_in_jvm(spark, sample_dir, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    plans.append(get_physical_plan(queries.training_mix(spark, sample_dir)))
    assert not any(
        name in plan for plan in plans for name in ("Python", "Arrow", "ExistingRDD")
    )
