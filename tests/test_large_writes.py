"""Full-table writes stream their rows, so they are not limited by task memory."""

import pytest
from pyspark.sql.functions import col, expr, input_file_name, spark_partition_id

from aulario.maintenance import queries
from aulario.operators import joins, merging
from aulario.plans import queries as loads
from aulario.sources.partitioning import Partitioning
from aulario.sources.tables import create_literal_df
from aulario.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import CORRECT_ISBN, INCORRECT_ISBN, append_table_files, records
from tests.plan_checks import assert_written_unsorted


@pytest.fixture
def data_dir(tmp_path):
    adoptions = records(
        "source_file edition school_code subject isbn",
        ("a.csv", 202425, "A", None, INCORRECT_ISBN),
        ("a.csv", 202425, "B", "STORIA", CORRECT_ISBN),
        ("b.csv", 202526, "A", None, CORRECT_ISBN),
        ("c.csv", 202526, None, "STORIA", CORRECT_ISBN),
    )
    return append_table_files(
        tmp_path,
        adoptions=adoptions,
        adoption_reissues=records("school_code title", ("B", "reissued")),
        source_files=records("source_file dataset", ("a.csv", "adoptions")),
    )


def test_validation_routes_rows_without_sort(spark, data_dir, write_plans):
    assert (
        sum(
            row.row_count
            for row in queries.validate_adoptions(spark, data_dir).collect()
        )
        == 4
    )
    assert_written_unsorted(write_plans)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_replace_keys_does_not_shuffle_retained_rows(
    spark, set_conf, monkeypatch, broadcast_bytes
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    set_conf({"spark.sql.files.maxPartitionBytes": "1m"})
    monkeypatch.setattr(merging, "GATHERED_BYTES", 0, raising=False)
    warehouse = Warehouse(spark)
    warehouse.save(
        "numbers", spark.range(0, 400, 1, 4), Partitioning({"odd": "id % 2"})
    )
    with warehouse.change() as transaction:
        merging.replace_keys(
            transaction, "numbers", spark.range(2), spark.range(400, 402)
        )
    stored_df = warehouse.read("numbers")
    assert sorted(row.id for row in stored_df.collect()) == list(range(2, 402))
    file_partition_pairs = stored_df.select(
        input_file_name(), expr("id DIV 100")
    ).distinct()
    assert file_partition_pairs.count() == len(stored_df.inputFiles())


@pytest.mark.parametrize("words", [1, 2**19])
def test_exclude_keys_is_exact_even_with_saturated_filter(
    spark, set_conf, monkeypatch, words
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    pairs = [
        (number, text) for number in (None, *range(-20, 20)) for text in (None, "", "a")
    ]
    df = create_literal_df(spark, pairs * 2, "number int, text string")
    keys_df = create_literal_df(
        spark, [*pairs[::2], (2**40, "")], "number long, text string"
    )
    assert_same_rows(joins.exclude_keys(df, keys_df).collect(), pairs[1::2] * 2)


def test_subjects_are_partitioned_and_pruned_without_sort(spark, data_dir, write_plans):
    assert queries.prune_subjects(spark, data_dir).count() == 2
    assert_written_unsorted(write_plans)


def test_table_with_few_shards_is_written_without_shuffle(
    spark, data_dir, write_plans, monkeypatch
):
    monkeypatch.setattr("aulario.sources.partitioning.MAX_SHARDS", 16)
    merged_df = queries.merge_reissued_lists(spark, data_dir)
    assert_same_rows(
        merged_df.select("title").collect(), [("reissued",), *[(None,)] * 3]
    )
    assert "Exchange" not in write_plans[0]
    assert_written_unsorted(write_plans)


def test_range_partition_count_scales_with_input_size(spark):
    df = spark.range(0, 3200, 1, 16).select((col("id") % 4).alias("key"))
    counts_df = (
        merging.range_partition_by(df, ["key"]).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 200


def test_resumed_load_writes_without_sort(spark, data_dir, write_plans):
    assert loads.resume_stopped_build(spark, data_dir, stop_after=1).count() == 2
    assert_written_unsorted(write_plans)


def test_isbns_are_corrected_without_sort(spark, data_dir, write_plans):
    assert [row.isbn for row in queries.correct_isbn(spark, data_dir).collect()] == [
        CORRECT_ISBN
    ] * 2
    assert_written_unsorted(write_plans)


def test_complete_edition_is_written_without_sort_or_shuffle(
    spark, data_dir, write_plans
):
    (attempt,) = loads.build_when_complete(spark, data_dir).collect()
    assert (attempt.status, attempt.adoption_rows) == ("built", 2)
    assert_written_unsorted(write_plans)
    assert not any("Exchange" in plan for plan in write_plans)
