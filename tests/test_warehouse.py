"""Test that table changes are atomic and only files written by the current run are deleted."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, expr, lit, nullif

from aulario.maintenance.compaction import compact_table, repartition_table
from aulario.maintenance.upkeep import rows_on_disk
from aulario.operators.merging import delete_where, replace_keys
from aulario.sources.filesystem import FileSystem
from aulario.sources.partitioning import EDITION_PARTITIONING, Partitioning
from aulario.sources.scratch import Snapshot, get_checkpoint_dir
from aulario.sources.tables import create_literal_df
from aulario.sources.warehouse import TableExistsError, Warehouse
from tests.comparing import assert_same_rows
from tests.plan_checks import get_physical_plan, get_scan_metric

PAIR_PARTITIONING = Partitioning({"pair": "id DIV 2"})


def ids(df):
    return sorted(row.id for row in df.collect())


def batches(warehouse):
    return set(map(str, Path(warehouse.folder, "data/numbers").iterdir()))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with IDs 0 to 5 in three partitions, at a path with special characters."""
    test_warehouse = Warehouse(spark, tmp_path / "data" / "my 100% [own] tables")
    test_warehouse.save("numbers", spark.range(0, 6, 1, 3), PAIR_PARTITIONING)
    return test_warehouse


def test_create_fails_if_table_exists(spark, warehouse):
    with pytest.raises(TableExistsError), warehouse.change() as change:
        change.create("numbers", spark.range(0).schema)


def test_append_keeps_duplicates_and_is_visible_to_readers_after_commit(
    spark, warehouse
):
    reader = Warehouse(spark, warehouse.folder)
    with warehouse.change() as change:
        change.append("numbers", spark.range(5, 7))
        assert reader.read("numbers").count() == 6
    assert ids(reader.read("numbers")) == [0, 1, 2, 3, 4, 5, 5, 6]


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="id"), warehouse.change() as change:
        change.append("numbers", spark.range(1).select(lit("one").alias("id")))


def test_failed_transaction_rolls_back_all_tables(spark, warehouse):
    with pytest.raises(PySparkException), warehouse.change() as change:
        change.create("more", spark.range(0).schema)
        change.replace("numbers", spark.range(1))
        change.append(
            "more", spark.range(3).filter(assert_true(col("id") < 2).isNull())
        )
    assert warehouse.tables == ["numbers"]
    assert warehouse.free_space() == []
    assert len(list(Path(warehouse.folder, "data").glob("*/[!.]*"))) == 1
    assert ids(warehouse.read("numbers")) == [0, 1, 2, 3, 4, 5]


def test_commit_fails_after_concurrent_write(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as change:
        change.drop("numbers")
        Warehouse(spark, warehouse.folder).save("numbers", spark.range(2))
    assert ids(warehouse.read("numbers")) == [0, 1]


def test_replace_keys_rewrites_only_matching_partitions(spark, warehouse):
    for key in (0, 5):
        original_files = set(warehouse.read("numbers").inputFiles())
        with warehouse.change() as change:
            replace_keys(
                change, "numbers", spark.range(key, key + 1), spark.range(9, 10)
            )
        warehouse.free_space()
        assert len(original_files - set(warehouse.read("numbers").inputFiles())) == 1
    assert ids(warehouse.read("numbers")) == [1, 2, 3, 4, 9, 9]


def test_free_space_reports_but_keeps_files_from_previous_run(
    spark, warehouse, new_run
):
    (previous_run_batch,) = batches(warehouse)
    new_run()
    reopened_warehouse = Warehouse(spark, warehouse.folder)
    reopened_warehouse.save("numbers", spark.range(1))
    (current_run_batch,) = batches(reopened_warehouse) - {previous_run_batch}
    reopened_warehouse.save("numbers", spark.range(2))
    assert reopened_warehouse.free_space() == [previous_run_batch]
    assert Path(previous_run_batch).exists() and not Path(current_run_batch).exists()


def test_free_space_works_across_instances_and_keeps_unmanaged_files(spark, warehouse):
    unmanaged_files = [
        Path(warehouse.folder, "data/notes.txt"),
        Path(*batches(warehouse), "pair=2/mine"),
    ]
    for file in unmanaged_files:
        file.write_text("not written by the warehouse")
    Warehouse(spark, warehouse.folder).save(
        "numbers", warehouse.read("numbers").filter("id < 2")
    )
    assert Warehouse(spark, f"file:{warehouse.folder}/").free_space() == []
    assert ids(rows_on_disk(warehouse, "numbers")) == [0, 1]
    assert all(file.exists() for file in unmanaged_files)


def test_filesystem_refuses_to_remove_unowned_paths(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    for path in (str(tmp_path), f"{fs.new_path(str(tmp_path))}/.."):
        with pytest.raises(PermissionError):
            fs.remove(path)


def test_free_space_fails_during_open_transaction(spark, warehouse):
    for instance in (warehouse, Warehouse(spark, warehouse.folder)):
        with pytest.raises(RuntimeError), warehouse.change():
            instance.free_space()


def test_version_file_lists_partitions_and_spark_prunes_them(spark):
    warehouse = Warehouse(spark)
    df = spark.range(0, 90, 1, 2).withColumn("edition", (col("id") % 3).cast("int"))
    filtered_df = warehouse.save("t", df, EDITION_PARTITIONING).filter("edition = 1")
    assert (
        ids(filtered_df) == list(range(1, 90, 3))
        and filtered_df.schema.names == df.schema.names
    )
    assert "PartitionFilters: [isnotnull(edition" in get_physical_plan(filtered_df)
    assert get_scan_metric(filtered_df, "numFiles") == 2
    (version_file,) = Path(warehouse.folder.removeprefix("file:")).glob(
        "versions/*.json"
    )
    partitions = json.loads(version_file.read_text())["tables"]["t"]["partitions"]
    assert [Path(path).name for path in partitions] == [
        "edition=0",
        "edition=1",
        "edition=2",
    ]


def test_delete_drops_fully_matched_partitions_and_rewrites_partial_matches(warehouse):
    original_files = set(warehouse.read("numbers").inputFiles())
    with warehouse.change() as change:
        delete_where(change, "numbers", nullif("id", lit(2)) < 4)
    assert ids(warehouse.read("numbers")) == [2, 4, 5]
    assert len(original_files & set(warehouse.read("numbers").inputFiles())) == 1
    assert ids(rows_on_disk(warehouse, "numbers")) == [0, 1, 2, 2, 3, 4, 5]


def test_registered_tables_reflect_commits_and_preserve_sql_inserts(spark, warehouse):
    warehouse.register()
    other_session = spark.newSession()
    table_name = f"{warehouse.database}.numbers"
    assert ids(other_session.table(table_name)) == [0, 1, 2, 3, 4, 5]
    for delete_predicate, expected in [("id < 4", [4, 5, 8]), ("id > 4", [4])]:
        spark.sql("INSERT INTO numbers (id, pair) VALUES (8, NULL)")
        assert 8 in ids(Warehouse(spark, warehouse.folder).read("numbers"))
        with Warehouse(spark, warehouse.folder).change() as change:
            delete_where(change, "numbers", expr(delete_predicate))
        assert (
            ids(spark.table("numbers"))
            == ids(other_session.table(table_name))
            == expected
        )


def test_compaction_merges_files_per_partition_and_is_idempotent(spark):
    rows = [
        (edition, value) for edition in (1, 2, None) for value in ("a", "a", "", None)
    ]
    warehouse = Warehouse(spark)
    df = create_literal_df(spark, rows, "edition int, value string")
    warehouse.save("t", df.repartition(3), EDITION_PARTITIONING)
    with warehouse.change() as change:
        change.append("t", df.coalesce(1))
    compact_table(Warehouse(spark, warehouse.folder), "t")
    assert len(warehouse.read("t").inputFiles()) == 3
    assert len(rows_on_disk(warehouse, "t").inputFiles()) == 3
    assert_same_rows(warehouse.read("t").collect(), rows * 2)
    version = warehouse.version
    compact_table(warehouse, "t")
    assert warehouse.version == version


def test_compaction_skips_large_files(spark):
    warehouse = Warehouse(spark)
    warehouse.save("numbers", spark.range(0, 6, 1, 3))
    compact_table(warehouse, "numbers", file_bytes=900)
    assert warehouse.version == 1


def test_table_from_previous_run_stays_readable_when_repartitioned(warehouse, new_run):
    new_run()
    original_df = warehouse.read("numbers")
    retained_paths = repartition_table(
        warehouse, "numbers", Partitioning({"odd": "id % 2", "big": "id > 9"})
    )
    assert len(retained_paths) == 1 and len(warehouse.read("numbers").inputFiles()) == 2
    assert ids(warehouse.read("numbers")) == ids(original_df) == [0, 1, 2, 3, 4, 5]
    assert rows_on_disk(warehouse, "numbers").count() == 12


def test_snapshots_are_written_to_checkpoint_dir(spark):
    snapshot = Snapshot(spark.range(3))
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in snapshot.rows.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_mode_creates_temporary_checkpoint_dir_once(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(session)
        == get_checkpoint_dir(session)
        == str(*tmp_path.iterdir())
    )
