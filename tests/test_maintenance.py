"""Tests for the stored output and idempotency of table maintenance jobs."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, pmod, raise_error, when, xxhash64

from aulario.editions import EDITION_2024, EDITIONS
from aulario.enrolment import revisions
from aulario.enrolment import sql as enrolment_sql
from aulario.maintenance import cleaning, quality, queries, reissues
from aulario.maintenance.upkeep import run_maintenance, rows_on_disk
from aulario.plans import resumable
from aulario.registry.queries import upsert_school_directory
from aulario.sources.partitioning import get_subject_partitioning
from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import Change, Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    LISTED_BOOKS,
    CORRECT_ISBN,
    START_TIME,
    INCORRECT_ISBN,
    make_df,
    append_table_files,
    records,
)
from tests.plan_checks import get_scan_metric


@pytest.mark.parametrize(
    "job",
    [
        queries.correct_isbn,
        queries.prune_subjects,
        queries.merge_reissued_lists,
        queries.refresh_listed_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_second_run_writes_nothing(spark, awkward_dir, tmp_path, job):
    for _ in range(2):
        job(spark, awkward_dir, tmp_path)
        assert Warehouse(spark, tmp_path).version == 2


def test_school_directory_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = upsert_school_directory(spark, awkward_dir, tmp_path).collect()
    assert_same_rows(
        upsert_school_directory(spark, awkward_dir, tmp_path).collect(), first_run
    )
    assert Warehouse(spark, tmp_path).version == 2


def test_maintenance_is_idempotent_and_lists_stale_files_from_previous_run(
    spark, tmp_path, new_run
):
    columns = "school_code isbn subject"
    existing = records(
        columns, ("A", "1", None), ("B", "2", None), ("C", "3", "STORIA")
    )
    Warehouse(spark, tmp_path).save(
        "adoptions", make_df(spark, "adoptions", existing).coalesce(1)
    )
    new_run()
    updates = records(columns, ("A", INCORRECT_ISBN, None), ("B", "4", "STORIA"))
    stale_updates = records(
        "school_code issued_at", ("B", START_TIME - timedelta(days=1))
    )
    books = make_df(spark, "listed_books", LISTED_BOOKS)
    for batch, count_before in [(updates, 3), (updates[:1] + stale_updates, 1)]:
        counts = run_maintenance(
            spark, tmp_path, make_df(spark, "adoption_reissues", batch), books
        )
        assert_same_rows(
            counts.collect(), [(202425, count_before, 1, 1, 4), (202526, 0, 0, 0, 0)]
        )
    (stale_path,) = Warehouse(spark, tmp_path).free_space()
    assert pq.read_table(Path(stale_path)).num_rows == 3


def test_pruning_reclaims_space_from_deleted_rows(spark, awkward_dir, tmp_path):
    row_count = queries.prune_subjects(spark, awkward_dir, tmp_path).count()
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == row_count
    )


def test_pruning_table_from_previous_run_is_metadata_only(
    spark, awkward_dir, tmp_path, new_run
):
    adoptions = DataFolder(spark, awkward_dir).adoptions()
    Warehouse(spark, tmp_path).save(
        "adoptions", adoptions, get_subject_partitioning(EDITIONS)
    )
    paths_before = set((tmp_path / "data").rglob("*"))
    new_run()
    warehouse = Warehouse(spark, tmp_path)
    stale_paths = cleaning.prune_stored_subjects(warehouse, EDITIONS)
    assert set((tmp_path / "data").rglob("*")) == paths_before
    assert [Path(path).name for path in stale_paths] == ["ordinary=true"] * 2
    expected_df = cleaning.prune_subjects(adoptions, EDITIONS)
    assert_same_rows(warehouse.read("adoptions").collect(), expected_df.collect())


def test_pruning_uses_requested_subjects_regardless_of_partitioning(spark):
    subjects = [*EDITION_2024.kept_subjects, "STORIA", "L'ARTE \\", "", None]
    df = make_df(spark, "adoptions", records("subject", *zip(subjects)))
    warehouse = Warehouse(spark)
    edition = replace(EDITION_2024, kept_subjects=subjects[1:4:2])
    warehouse.save("adoptions", df.coalesce(1), get_subject_partitioning(EDITIONS))
    cleaning.prune_stored_subjects(warehouse, [edition])
    assert_same_rows(
        warehouse.read("adoptions").select("subject").collect(), zip(subjects[1::2])
    )


def test_isbn_lookup_skips_row_groups_using_bloom_filters(spark):
    # Rule out min/max and dictionary filtering: each file's ISBN range spans the incorrect ISBN,
    # and its cardinality is too high for dictionary encoding.
    other_isbn = concat(lit("978"), pmod(xxhash64("id"), 10**10))
    isbn = when(col("id") == 7, INCORRECT_ISBN).otherwise(other_isbn).alias("isbn")
    constants = lit(202425).alias("edition"), lit("STORIA").alias("subject")
    df = spark.range(0, 80_000, 1, 4).select(isbn, *constants)
    with_bloom = get_subject_partitioning(EDITIONS)
    for partitioning, rows_scanned in [
        (replace(with_bloom, bloom_filters=()), 80_000),
        (with_bloom, 20_000),
    ]:
        warehouse = Warehouse(spark)
        matched_df = warehouse.save("adoptions", df, partitioning).filter(
            col("isbn") == INCORRECT_ISBN
        )
        assert (
            len(matched_df.collect()) == 1
            and get_scan_metric(matched_df, "numOutputRows") == rows_scanned
        )
    cleaning.correct_stored_isbns(warehouse, {INCORRECT_ISBN: CORRECT_ISBN})
    assert warehouse.read("adoptions").filter(col("isbn") == CORRECT_ISBN).count() == 1


def test_clean_and_quarantine_tables_preserve_all_rows(spark, awkward_dir, tmp_path):
    for _ in range(2):
        queries.validate_adoptions(spark, awkward_dir, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    combined_df = warehouse.read(quality.CLEAN_TABLE).union(
        warehouse.read(quality.QUARANTINE_TABLE).drop("verdict")
    )
    assert_same_rows(
        combined_df.collect(), DataFolder(spark, awkward_dir).adoptions().collect()
    )


def test_deduplicates_only_rows_with_complete_class_and_book_keys(spark):
    rows = records(
        "school_code grade section track isbn title authors",
        ("S", "1", "A", "", "9", None, "first"),
        ("S", "1", "A", "", "9", "T", "kept"),
        *[("S", "1", None, "", "9", "T", "no section")] * 2,
        *[("S", "1", "A", "", "", "T", "no isbn")] * 2,
    )
    deduplicated_df = quality.drop_duplicate_adoptions(
        make_df(spark, "adoptions", rows)
    )
    assert_same_rows(
        deduplicated_df.select("authors", "removed_rows").collect(),
        [("kept", 1), *[("no section", 0), ("no isbn", 0)] * 2],
    )


def test_merge_reissues_handles_late_and_partial_batches(spark):
    warehouse = Warehouse(spark)
    originals = records(
        "school_code title", ("A", "first"), ("B", "stays"), (None, "stays")
    )
    warehouse.save(
        "adoptions", reissues.with_null_version(make_df(spark, "adoptions", originals))
    )
    next_day = START_TIME + timedelta(days=1)
    for batch in [
        [
            ("A", "part 1", next_day),
            ("C", "replaced", START_TIME),
            (None, "ignored", next_day),
        ],
        [
            ("A", "older", START_TIME),
            ("A", "part 2", next_day),
            ("C", "inserted", next_day),
        ],
    ]:
        updates = records("school_code title issued_at", *batch)
        reissues.merge_reissues(warehouse, make_df(spark, "adoption_reissues", updates))
    assert_same_rows(
        warehouse.read("adoptions").select("school_code", "title").collect(),
        [
            ("A", "part 1"),
            ("A", "part 2"),
            ("B", "stays"),
            ("C", "inserted"),
            (None, "stays"),
        ],
    )


def test_single_reissue_rewrites_only_affected_file(spark, tmp_path, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = tmp_path / "data"
    warehouse_dir = tmp_path / "store"
    for title in "ABCD":
        rows = records("school_code title", *((f"S{n:02}", title) for n in range(64)))
        append_table_files(data_dir, adoptions=rows)
    append_table_files(
        data_dir, adoption_reissues=records("school_code title", ("S03", "reissued"))
    )
    assert (
        queries.merge_reissued_lists(spark, str(data_dir), warehouse_dir).count()
        == 63 * 4 + 1
    )
    rewritten_count = (
        rows_on_disk(Warehouse(spark, warehouse_dir), "adoptions").count() - 64 * 4
    )
    assert rewritten_count <= 64 * 4 / 8


def test_refreshed_counts_match_full_recompute(spark, awkward_dir, tmp_path):
    queries.refresh_listed_counts(spark, awkward_dir, tmp_path)
    merged_df = queries.merge_reissued_lists(spark, awkward_dir)
    assert_same_rows(
        Warehouse(spark, tmp_path).read(reissues.LISTED_COUNTS).collect(),
        reissues.count_listed(
            merged_df, DataFolder(spark, awkward_dir).listed_books()
        ).collect(),
    )


def test_enrolment_upsert_is_order_independent_and_idempotent(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    warehouse = Warehouse(spark)
    for file_filter in ("source_file > 'b'", "source_file < 'c'", "true"):
        batch_df = data.enrolment().filter(file_filter)
        current_df = revisions.upsert_enrolment(
            warehouse, batch_df, data.raw("source_files")
        )
    assert warehouse.version == 2
    assert_matches_sql(current_df, enrolment_sql.CURRENT_ENROLMENT, awkward_dir)


def test_failed_load_resumes_with_single_append(spark, tmp_path, monkeypatch):
    rows = [(name, title) for name in "abcdef" for title in ("T1", "T1", "T2")]
    adoptions = make_df(spark, "adoptions", records("source_file title", *rows))
    adoptions = Warehouse(spark).save("adoptions", adoptions)
    should_fail = (col("source_file") == "c") & (col("title") == "T2")
    failing_df = adoptions.withColumn(
        "price", when(should_fail, raise_error("lost")).cast("string")
    )

    resumable.load_missing_files(Warehouse(spark, tmp_path), adoptions, stop_after=2)
    with pytest.raises(PySparkException):
        resumable.load_missing_files(Warehouse(spark, tmp_path), failing_df)
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.read("adoptions").count() == 6

    appended_tables = []
    original_append = Change.append
    monkeypatch.setattr(
        Change,
        "append",
        lambda *args: appended_tables.append(args[1]) or original_append(*args),
    )
    for missing_count in (4, 0):
        assert resumable.load_missing_files(warehouse, adoptions) == missing_count
    assert appended_tables.count("adoptions") == 1
    assert_same_rows(
        warehouse.read("adoptions").select("source_file", "title").collect(), rows
    )
