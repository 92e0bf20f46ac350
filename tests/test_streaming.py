"""Test that streams process rows exactly once, regardless of arrival order or failure point."""

import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import Warehouse
from aulario.streaming import adoptions, enrolment, incremental, queries, reissues, sql
from aulario.streaming.sink import TableStream
from tests.awkward import EdgeCaseTables
from tests.comparing import assert_matches_sql
from tests.made_up import CORRECT_ISBN, START_TIME, append_table_files, records

STREAMS = [
    (queries.stream_adoption_files, sql.CORRECTED_LOADED_ADOPTIONS, ["csv_files"]),
    (queries.stream_listed_adoptions, sql.LISTED_BY_REGION, ["adoptions"]),
    (queries.stream_latest_reissue, sql.LATEST_REISSUES, ["adoption_reissues"]),
    (queries.stream_reissue_activity, sql.REISSUE_ACTIVITY, ["adoption_reissues"]),
    (queries.stream_enrolment_jumps, sql.JUMP_ALERTS, ["enrolment"]),
    (
        queries.stream_registry_coverage,
        sql.COVERAGE_BY_YEAR,
        ["enrolment", "school_registry"],
    ),
]


@pytest.mark.parametrize(
    ("stream", "statement", "arriving"),
    STREAMS,
    ids=[case[0].__name__ for case in STREAMS],
)
def test_stream_recovers_from_failure_between_write_and_checkpoint_commit(
    spark, tmp_path, monkeypatch, stream, statement, arriving
):
    tables = EdgeCaseTables(seed=2).all()
    data_dir = append_table_files(
        tmp_path / "data", **tables | {name: tables[name][::2] for name in arriving}
    )
    original_store = TableStream._store

    def store_then_fail(*args):
        original_store(*args)
        raise ConnectionError("lost before the batch was marked as done")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(TableStream, "_store", store_then_fail)
        stream(spark, data_dir, tmp_path / "out")

    append_table_files(
        tmp_path / "data", **{name: tables[name][1::2] for name in arriving}
    )
    assert_matches_sql(stream(spark, data_dir, tmp_path / "out"), statement, data_dir)


def test_late_arriving_year_retracts_alert(spark, tmp_path):
    columns = "school_code school_year students irc_students"
    data_dir = append_table_files(
        tmp_path / "data",
        school_registry=[{"school_code": "S", "school_year": 202122}],
        enrolment=records(
            columns, ("S", 202021, "100", "40"), ("S", 202223, "100", "80")
        ),
    )
    alerts_df = queries.stream_enrolment_jumps(spark, data_dir, tmp_path / "out")
    assert alerts_df.collect() == [("S", 2, 1, 202223)]
    append_table_files(
        tmp_path / "data", enrolment=records(columns, ("S", 202122, "100", "60"))
    )
    backdated_times = (START_TIME.timestamp(),) * 2
    os.utime(tmp_path / "data/enrolment.parquet/part-1.parquet", backdated_times)
    assert queries.stream_enrolment_jumps(spark, data_dir, tmp_path / "out").isEmpty()


def test_running_stream_resolves_unmatched_rows_when_registry_arrives(spark, tmp_path):
    school_rows = [{"school_code": "S"}]
    data = DataFolder(spark, append_table_files(tmp_path, enrolment=school_rows * 2))
    warehouse = Warehouse(spark)
    query = enrolment.create_coverage_monitor(
        warehouse, data.stream("enrolment"), data.stream("school_registry")
    ).start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert enrolment.COVERAGE_BY_YEAR.read(warehouse).collect() == [
            (202425, 0, 2, 1)
        ]
        append_table_files(tmp_path, school_registry=school_rows * 3)
        query.processAllAvailable()
        assert enrolment.COVERAGE_BY_YEAR.read(warehouse).collect() == [
            (202425, 2, 0, 0)
        ]
    finally:
        query.stop()


def test_issue_dates_use_utc_regardless_of_session_time_zone(spark, tmp_path, set_conf):
    set_conf({"spark.sql.session.timeZone": "Europe/Rome"})
    day = timedelta(hours=24)
    reissue_rows = records(
        "reissue_id received_at",
        (1, START_TIME + day),
        (2, START_TIME + day + day.resolution),
    )
    activity_df = queries.stream_reissue_activity(
        spark, append_table_files(tmp_path, adoption_reissues=reissue_rows)
    )
    assert activity_df.collect() == [(202425, date(2024, 9, 30), 2, 2, 1)]


def test_backlog_is_split_into_micro_batches_with_running_sums(spark, tmp_path):
    for _ in range(3):
        data_dir = append_table_files(
            tmp_path, listed_books=records("isbn", ["a"], ["a"], [None])
        )
    books_df = DataFolder(spark, data_dir).stream("listed_books", bytes_per_trigger=1)
    batches = []

    def record_batch(_change, counts_df, _batch_id):
        batches.append(
            {row.isbn: (row.rows_before, row.rows) for row in counts_df.collect()}
        )

    increments_df = books_df.selectExpr("isbn", "1 AS rows")
    incremental.create_running_sum_stream(
        "books", increments_df, ["isbn"], Warehouse(spark), record_batch
    ).catch_up()
    assert batches == [{"a": (2 * n, 2 * n + 2), None: (n, n + 1)} for n in range(3)]


def test_stream_rejects_existing_tables_with_missing_checkpoint(spark, tmp_path):
    warehouse = Warehouse(spark)
    with warehouse.change() as change:
        change.properties["last batch of reissue_activity"] = 3
    with pytest.raises(FileNotFoundError):
        queries.stream_reissue_activity(
            spark, append_table_files(tmp_path), warehouse.folder
        )


def test_small_batch_reads_and_rewrites_only_affected_shard(spark, tmp_path):
    reissue_rows = records("school_code isbn", *((f"S{i}", "1") for i in range(100)))
    data_dir = append_table_files(tmp_path / "data", adoption_reissues=reissue_rows)
    output_dir = tmp_path / "out"
    queries.stream_latest_reissue(spark, data_dir, output_dir)
    stored_df = (
        Warehouse(spark, output_dir).current().scan(reissues.LATEST_REISSUES_TABLE)
    )
    affected_shard = (
        f"shard={stored_df.filter(col('school_code') == 'S7').first().shard}"
    )
    files = output_dir.glob("data/**/*.parquet")
    unaffected_files = {
        file: file.read_bytes() for file in files if affected_shard not in file.parts
    }
    assert len(unaffected_files) >= 8

    for file, content in unaffected_files.items():
        file.write_bytes(bytes(len(content)))
    append_table_files(
        tmp_path / "data", adoption_reissues=records("school_code isbn", ("S7", "2"))
    )
    latest_df = queries.stream_latest_reissue(spark, data_dir, output_dir)
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    book_counts = dict(latest_df.select("school_code", "books").collect())
    assert (
        book_counts == {row["school_code"]: 1 for row in reissue_rows} | {"S7": 2}
        and latest_df.count() == 100
    )


@pytest.mark.parametrize(
    ("start", "arriving"),
    [
        (adoptions.listed_adoption_counter, "adoptions"),
        (enrolment.jump_alerter, "enrolment"),
    ],
    ids=["regions", "cohort"],
)
def test_running_stream_reads_registry_once(spark, tmp_path, start, arriving):
    row = {"school_code": "S", "school_year": 202122, "isbn": CORRECT_ISBN}
    rows = [row | {"students": "9", "irc_students": "8"}]
    tables = {"school_registry": rows, "listed_books": rows, arriving: rows}
    data = DataFolder(spark, append_table_files(tmp_path, **tables))
    warehouse = Warehouse(spark)
    extra_args = [data.listed_books()] if arriving == "adoptions" else []
    stream = start(warehouse, data.stream(arriving), data.schools(), *extra_args)
    stream.catch_up()
    (tmp_path / "school_registry.parquet/part-0.parquet").write_text(
        "can no longer be read"
    )
    append_table_files(tmp_path, **{arriving: rows})
    stream.catch_up()
    assert warehouse.properties[f"last batch of {stream.name}"] == 1
