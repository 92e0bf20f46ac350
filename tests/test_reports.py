"""Test the adoption and enrolment reports on a dataset small enough to verify by hand."""

import csv
import json
import shutil

import duckdb
import pytest

from aulario.editions import EDITION_2024
from aulario.enrolment import queries as enrolment
from aulario.reports import queries as reports
from aulario.reports.adoptions import LISTED_COLUMNS
from aulario.reports.live import LIVE_TABLES, publish_live
from aulario.reports.publication import edition_reports
from aulario.reports.regional import export_by_region
from aulario.reports.views import register_data_folder, view_totals
from aulario.sources.tables import DataFolder, create_literal_df
from aulario.sources.typed import cast_adoptions
from tests.comparing import assert_same_rows
from tests.made_up import (
    LISTED_BOOKS,
    OTHER_LISTED_ISBN,
    CORRECT_ISBN,
    INCORRECT_ISBN,
    append_table_files,
    records,
)
from tests.plan_checks import get_physical_plan


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return append_table_files(
        tmp_path_factory.mktemp("few-schools"),
        listed_books=LISTED_BOOKS,
        school_registry=records(
            "school_year school_code parent_code school_type area province kind",
            (202425, "IC1", "IC1", "ISTITUTO COMPRENSIVO", "NORD", "TO", "PUBBLICA"),
            (202223, "IC1", "IC1", "ISTITUTO COMPRENSIVO", "NORD", "TO", "PUBBLICA"),
            (202425, "P1", "IC1", "SCUOLA PRIMARIA", "NORD", "TO", "PUBBLICA"),
            (
                202425,
                "P2",
                None,
                "SCUOLA PRIMARIA NON STATALE",
                "SUD",
                "NA",
                "PARITARIA",
            ),
            (202223, "P3", "IC1", "SCUOLA PRIMARIA", "NORD", "BZ", "PUBBLICA"),
            (202425, "P4", "IC9", "SCUOLA PRIMARIA", "", "VT", "PUBBLICA"),
            (202425, "P4", "IC9", "SCUOLA PRIMARIA", "", "RM", "PUBBLICA"),
        ),
        adoptions=records(
            "school_code isbn title",
            *[("P1", CORRECT_ISBN, "T1")] * 2,
            ("P1", INCORRECT_ISBN, "T1"),
            ("P1", INCORRECT_ISBN, "TX"),
            *[("P1", "9790000000001", "T9")] * 5,
            *[
                (code, OTHER_LISTED_ISBN, "T2")
                for code in ("P2", "P3", "ZZ", None, "P4")
            ],
        ),
        enrolment=records(
            "school_year school_code students irc_students",
            (202425, "P1", "100", "80"),
            (202425, "P2", "20", "<=3"),
            (202425, "P3", "<=3", "2"),
            (202425, "P4", "<=3", "<=3"),
            (202223, "P3", "10", None),
        ),
    )


def test_listed_adoptions_are_sorted_by_class_count_descending(spark, data_dir):
    report_df = reports.listed_adoptions(spark, data_dir)
    actual_df = report_df.select(
        "classes", "title", "school_code", "parent_code", "province"
    )
    assert actual_df.collect() == [
        (3, "T1", "P1", "IC1", "TO"),
        (3, "T2", None, None, None),
        (2, "T2", "P4", "IC9", "RM"),
        (1, "T2", "P2", "§", "NA"),
        (1, "TX", "P1", "IC1", "TO"),
    ]


def test_listed_adoptions_pushes_down_edition_filter_and_prunes_columns(
    spark, data_dir
):
    plan = get_physical_plan(reports.listed_adoptions(spark, data_dir))
    assert "EqualTo(edition,202425)" in plan
    assert "struct<edition:int,school_code:string,isbn:string,title:string>" in plan


def test_parent_join_matches_every_year_unless_limited_to_current(spark, data_dir):
    def collect_years(query):
        return sorted(
            row.institute_school_year or 0 for row in query(spark, data_dir).collect()
        )

    assert collect_years(reports.listed_adoptions_with_parent) == [
        0,
        0,
        0,
        202223,
        202223,
        202425,
        202425,
    ]
    assert collect_years(reports.listed_adoptions_with_current_parent) == [
        0,
        0,
        0,
        202425,
        202425,
    ]


def test_primary_adoptions_and_classes_per_school(spark, data_dir):
    primary_df = reports.primary_adoptions(spark, data_dir).select(
        "classes", "title", "school_code"
    )
    assert primary_df.collect() == [
        (5, "T9", "P1"),
        (3, "T1", "P1"),
        (2, "T2", "P4"),
        (1, "TX", "P1"),
    ]
    assert_same_rows(
        reports.classes_per_school(spark, data_dir).collect(), [(5, "P1"), (2, "P4")]
    )


def test_opt_out_treats_unparseable_count_as_zero_and_propagates_null(spark, data_dir):
    summary_df = enrolment.enrolment_summary(spark, data_dir)
    assert_same_rows(
        summary_df.select(
            "school_code", "irc_students", "opt_out", "province"
        ).collect(),
        [
            ("P1", 80, 20, "TO"),
            ("P2", 3, 17, "NA"),
            ("P3", 2, 1, None),
            ("P3", None, None, "BZ"),
            ("P4", None, 3, "RM"),
            ("P4", None, 3, "VT"),
        ],
    )


def test_registry_coverage_is_sorted_by_year_and_omits_empty_categories(
    spark, data_dir
):
    assert enrolment.registry_coverage(spark, data_dir).collect() == [
        ("SÌ", 202223, 1),
        ("TOTALE", 202223, 1),
        ("NO", 202425, 1),
        ("SÌ", 202425, 4),
        ("TOTALE", 202425, 5),
    ]


@pytest.mark.parametrize(
    ("open_files", "one_task"), [("0", "false"), ("0", "true"), ("2", "true")]
)
def test_export_sorts_rows_preserves_values_and_overwrites_previous_export(
    spark, tmp_path, set_conf, open_files, one_task
):
    set_conf(
        {
            "spark.sql.maxConcurrentOutputFileWriters": open_files,
            "spark.sql.adaptive.coalescePartitions.enabled": one_task,
        }
    )
    schema = "classes bigint, " + ", ".join(
        f"{name} string" for name in LISTED_COLUMNS[1:]
    )
    title = ' a "b",\r\nc\\ '
    regions = ["LAZIO"] * 40 + ["007", "7", "FORLÌ/..", "FORLÍ/..", "X" * 400, None, ""]
    rows = [
        (n * 7 % 41, title, *[None] * 6, region) for n, region in enumerate(regions)
    ]
    export_by_region(
        create_literal_df(spark, [(1, *[None] * 7, "GONE")], schema), str(tmp_path)
    )
    totals_df = export_by_region(create_literal_df(spark, rows, schema), str(tmp_path))

    expected = dict.fromkeys(regions[:-2], 1) | {"LAZIO": 40, "UNKNOWN": 2}
    assert dict(totals_df.select("region", "report_rows").collect()) == expected
    assert len(list(tmp_path.glob("current/for_region=*"))) == len(expected)
    exported_rows = []
    for part_path in sorted(tmp_path.glob("current/for_region=LAZIO/*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            exported_rows += csv.DictReader(csv_file)
    assert [int(row["classes"]) for row in exported_rows] == sorted(
        row[0] for row in rows[:40]
    )[::-1]
    assert {(row["title"], row["town"]) for row in exported_rows} == {(title, "")}


def test_views_reflect_current_table_contents(spark, tmp_path):
    adoption = {"school_code": "P1", "isbn": INCORRECT_ISBN, "grade": "03"}
    reports.query_report_views(
        spark,
        append_table_files(tmp_path, listed_books=LISTED_BOOKS, adoptions=[adoption]),
    )
    assert spark.sql("SELECT grade, isbn FROM adoptions").collect() == [
        (3, CORRECT_ISBN)
    ]
    append_table_files(tmp_path, adoptions=[adoption])
    assert spark.sql("SELECT classes FROM listed_adoptions_with_parent").collect() == [
        (2,)
    ]


def load_typed_tables(data):
    return {
        "schools": data.schools(),
        "adoptions": cast_adoptions(data.corrected_adoptions(EDITION_2024)),
        "enrolment": data.enrolment(),
        "listed_books": data.listed_books(),
    }


@pytest.fixture(scope="module")
def expected_views(spark, awkward_dir):
    """Return the dtypes and rows of each table and report, computed with the DataFrame API."""
    tables = load_typed_tables(DataFolder(spark, awkward_dir))
    dfs = {name: df.to(LIVE_TABLES[name]) for name, df in tables.items()}
    dfs |= edition_reports(tables, EDITION_2024.year)
    return {name: (df.dtypes, df.collect()) for name, df in dfs.items()}


def test_sql_views_match_dataframe_reports(spark, awkward_dir, expected_views):
    database = register_data_folder(DataFolder(spark, awkward_dir), EDITION_2024)
    other_session = spark.newSession()
    for name, (dtypes, rows) in expected_views.items():
        view_df = other_session.table(f"{database}.{name}")
        assert view_df.dtypes == dtypes
        assert_same_rows(view_df.collect(), rows)


def test_all_views_reflect_inserts_into_raw_tables(spark, data_dir, tmp_path):
    data = DataFolder(spark, str(shutil.copytree(data_dir, tmp_path / "it's a copy")))
    database = register_data_folder(data, EDITION_2024)
    before = dict(view_totals(spark, database).select("view_name", "total").collect())
    for table in ("adoptions", "enrolment"):
        DataFolder(spark, data_dir).raw(table).write.insertInto(f"raw_{table}")
    after = dict(view_totals(spark, database).select("view_name", "total").collect())
    assert all(before.values()) and after == {
        name: 2 * total for name, total in before.items()
    }


def test_copied_live_publication_reflects_new_data_in_duckdb(
    spark, awkward_dir, expected_views, tmp_path
):
    tables = load_typed_tables(DataFolder(spark, awkward_dir))
    published_dir = publish_live(spark, tables, EDITION_2024.year, str(tmp_path))
    copy_dir = shutil.copytree(published_dir, tmp_path / "copy")
    conn = duckdb.connect().execute(f"SET VARIABLE folder = '{copy_dir}'")
    conn.execute((copy_dir / "duckdb.sql").read_text(encoding="utf-8"))
    for name, (_, rows) in expected_views.items():
        assert_same_rows(conn.sql(f"FROM {name}").fetchall(), rows)

    conn.sql("FROM enrolment").write_parquet(str(copy_dir / "enrolment/late.parquet"))
    doubled_rows = expected_views["enrolment_summary"][1] * 2
    assert_same_rows(conn.sql("FROM enrolment_summary").fetchall(), doubled_rows)
    with pytest.raises(FileExistsError):
        publish_live(spark, tables, EDITION_2024.year, str(tmp_path))


def test_changed_edition_is_republished(spark, tmp_path):
    for expected_count in (1, 2):
        data_dir = append_table_files(
            tmp_path / "data", adoptions=[{"school_code": "P1"}]
        )
        catalog_df = reports.publish_edition(spark, data_dir, tmp_path / "published")
        assert (
            catalog_df.filter("object_name = 'adoptions'").first().row_count
            == expected_count
        )


def test_copied_publication_is_readable_without_aulario(spark, data_dir, tmp_path):
    reports.publish_edition(spark, data_dir, tmp_path / "published")
    written_paths = set(tmp_path.rglob("*"))
    catalog_df = reports.publish_edition(spark, data_dir, tmp_path / "published")
    assert set(tmp_path.rglob("*")) == written_paths
    copy_dir = shutil.copytree(tmp_path / "published", tmp_path / "copy")
    shapes = {
        entry["name"]: duckdb.read_parquet(f"{copy_dir}/{entry['files']}").shape
        for entry in json.loads(max(copy_dir.glob("catalog/*.json")).read_text())[
            "objects"
        ]
    }
    rows = catalog_df.collect()
    assert shapes == {
        row.object_name: (row.row_count, row.column_count) for row in rows
    }
