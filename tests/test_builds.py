"""Test edition builds from input directories. All files, valid or malformed, are synthetic."""

import random
import re
import warnings

import pytest

from aulario.editions import EDITION_2024, EDITION_2025
from aulario.enrolment import queries as enrolment
from aulario.enrolment.anomalies import JumpRule
from aulario.maintenance.cleaning import prune_stored_subjects
from aulario.maintenance.reissues import merge_reissues
from aulario.plans.builds import (
    BuildOptions,
    build_edition,
    load_report,
    table_contents,
)
from aulario.plans.imports import import_deliveries, rows_per_source
from aulario.plans.regions import IncompleteEditionWarning, regional_files
from aulario.reports import queries as reports
from aulario.reports.italian_names import register_italian_views
from aulario.reports.views import view_totals
from aulario.schemas import ADOPTION_HEADERS, REGISTRY_HEADERS
from aulario.sources.deliveries import (
    CsvOptions,
    DeliveryError,
    MalformedFileError,
    MissingFilesError,
    find_deliveries,
    read_deliveries,
)
from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import TableExistsError, Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import (
    CORRECT_ISBN,
    INCORRECT_ISBN,
    make_adoption_fields,
    make_adoption_csv,
    make_csv_text,
    make_df,
    append_table_files,
    records,
    write_delivery,
    write_files,
)
from tests.plan_checks import get_physical_plan


@pytest.fixture
def input_dir(tmp_path):
    return write_delivery(tmp_path / "input")


def test_2024_build_applies_correction_creates_views_and_rejects_rebuild(
    spark, input_dir, tmp_path
):
    warehouse = build_edition(spark, EDITION_2024, input_dir, tmp_path / "out")
    assert_same_rows(
        load_report(warehouse).collect(),
        [
            ("registry", "SCUANAGRAFESTAT.csv", 2, 2, 0),
            ("registry", "SCUANAGRAFEPAR.csv", 1, 1, 0),
            ("adoptions", "ALTNORD.csv", 3, 1, 2),
            ("adoptions", "ALT SUD+[1].csv", 1, 1, 1),
            ("adoptions", "ALTVUOTO.csv", 0, 0, 0),
        ],
    )
    assert warehouse.read("enrolment").isEmpty()
    register_italian_views(spark)
    report_sql = "SELECT classes, school_code, parent_code FROM listed_adoptions"
    assert spark.sql(report_sql).collect() == [(2, "P1", "IC1"), (1, "P2", "§")]

    prune_stored_subjects(warehouse, [EDITION_2024])
    italian_sql = "SELECT CLASSI, CODICESCUOLA, CODICESCUOLA_ISTITUTO FROM ADOZIONIAAIRC_CON_ISTITUTO"
    assert (
        spark.sql(report_sql).collect()
        == spark.sql(italian_sql).collect()
        == [(2, "P1", "IC1")]
    )
    assert spark.table("LIBRITESTO").columns == list(ADOPTION_HEADERS.values())
    with pytest.raises(TableExistsError):
        build_edition(spark, EDITION_2024, input_dir, tmp_path / "out")


def test_2025_build_omits_correction_private_schools_and_enrolment(
    spark, input_dir, tmp_path
):
    warehouse = build_edition(spark, EDITION_2025, input_dir, tmp_path / "out")
    assert "enrolment" not in warehouse.tables
    schools_df = spark.sql("SELECT DISTINCT kind, postcode FROM schools")
    assert schools_df.collect() == [("PUBBLICA", "00100")]
    assert warehouse.read("adoptions").filter(f"isbn = '{INCORRECT_ISBN}'").count() == 1
    with pytest.raises(ValueError, match="holds edition 202526"):
        build_edition(
            spark, EDITION_2024, input_dir, tmp_path / "out", BuildOptions(resume=True)
        )


def test_build_runs_optional_steps(spark, input_dir, tmp_path):
    options = BuildOptions(
        load_enrolment=True,
        drop_masked=True,
        prune_subjects=True,
        anomaly_rule=JumpRule(threshold=0.5, cohort_years=(202425,)),
    )
    warehouse = build_edition(spark, EDITION_2024, input_dir, tmp_path / "out", options)
    assert_same_rows(
        table_contents(warehouse).collect(),
        [
            ("schools", "PUBBLICA", 2),
            ("schools", "PARITARIA", 1),
            ("adoptions", "IRC O ATTIVITA ALTERNATIVE", 2),
            ("enrolment", "INCOERENZE TEMPORALI", 2),
        ],
    )
    quarantined_df = spark.sql("SELECT school_code, students FROM unreadable_enrolment")
    assert quarantined_df.collect() == [("P2", "n.d.")]
    count_dfs = spark.table("loaded_files"), load_report(warehouse)
    assert_same_rows(
        *(df.select("source_file", "rows_loaded").collect() for df in count_dfs)
    )


def test_write_time_row_counts_match_audit(spark, input_dir, tmp_path):
    masked_csv = "CODICESCUOLA,NUMEROSTUDENTI,STUDENTIIRC\n" + "P1,<=3,\n" * 3
    write_files(input_dir, {"enrolment/school_year=202223/before.csv": masked_csv})
    options = BuildOptions(load_enrolment=True)
    build_edition(spark, EDITION_2024, input_dir, tmp_path / "out", options)
    import_deliveries(spark, EDITION_2024, input_dir, str(tmp_path / "data"))
    columns = [
        "source_file",
        "school_year",
        "rows_loaded",
        "rows_rejected",
        "masked_rows",
    ]
    loaded_files_df = spark.table("loaded_files")
    audit_rows = (
        enrolment.enrolment_audit(spark, str(tmp_path / "data"))
        .select(columns)
        .collect()
    )
    assert_same_rows(
        loaded_files_df.filter("dataset = 'enrolment'").select(columns).collect(),
        audit_rows,
    )
    assert [sum(values) for values in list(zip(*audit_rows))[2:]] == [6, 1, 4]


def test_write_time_student_totals_match_audit(spark, tmp_path):
    header = "CODICESCUOLA,NUMEROSTUDENTI,STUDENTIIRC\n"
    bodies = {
        "202324/same.csv": "A,999999999,<=3\n" * 5 + "B,0,0\nC,<=3,<=3\nD,n.d.,<=3\n",
        "202425/same.csv": "".join(f"S{n},{2**n + n},1\n" for n in range(30)),
        "202425/none.csv": "",
        **{f"202223/part{n}.csv": f"S, {n} ,<=3\n" for n in range(20)},
    }
    files = {
        f"enrolment/school_year={name}": header + body for name, body in bodies.items()
    }
    write_files(tmp_path / "in", files)
    options = BuildOptions(load_enrolment=True)
    build_edition(spark, EDITION_2024, tmp_path / "in", tmp_path / "out", options)
    import_deliveries(spark, EDITION_2024, tmp_path / "in", str(tmp_path / "data"))
    audit_df = enrolment.enrolment_audit(spark, str(tmp_path / "data"))
    loaded_files = spark.table("loaded_files").select(audit_df.columns).collect()
    assert_same_rows(
        loaded_files, [*audit_df.collect(), ("none.csv", 202425, 0, 0, 0, 0, 0)]
    )
    assert ("same.csv", 202324, 7, 1, 6, 4_999_999_998, 4_999_999_995) in loaded_files


@pytest.mark.parametrize("buckets", [None, 2])
def test_records_totals_for_single_file_and_empty_file(spark, tmp_path, buckets):
    enrolment_csv = "CODICESCUOLA,NUMEROSTUDENTI,STUDENTIIRC\nA,9,8\nB,9,8\nC,9,<=3\n"
    options = BuildOptions(load_enrolment=True, resume=True, buckets=buckets)
    for files in (
        {"enrolment/school_year=202425/only.csv": enrolment_csv},
        {"ALTVUOTO.csv": ""},
    ):
        write_files(tmp_path / "in", files)
        build_edition(spark, EDITION_2024, tmp_path / "in", tmp_path / "out", options)
    totals = spark.sql(
        "SELECT source_file, rows_loaded, masked_rows FROM loaded_files"
    ).collect()
    assert_same_rows(totals, [("only.csv", 3, 1), ("ALTVUOTO.csv", 0, 0)])


def test_bucketed_tables_join_without_shuffle(spark, input_dir, tmp_path, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    options = BuildOptions(load_enrolment=True, buckets=8)
    warehouse = build_edition(spark, EDITION_2024, input_dir, tmp_path / "out", options)
    plans = {}
    for view in ("primary_adoptions", "enrolment_summary", "registry_coverage"):
        _, join, plans[view] = get_physical_plan(spark.table(view)).partition(
            "SortMergeJoin"
        )
        assert join and "Exchange" not in plans[view]
    assert plans["primary_adoptions"].count("partial_count(1)") == 2

    spark.table("adoptions").write.insertInto("adoptions")
    totals = dict(
        view_totals(spark, warehouse.database).select("view_name", "total").collect()
    )
    assert (totals["listed_adoptions"], totals["enrolment_summary"]) == (6, 87)
    assert Warehouse(spark, warehouse.folder).read("adoptions").count() == 8


def test_listed_adoptions_prunes_partitions_and_avoids_isbn_shuffle(
    spark, input_dir, tmp_path
):
    build_edition(spark, EDITION_2025, input_dir, tmp_path / "out")
    plan = get_physical_plan(spark.table("listed_adoptions"))
    assert re.search(r"PartitionFilters: \[.*edition#\d+ = 202526", plan)
    assert "hashpartitioning(isbn" not in plan


def test_assigns_file_to_region_only_above_90_percent(spark):
    schools = records(
        "school_code region", *zip("AABCDE", ["N", "S", "S", "W", "", None])
    )
    rows = [("nine", "A")] * 9 + [("ten", "A")] * 10 + [("nine", "B"), ("ten", "B")]
    unmatched_rows = [("ten", code) for code in ("D", "E", "unknown", None)]
    adoptions_df = make_df(
        spark, "adoptions", records("source_file school_code", *rows, *unmatched_rows)
    )
    assert_same_rows(
        regional_files(
            make_df(spark, "school_registry", schools * 2), adoptions_df
        ).collect(),
        [
            (202425, "N", 1, 10, 9, "delivered"),
            (202425, "S", 0, 0, 2, "elsewhere"),
            (202425, "W", 0, 0, 0, "missing"),
        ],
    )


@pytest.mark.parametrize("pruned", [False, True])
def test_build_warns_about_missing_regional_files_by_default(spark, tmp_path, pruned):
    regions = ["LAZIO", "MOLISE", "UMBRIA"]
    schools = (
        {"school_year": 202526, "region": name, "school_code": name} for name in regions
    )
    registry_rows = (
        [school.get(name, "") for name in REGISTRY_HEADERS] for school in schools
    )
    csv_by_region = {
        name: make_adoption_csv(make_adoption_fields(school_code=name))
        for name in regions
    }
    files = {
        "SCUANAGRAFESTAT.csv": make_csv_text(
            [REGISTRY_HEADERS.values(), *registry_rows]
        )
    }
    write_files(tmp_path / "in", files | {"ALTMOLISE.csv": csv_by_region["LAZIO"]})
    options = BuildOptions(prune_subjects=pruned)
    with pytest.warns(IncompleteEditionWarning, match="own: MOLISE, UMBRIA$"):
        build_edition(
            spark, EDITION_2025, tmp_path / "in", tmp_path / "partial", options
        )

    write_files(
        tmp_path / "in",
        {"ALT1.csv": csv_by_region["MOLISE"], "ALT2.csv": csv_by_region["UMBRIA"]},
    )
    with warnings.catch_warnings():
        warnings.simplefilter("error", IncompleteEditionWarning)
        build_edition(spark, EDITION_2025, tmp_path / "in", tmp_path / "whole", options)


def test_resumed_build_loads_only_new_files(spark, input_dir, tmp_path):
    options = BuildOptions(resume=True)
    build_edition(spark, EDITION_2025, input_dir, tmp_path / "out", options)
    write_files(
        input_dir, {"adoptions/late.csv": make_adoption_csv(make_adoption_fields())}
    )
    for _ in range(2):
        warehouse = build_edition(
            spark, EDITION_2025, input_dir, tmp_path / "out", options
        )
        assert (warehouse.version, warehouse.read("adoptions").count()) == (2, 5)


@pytest.mark.parametrize(
    "files",
    [
        {"adoptions/bad.csv": make_csv_text([range(15), range(15)])},
        {"adoptions/bad.csv": make_adoption_csv([*make_adoption_fields(), ""])},
        {"registry/public/bad.csv": make_csv_text([range(16)])},
        {
            "adoptions/source_file=bad.csv/1.csv": make_adoption_csv(
                make_adoption_fields()
            ),
            "adoptions/source_file=bad.csv/2.csv": make_csv_text(
                [range(16), range(16)]
            ),
        },
    ],
    ids=[
        "narrow header",
        "long record of a pruned subject",
        "wide registry",
        "parts that differ",
    ],
)
def test_build_fails_on_column_mismatch(spark, tmp_path, files):
    write_files(tmp_path / "in", files)
    options = BuildOptions(prune_subjects=True)
    with pytest.raises(MalformedFileError, match="bad.csv"):
        build_edition(spark, EDITION_2024, tmp_path / "in", tmp_path / "out", options)
    assert Warehouse(spark, tmp_path / "out").tables == []


def test_reads_fields_verbatim_from_single_and_multipart_files(spark, tmp_path):
    titles = ['say "hi", ok', "two\nlines", " padded ", "back\\", '"', "#1", ""]
    rows = [make_adoption_fields(title=title) for title in titles]
    text = make_adoption_csv(
        *rows, [], ["short", "1", "a,\nb", ""], lineterminator="\r\n"
    )
    write_files(
        tmp_path,
        {
            "adoptions/one.csv": f"\N{BYTE ORDER MARK}{text}",
            "adoptions/source_file=007/a.csv": f"\N{BYTE ORDER MARK}{text}",
            "adoptions/source_file=007/b.csv.gz": f"\r\n{text.rstrip()}",
            "adoptions/source_file=007/c.csv": "",
            "adoptions/nothing.csv": "",
            "adoptions/unnamed.csv": "x,x" + "," * 14 + text[text.index("\r") :],
            "adoptions/odd names.csv": text.replace("CODICESCUOLA", '" a.b`c,d"'),
        },
    )
    adoptions_df = read_deliveries(spark, find_deliveries(spark, tmp_path))["adoptions"]
    expected = [("level", "track", title) for title in titles] + [("", None, None)]
    names = ("one.csv", "007", "007", "unnamed.csv", "odd names.csv")
    assert_same_rows(
        adoptions_df.select("source_file", "level", "track", "title").collect(),
        [(name, *row) for name in names for row in expected],
    )
    assert adoptions_df.count() == len(names) * len(expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_short_records_are_null_padded_throughout_large_file(spark, tmp_path, line_end):
    rng = random.Random(6)
    values = ["", "", " ", "x", 'a "b",\nc', "y" * 300]
    rows = [[f"S{n}", *rng.choices(values, k=rng.randrange(16))] for n in range(8000)]
    lines = (line for row in rows for line in [row] + [[]] * rng.randrange(2))
    write_files(
        tmp_path, {"ALTNORD.csv": make_adoption_csv(*lines, lineterminator=line_end)}
    )
    adoptions_df = read_deliveries(spark, find_deliveries(spark, tmp_path))["adoptions"]
    assert_same_rows(
        adoptions_df.drop("source_file").collect(),
        [(row + [None] * 16)[:16] for row in rows],
    )


@pytest.mark.parametrize(
    ("names", "complaint"),
    [
        (["ALTNORD.csv", "ALTNORD.csv.gz"], "twice"),
        (["adoptions/north/part.csv"], "source_file="),
        (["enrolment/no year.csv"], "school_year="),
        (["ALTNORD.csv", "LAZIO.CSV"], "LAZIO.CSV"),
        (["ALTNORD.csv.zip"], "ALTNORD.csv.zip"),
    ],
)
def test_rejects_ambiguous_input_layout(spark, tmp_path, names, complaint):
    write_files(tmp_path, dict.fromkeys(names, make_adoption_csv()))
    with pytest.raises(DeliveryError, match=complaint):
        find_deliveries(spark, tmp_path)


def test_published_file_names_match_case_insensitively(spark, tmp_path):
    names = ["ALTLAZIO.csv", "ALTUMBRIA.CSV", "altmolise.csv"]
    write_files(tmp_path, dict.fromkeys(names, make_adoption_csv()))
    assert [file.source_file for file in find_deliveries(spark, tmp_path)] == names


def test_build_requires_expected_files_and_skips_others(spark, input_dir, tmp_path):
    options = BuildOptions(expected_files=["ALTNORD.csv", "ALTOVEST.csv", "ALTEST.csv"])
    with pytest.raises(MissingFilesError, match="ALTEST.csv, ALTOVEST.csv"):
        build_edition(spark, EDITION_2025, input_dir, tmp_path / "out", options)
    assert Warehouse(spark, tmp_path / "out").tables == []

    write_files(input_dir, {"ALTEST.csv": "", "ALTOVEST.csv": make_adoption_csv()})
    with pytest.warns(UserWarning, match="ALTVUOTO.csv"):
        warehouse = build_edition(
            spark, EDITION_2025, input_dir, tmp_path / "out", options
        )
    rows_loaded = dict(
        load_report(warehouse).select("source_file", "rows_loaded").collect()
    )
    assert rows_loaded == {"ALTNORD.csv": 3, "ALTOVEST.csv": 0, "ALTEST.csv": 0}


def test_downstream_jobs_keep_edition_intact_and_views_current(
    spark, input_dir, tmp_path
):
    warehouse_dir = tmp_path / "out"
    warehouse = build_edition(
        spark, EDITION_2024, input_dir, warehouse_dir, BuildOptions(load_enrolment=True)
    )
    reader_session = spark.newSession()
    assert reader_session.table(f"{warehouse.database}.listed_adoptions").count() == 2
    assert (
        enrolment.flag_anomalies(
            spark, append_table_files(tmp_path / "data"), warehouse_dir
        ).count()
        == 3
    )

    reissues = records(
        "edition school_code grade isbn", (202425, "P1", "02", INCORRECT_ISBN)
    )
    reissues += records("edition school_code", (202526, "P2"))
    for _ in range(2):
        merge_reissues(
            Warehouse(spark, warehouse_dir),
            make_df(spark, "adoption_reissues", reissues),
        )
    assert Warehouse(spark, warehouse_dir).version == 2
    merged_df = spark.sql("SELECT grade, isbn FROM adoptions WHERE school_code = 'P1'")
    assert merged_df.collect() == [(2, CORRECT_ISBN)]
    totals = {
        row.view_name: row.total
        for row in view_totals(reader_session, warehouse.database).collect()
    }
    assert (totals["listed_adoptions"], totals["enrolment_summary"], len(totals)) == (
        2,
        87,
        6,
    )


def test_build_fails_on_embedded_newline_when_multiline_disabled(spark, tmp_path):
    write_files(
        tmp_path,
        {"ALTNORD.csv": make_adoption_csv(make_adoption_fields(recommended="a\nb"))},
    )
    options = BuildOptions(csv=CsvOptions(multiline=False))
    with pytest.raises(MalformedFileError, match="line break"):
        build_edition(spark, EDITION_2025, tmp_path, tmp_path / "out", options)


def test_uncompressed_file_is_splittable_when_multiline_disabled(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.files.maxPartitionBytes": "2000"})
    text = make_adoption_csv(*[make_adoption_fields(title="CITTÀ")] * 100)
    (tmp_path / "ALTNORD.csv").write_text(text, encoding="latin-1")
    options = CsvOptions(encoding="ISO-8859-1", multiline=False)
    adoptions_df = read_deliveries(spark, find_deliveries(spark, tmp_path), options)[
        "adoptions"
    ]
    assert adoptions_df.rdd.getNumPartitions() > 1
    assert adoptions_df.groupBy("title").count().collect() == [("CITTÀ", 100)]


def test_imported_files_are_queryable_and_loaded_only_once(spark, input_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    import_deliveries(spark, EDITION_2024, input_dir, data_dir)
    reports.query_report_views(spark, data_dir)
    same_name_path = "enrolment/school_year=202223/before.csv"
    write_files(
        input_dir, {same_name_path: "CODICESCUOLA,NUMEROSTUDENTI,STUDENTIIRC\nP1,9,8\n"}
    )
    import_deliveries(spark, EDITION_2024, input_dir, data_dir)
    assert spark.table("enrolment_summary").count() == 4
    report_df = reports.listed_adoptions(spark, data_dir)
    assert report_df.select("classes", "school_code").collect() == [
        (2, "P1"),
        (1, "P2"),
    ]
    files = rows_per_source(DataFolder(spark, data_dir)).collect()
    assert sorted(file.row_count for file in files if file.recorded) == [
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
