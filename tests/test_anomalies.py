"""Test enrolment anomaly detection with one school per scenario."""

import pytest
from pyspark.errors import PySparkException

from aulario.enrolment import anomalies, queries
from aulario.enrolment.anomalies import JumpRule
from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import append_table_files, records

YEARS = (202021, 202122, 202223)
HISTORIES = {
    "stable": "80/100 78/100 75/100",
    "drop": "80/100 40/100 40/100",
    "rise": "40/100 80/100",
    "at threshold": "4/8 7/8",
    "just above": "4/9 7/9",
    "masked gap": "80/100 <=3/100 40/100",
    "no pupils": "80/100 0/0 78/100",
    "single": "0/100",
    "from zero": "0/100 50/100",
    "zeros": "0/100 0/100",
    "only masked": "<=3/50",
    "outside": "80/100 10/100",
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    enrolment_rows = [
        (code, year, *reversed(pair.split("/")))
        for code, history in HISTORIES.items()
        for year, pair in zip(YEARS, history.split())
    ]
    registry_rows = [
        (code, 202425 if code == "outside" else 202223, "LICEO") for code in HISTORIES
    ]
    data_dir = append_table_files(
        tmp_path_factory.mktemp("histories"),
        enrolment=records(
            "school_code school_year students irc_students", *enrolment_rows
        ),
        school_registry=records(
            "school_code school_year school_type",
            *registry_rows,
            ("stable", 202122, "liceo")
        ),
    )
    return DataFolder(spark, data_dir)


def jumps(data, rule):
    jumps_df = anomalies.find_jumps(data.enrolment(), data.schools(), rule)
    return dict(jumps_df.select("school_code", "school_year").collect())


def count_flagged_rows(enrolment_df):
    return enrolment_df.filter("quality_flag = 'INCOERENZE TEMPORALI'").count()


def test_detects_jumps_across_gaps(data):
    second_year_jumps = dict.fromkeys(
        ["drop", "rise", "just above", "from zero"], 202122
    )
    assert jumps(data, JumpRule()) == second_year_jumps | {"masked gap": 202223}


def test_threshold_and_cohort_are_configurable(data):
    assert set(jumps(data, JumpRule(2, (202223, 202425)))) == {"outside", "from zero"}


def test_fail_on_zero_raises_for_zero_share(data):
    with pytest.raises(PySparkException, match="share of zero"):
        jumps(data, JumpRule(fail_on_zero=True))


def test_summary_counts_school_with_two_types_twice(spark, data):
    assert queries.anomaly_summary(spark, data.path).collect() == [(12, 10, 11, 5, 5)]


def test_totals_are_zero_for_empty_input(spark, tmp_path):
    empty_data_dir = append_table_files(tmp_path)
    assert queries.anomaly_summary(spark, empty_data_dir).collect() == [(0, 0, 0, 0, 0)]
    sweep_df = queries.jump_threshold_sweep(spark, empty_data_dir)
    assert sweep_df.drop("threshold").collect() == [(0, 0, 0)] * 6


def test_school_history_skips_masked_years(spark, data):
    history = (
        queries.school_history(spark, data.path)
        .filter("school_code = 'masked gap'")
        .first()
    )
    assert history[1:] == ("202021: 80/100\n202223: 40/100", pytest.approx(0.6))


def test_cohort_is_sorted_by_school_code(spark, data):
    codes = [
        row.school_code
        for row in queries.cohort_course_length(spark, data.path).collect()
    ]
    assert codes == sorted(codes)


def test_store_flags_skips_write_when_unchanged(spark, data, tmp_path):
    assert count_flagged_rows(queries.flag_anomalies(spark, data.path, tmp_path)) == 12
    warehouse = Warehouse(spark, tmp_path)
    version = warehouse.version
    anomalies.store_flags(warehouse, data.schools())
    assert warehouse.version == version


@pytest.mark.parametrize("job", [queries.flag_anomalies, queries.flag_years])
def test_flagging_job_is_idempotent(spark, data, tmp_path, job):
    first_run_rows = job(spark, data.path, tmp_path).collect()
    assert_same_rows(job(spark, data.path, tmp_path).collect(), first_run_rows)
    assert Warehouse(spark, tmp_path).version == 2
