"""Test that record linkage matches recoded schools but not nearby ones, using synthetic data."""

import pytest

from aulario.registry import queries
from tests.made_up import append_table_files, records

SCHOOLS = [
    ("always", (202021, 202526), "A. SEMPRE", "VIA LUNGA, 1", "T0"),
    ("respelt 1", (202122,), "P. ZEFIRO", "PIAZZA DEI TIGLI, 7", "T1"),
    ("respelt 2", (202223,), "P.Zefiro", "P.ZZA DEI TIGLI N.7", "T1"),
    ("respelt 3", (202425, 202526), "P. ZEFIRO", "PIAZZA DEI TIGLI, 7", "T1"),
    ("renamed 1", (202122,), "G. ALBA", "VIA DEL MULINO, 3", "T2"),
    ("renamed 2", (202223, 202526), "R. TRAMONTO", "VIA DEL MULINO, 3", "T2"),
    ("moved 1", (202122, 202122), "M. QUERCIA", "VIA ALTA, 2", "T3"),
    ("moved 2", (202223, 202526), "M. QUERCIA", "CORSO DEL PORTO, 90", "T3"),
    ("closed", (202122,), "L. NEBBIA", "VIA DEI PRATI, 4", "T4"),
    ("opened", (202223, 202526), "F. GIRASOLE", "LARGO DELLA FONTE, 18", "T4"),
    ("twin a", (202122,), "E. GEMELLI", "VIA DOPPIA, 2", "T5"),
    ("twin b", (202122,), "E. GEMELLI", "VIA DOPPIA, 2", "T5"),
    ("after twins", (202223, 202526), "E. GEMELLI", "VIA DOPPIA, 2", "T5"),
    ("unknown 1", (202122,), "Non Disponibile", None, "T6"),
    ("unknown 2", (202223, 202526), "Non Disponibile", None, "T6"),
    (None, (202122,), "L. NEBBIA", "VIA DEI PRATI, 4", "T4"),
    ("no year", (None,), "L. NEBBIA", "VIA DEI PRATI, 4", "T4"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [
        (code, year, *attributes, "SCUOLA PRIMARIA", "IC1")
        for code, years, *attributes in SCHOOLS
        for year in years
    ]
    return append_table_files(
        tmp_path_factory.mktemp("recoded"),
        school_registry=records(
            "school_code school_year school_name address town_code school_type parent_code",
            *rows
        ),
        enrolment=records(
            "school_code students",
            *[(code, "9") for code in ("respelt 1", "closed", None)]
        ),
    )


def test_linkage_tolerates_one_changed_attribute_but_rejects_weak_matches(
    spark, data_dir
):
    links_df = queries.link_recoded_schools(spark, data_dir)
    assert dict(links_df.select("old_code", "new_code").collect()) == {
        "respelt 1": "respelt 2",
        "respelt 2": "respelt 3",
        "renamed 1": "renamed 2",
        "moved 1": "moved 2",
    }


def test_enrolment_resolves_to_latest_code_in_successor_chain(spark, data_dir):
    enrolment_df = queries.enrolment_by_current_code(spark, data_dir)
    assert dict(enrolment_df.select("school_code", "current_code").collect()) == {
        "respelt 1": "respelt 3",
        "closed": "closed",
        None: None,
    }
