"""Test column expressions with hand-picked values and round trips through Python's CSV writer."""

import csv

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from aulario.editions import EDITIONS
from aulario.functions import corrections, csv_text, parsing, shares, text
from aulario.sources.tables import create_literal_df
from tests import made_up


def evaluate(spark, expression, values):
    result_df = create_literal_df(spark, zip(values), "value string").select(
        "value", expression
    )
    return dict(result_df.collect())


def split_texts(spark, texts):
    parsed_records = transform(
        csv_text.split_records(col("value")), csv_text.split_fields
    )
    return evaluate(spark, parsed_records, texts)


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    valid = {"7": 7, " 03 ": 3, "999999999": 999999999}
    invalid = dict.fromkeys(
        [None, "", "1000000000", "-1", "+1", "1.0", "1 2", "\t1", "1\n", "٣"]
    )
    assert (
        evaluate(spark, parsing.parse_unsigned_int("value"), valid | invalid)
        == valid | invalid
    )


def test_parses_prices_exactly_with_either_decimal_separator(spark):
    valid = {"7,5": "7.50", "7.50": "7.50", "750": "750.00", "0": "0.00"}
    valid |= {"0,29": "0.29", "1,15": "1.15", "999999,99": "999999.99"}
    invalid = dict.fromkeys(
        [None, "", "7,", ",5", "7,505", "1234567", " 7", "€ 7,50", "7\n"]
    )
    price_string = parsing.cents_to_decimal(parsing.cents("value")).cast("string")
    assert evaluate(spark, price_string, valid | invalid) == valid | invalid


def test_isbn_requires_13_digits_and_valid_check_digit(spark):
    invalid = [
        None,
        "",
        "9788842632901",
        "978-8842632900",
        "978884263290",
        "9788842632900\n",
    ]
    expected = {"9788842632900": True} | dict.fromkeys(invalid, False)
    assert evaluate(spark, parsing.is_valid_isbn("value"), expected) == expected


def test_normalizes_labels_and_words(spark):
    assert evaluate(spark, text.normalize_label("value"), [" è  a\tb "]) == {
        " è  a\tb ": "è A\tB"
    }
    spellings = ['"Città" d\'Oro', "CITTÀ D ORO"]
    assert set(evaluate(spark, text.normalize_words("value"), spellings).values()) == {
        "CITTA D ORO"
    }


def test_course_length_matches_school_type_case_sensitively(spark):
    expected = {
        "scuola primo grado": 3,
        "scuola infanzia": 3,
        "SCUOLA INFANZIA": 5,
        None: 5,
    }
    assert evaluate(spark, shares.course_length(col("value")), expected) == expected


@pytest.mark.parametrize(
    ("previous", "current", "jumps"),
    [
        (0.8, 0.4, True),
        (0.4, 0.8, True),
        (4 / 8, 7 / 8, False),
        (4 / 9, 7 / 9, True),
        (0.0, 0.5, True),
        (0.5, 0.0, True),
        (0.0, 0.0, False),
        (None, 0.5, False),
    ],
)
def test_is_jump_detects_relative_change_above_threshold(
    spark, previous, current, jumps
):
    df = create_literal_df(
        spark, [(previous, current)], "previous double, current double"
    )
    assert df.select(shares.is_jump(df.previous, df.current, 0.75)).first()[0] is jumps


def test_corrections_require_exact_match_and_do_not_chain(spark):
    corrected = corrections.corrected("value", {"a": "b", "b": "c"})
    expected = {"a": "b", "b": "c", " a": " a", None: None}
    assert evaluate(spark, corrected, expected) == expected


def test_is_pruned_uses_edition_specific_labels(spark):
    label = "ADOZIONE ALTERNATIVA ART. 156 D.L. 297/94"
    cases = [
        (202425, f"{label} ", False),
        (202425, label, True),
        (202526, f"{label} ", True),
        (202526, label, False),
        (202526, "IRC O ATTIVITA ALTERNATIVE", True),
        (202425, "", True),
        (202425, None, False),
        (202324, "STORIA", False),
    ]
    df = create_literal_df(spark, cases, "edition int, subject string, pruned boolean")
    assert df.withColumn("pruned", corrections.is_pruned(EDITIONS)).collect() == cases


def test_csv_corner_cases(spark):
    expected = {
        "": [],
        "\N{BYTE ORDER MARK}\r\n\n": [],
        '\N{BYTE ORDER MARK}"a",b\r\n\r\n c ,\\': [["a", "b"], [" c ", "\\"]],
        '"say ""hi"", ok","1\r\n\n2"\n': [['say "hi", ok', "1\r\n\n2"]],
        '""\n,\n \n': [[""], ["", ""], [" "]],
        '5" disk,x\ny,z': [['5" disk', "x"], ["y", "z"]],
    }
    assert split_texts(spark, expected) == expected


def test_long_csv_field_is_not_truncated(spark):
    value = 'a",\n' * 200_000
    assert list(
        split_texts(spark, [made_up.make_csv_text([[value, "z"]])]).values()
    ) == [[[value, "z"]]]


RECORDS = st.lists(
    st.lists(st.text('a ,"\\\n\ré', max_size=5), min_size=1, max_size=4), max_size=4
)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(files=st.lists(RECORDS, min_size=10, max_size=20))
def test_csv_round_trip_preserves_records(spark, files):
    expected = {
        made_up.make_csv_text(rows, quoting=quoting, lineterminator="\r\n"): rows
        for rows in files
        for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
    }
    assert split_texts(spark, expected) == expected
