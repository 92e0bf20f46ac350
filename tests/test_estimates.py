"""Test that approximate queries match exact results within their error bounds."""

from collections import defaultdict

import pytest

from aulario.books import queries
from aulario.books.prices import QUANTILES
from aulario.sql import VALID_PRICE
from tests.comparing import connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def test_publisher_reach_is_within_five_percent(spark, data_dir):
    exact_reach = run_reference_query(
        data_dir,
        """SELECT publisher, edition, count(DISTINCT school_code),
                  count(DISTINCT (school_code, grade, section, track))
                      FILTER ((school_code || grade || section || track) IS NOT NULL)
           FROM adoptions WHERE publisher <> '' GROUP BY publisher, ROLLUP (edition)""",
    )
    approx_reach = queries.approx_publisher_reach(spark, data_dir).collect()
    estimates = {row[:2]: row[2:] for row in approx_reach}
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_reach
    }


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    prices_by_group = defaultdict(list)
    query = (
        f"SELECT edition, level, subject, {VALID_PRICE} AS p FROM adoptions WHERE p > 0"
    )
    for *group, price in run_reference_query(data_dir, query):
        prices_by_group[tuple(group)].append(price)
    rows = queries.approx_price_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.priced_rows for row in rows} == {
        k: len(v) for k, v in prices_by_group.items()
    }
    for row in rows:
        group = prices_by_group[row[:3]]
        assert list(row[4:]) == sorted(row[4:])
        for name, quantile in QUANTILES.items():
            assert row[name] in group
            assert (
                sum(price < row[name] for price in group)
                <= (quantile + 0.005) * len(group) + 1
            )
            assert (
                sum(price <= row[name] for price in group)
                >= (quantile - 0.005) * len(group) - 1
            )


def test_frequent_books_include_all_heavy_hitters_and_exclude_rare_books(
    spark, data_dir
):
    books = queries.approx_frequent_books(spark, data_dir).collect()
    estimates = {book[:2]: book.estimated_rows for book in books}
    for edition, isbn, exact_count, edition_total in run_reference_query(
        data_dir,
        """SELECT edition, isbn, count(*), sum(count(*)) OVER (PARTITION BY edition)
           FROM adoptions WHERE isbn <> '' GROUP BY edition, isbn""",
    ):
        if (edition, isbn) in estimates:
            assert exact_count >= edition_total / 1000
            assert (
                abs(estimates.pop((edition, isbn)) - exact_count)
                <= edition_total / 1000
            )
        else:
            assert exact_count < edition_total / 500
    assert not estimates


def test_similar_lists_have_no_false_positives_and_high_recall(spark, data_dir):
    expected_pairs = run_reference_query(
        data_dir,
        """WITH books AS (SELECT DISTINCT school_code, isbn FROM adoptions
                          WHERE edition = 202425 AND school_code <> '' AND isbn <> ''),
           sized AS (SELECT *, count(*) OVER (PARTITION BY school_code) AS n FROM books)
           SELECT a.school_code, b.school_code, count(*), count(*) / (a.n + b.n - count(*)) AS j
           FROM sized a JOIN sized b ON a.isbn = b.isbn AND a.school_code < b.school_code
           WHERE a.n >= 5 AND b.n >= 5
           GROUP BY a.school_code, b.school_code, a.n, b.n HAVING j >= 0.8::DOUBLE""",
    )
    actual_pairs = [
        tuple(row) for row in queries.similar_school_lists(spark, data_dir).collect()
    ]
    assert expected_pairs and set(actual_pairs) <= set(expected_pairs)
    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.95 * len(expected_pairs)
