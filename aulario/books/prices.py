"""Book price analysis. Amounts are exact: integer cents internally, decimals in the output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    nullifzero,
    percentile_approx,
    when,
    zeroifnull,
)

from aulario.functions.parsing import cents_to_decimal, cents
from aulario.functions.text import all_non_empty, not_null
from aulario.operators.ranking import most_frequent
from aulario.schemas import CLASS_KEY

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def class_book_cost(adoptions: DataFrame) -> DataFrame:
    """Sum the cost of required books per class, counting each once at its highest valid price."""
    key_cols = ["edition", *CLASS_KEY]
    return (
        adoptions.filter(
            (col("to_buy") == "Si") & all_non_empty("isbn") & not_null(*CLASS_KEY)
        )
        .groupBy(*key_cols, "isbn")
        .agg(F.max(cents("price")).alias("cents"))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("books"),
            count_if(isnull("cents")).alias("unpriced_books"),
            cents_to_decimal(zeroifnull(F.sum("cents"))).alias("cost"),
        )
    )


def price_changes(adoptions: DataFrame, year_before: int, year_after: int) -> DataFrame:
    """Compare each book's most common price between two editions.

    ``extra_cost`` is the price difference times the number of priced rows in the later edition.
    Rows are pre-aggregated, so prices are parsed once per book and price string, not once per row.
    """
    year_by_count_col = {"rows_before": year_before, "rows_after": year_after}
    extra_cost = (col("price_after") - col("price_before")) * col("rows_after")
    return (
        adoptions.filter(
            col("edition").isin(year_before, year_after) & all_non_empty("isbn")
        )
        .groupBy("isbn", "price")
        .agg(
            *(
                count_if(col("edition") == year).alias(name)
                for name, year in year_by_count_col.items()
            )
        )
        .groupBy("isbn", _nonzero_price_cents().alias("cents"))
        .agg(*(F.sum(name).alias(name) for name in year_by_count_col))
        .groupBy("isbn")
        .agg(
            cents_to_decimal(most_frequent(col("cents"), col("rows_before"))).alias(
                "price_before"
            ),
            cents_to_decimal(most_frequent(col("cents"), col("rows_after"))).alias(
                "price_after"
            ),
            F.sum(when(not_null("cents"), col("rows_after"))).alias("rows_after"),
        )
        .filter(not_null("price_before", "price_after"))
        .withColumn("extra_cost", extra_cost.cast("decimal(28,2)"))
    )


def approx_price_quantiles(
    adoptions: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate price quantiles per edition, level and subject using mergeable sketches."""
    group_cols = ["edition", "level", "subject"]
    quantiles = (
        cents_to_decimal(col("quantiles")[index]).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        adoptions.withColumn("cents", _nonzero_price_cents())
        .groupBy(*group_cols)
        .agg(
            count("cents").alias("priced_rows"),
            percentile_approx("cents", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .filter(col("priced_rows") > 0)
        .select(*group_cols, "priced_rows", *quantiles)
    )


def _nonzero_price_cents() -> Column:
    """Return the price in cents, or null if invalid or zero so that aggregates ignore it."""
    return nullifzero(cents("price"))
