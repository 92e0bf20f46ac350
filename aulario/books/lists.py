"""Set-based analysis of book lists: turnover, frequent itemsets and similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, bool_or, col, count_if, size

from aulario.functions.text import all_non_empty, not_null
from aulario.operators.itemsets import find_frequent_itemsets
from aulario.operators.similarity import find_similar_sets
from aulario.schemas import CLASS_KEY, PRIMARY_LEVEL


def book_list_turnover(
    adoptions: DataFrame, year_before: int, year_after: int
) -> DataFrame:
    """Count the books each school kept, dropped and added, and compute its turnover rate."""
    is_before = col("edition") == year_before
    is_after = col("edition") == year_after
    changed_count = col("dropped") + col("added")
    return (
        adoptions.filter((is_before | is_after) & all_non_empty("school_code", "isbn"))
        .groupBy("school_code", "isbn")
        .agg(bool_or(is_before).alias("had"), bool_or(is_after).alias("has"))
        .groupBy("school_code")
        .agg(
            count_if(col("had") & col("has")).alias("kept"),
            count_if(~col("has")).alias("dropped"),
            count_if(~col("had")).alias("added"),
        )
        .withColumn("turnover", changed_count / (col("kept") + changed_count))
    )


def frequent_book_sets(
    adoptions: DataFrame,
    max_books: int = 5,
    min_classes: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find the sets of books frequently adopted together by primary classes in one edition."""
    basket_items = adoptions.filter(
        (col("level") == PRIMARY_LEVEL) & all_non_empty("isbn") & not_null(*CLASS_KEY)
    ).select(*CLASS_KEY, col("isbn").alias("item"))
    return find_frequent_itemsets(
        basket_items, CLASS_KEY, max_books, min_classes, min_support
    ).select(
        array_join("items", ",").alias("isbns"),
        size("items").alias("books"),
        col("baskets").alias("classes"),
    )


def similar_school_lists(
    adoptions: DataFrame, threshold: float = 0.8, min_books: int = 5
) -> DataFrame:
    """Find pairs of schools with near-duplicate book lists in one edition."""
    school_books = adoptions.filter(all_non_empty("school_code", "isbn")).select(
        col("school_code").alias("owner"), col("isbn").alias("item")
    )
    pairs = find_similar_sets(school_books, threshold, min_books)
    return pairs.toDF("school_a", "school_b", "shared_books", "similarity")
