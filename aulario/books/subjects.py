"""Check the subject labels used for pruning and reconcile them with the listed books."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from aulario.editions import EDITIONS, Edition
from aulario.functions.corrections import has_kept_subject, is_pruned
from aulario.functions.text import all_non_empty, normalize_label, not_null
from aulario.operators.joins import lookup_join, mark_matches
from aulario.operators.ranking import most_frequent
from aulario.reports.adoptions import filter_isbns
from aulario.schemas import SCHOOL_EDITION_KEY


def unlisted_alternative_books(
    adoptions: DataFrame,
    listed_books: DataFrame,
    editions: Sequence[Edition] = EDITIONS,
) -> DataFrame:
    """Find unlisted books that have a retained subject, as candidates for the ISBN list.

    ``kept_share`` is the fraction of a book's rows with a retained subject; a low value indicates
    a data entry error.
    """
    key_cols = ["edition", "isbn"]
    books = adoptions.filter(all_non_empty("isbn"))
    retained_books = books.filter(has_kept_subject(editions))
    retained_counts = retained_books.groupBy(*key_cols).agg(
        count("*").alias("kept_rows"), count_distinct("school_code").alias("schools")
    )
    retained_title = when(has_kept_subject(editions), col("title")).alias("title")
    book_totals = (
        books.groupBy(*key_cols, retained_title)
        .count()
        .groupBy(*key_cols)
        .agg(
            most_frequent(col("title"), col("count")).alias("title"),
            F.sum("count").alias("rows"),
        )
    )
    return (
        retained_counts.join(book_totals, key_cols)
        .join(listed_books, "isbn", "left_anti")
        .withColumn("kept_share", col("kept_rows") / col("rows"))
        .select(*key_cols, "title", "kept_rows", "schools", "kept_share")
    )


def pruning_impact(
    adoptions: DataFrame,
    listed_books: DataFrame,
    editions: Sequence[Edition] = EDITIONS,
) -> DataFrame:
    """Count the listed-book adoptions pruning would delete and the schools affected, by subject.

    ``schools_lost`` counts schools that would lose every listed-book adoption and therefore drop
    out of the main report.
    """
    counts = (
        filter_isbns(adoptions, listed_books)
        .groupBy(*SCHOOL_EDITION_KEY, "subject")
        .agg(count_if(is_pruned(editions)).alias("rows_lost"))
    )
    pruned_groups = counts.filter(col("rows_lost") > 0)
    retained_groups = counts.filter(col("rows_lost") == 0)
    return (
        mark_matches(
            pruned_groups,
            retained_groups,
            SCHOOL_EDITION_KEY,
            "stays",
            nulls_match=True,
        )
        .groupBy("edition", "subject")
        .agg(
            F.sum("rows_lost").alias("rows_lost"),
            count("school_code").alias("schools_affected"),
            count_if(not_null("school_code") & ~col("stays")).alias("schools_lost"),
        )
    )


def subject_label_drift(
    adoptions: DataFrame, year_before: int, year_after: int
) -> DataFrame:
    """Compare each subject label's row count and most common spelling between two editions.

    Spellings are grouped by normalized form. Pruning matches labels exactly, so a change in the
    most common spelling requires updating the edition's configuration.
    """
    year_by_suffix = {"before": year_before, "after": year_after}
    label_counts = (
        adoptions.filter(
            col("edition").isin(year_before, year_after) & not_null("subject")
        )
        .groupBy("subject")
        .agg(
            *(
                count_if(col("edition") == year).alias(f"rows_{suffix}")
                for suffix, year in year_by_suffix.items()
            )
        )
        .select(
            "subject",
            normalize_label("subject").alias("normal_form"),
            "rows_before",
            "rows_after",
        )
    )
    top_spellings = label_counts.groupBy("normal_form").agg(
        *(
            most_frequent(col("subject"), col(f"rows_{suffix}")).alias(f"main_{suffix}")
            for suffix in year_by_suffix
        )
    )
    return lookup_join(
        label_counts, top_spellings, ["normal_form"], "inner", nulls_match=True
    )
