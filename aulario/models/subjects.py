"""Classify a book's subject from the words in its title.

The model is a decision list (Yarowsky, 1994): each word maps to its most frequent subject, and a
title's highest-confidence word gives the prediction. It is a table with one row per word, trained
by aggregation and applied by a join, so neither words nor subjects have to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    col,
    explode,
    lit,
    split,
)

from aulario.books.catalogue import get_most_common_values
from aulario.functions.text import all_non_empty, not_null, normalize_words
from aulario.models.folds import NUM_FOLDS, assign_fold
from aulario.operators.joins import lookup_join
from aulario.operators.ranking import most_frequent
from aulario.sources.scratch import materialize

# Pseudocount of books added to the denominator of a word's confidence.
CONFIDENCE_SMOOTHING = 1.0

# Sentinel token added to every title. It maps to the most common subject, as a fallback.
_ANY_TITLE = "*"


def classify_book_subject(
    adoptions: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each ISBN's most common title and subject, and the title's ``predicted_subject``.

    Each fold of books is labelled by rules learned from the other folds. The prediction can impute
    a missing subject, and a mismatch with the recorded one suggests that the book is mislabelled.
    """
    valid_df = adoptions.filter(all_non_empty("isbn", "title"))
    book_attributes = get_most_common_values(valid_df, ["isbn"], ["title", "subject"])
    books = materialize(book_attributes.select("isbn", "title", "subject"))
    tokens = array_union(split(normalize_words("title"), " "), array(lit(_ANY_TITLE)))
    book_tokens = books.select(
        "*", assign_fold("isbn", num_folds).alias("fold"), explode(tokens).alias("word")
    )
    return (
        lookup_join(
            book_tokens,
            _learn_rules(book_tokens, num_folds),
            ["fold", "word"],
            salted=True,
        )
        .groupBy(*books.columns)
        .agg(most_frequent(col("answer"), col("confidence")).alias("predicted_subject"))
    )


def _learn_rules(book_tokens: DataFrame, num_folds: int) -> DataFrame:
    """Learn a subject (``answer``) and ``confidence`` per fold and word from the other folds."""
    other_folds = array_except(lit(list(range(num_folds))), array("fold"))
    return (
        book_tokens.filter(not_null("subject"))
        .groupBy("fold", "word", "subject")
        .count()
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "word", "subject")
        .agg(F.sum("count").alias("books"))
        .groupBy("fold", "word")
        .agg(
            most_frequent(col("subject"), col("books")).alias("answer"),
            (F.max("books") / (F.sum("books") + CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
    )
