"""Expressions that apply per-edition corrections and subject filters to adoption rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from aulario.editions import Edition
from aulario.functions.text import sql_string


def corrected(col_name: str, corrections: Mapping[str, str]) -> Column:
    """Replace the column's values using the ``corrections`` mapping. Replacements do not chain."""
    cases = (when(col(col_name) == old, new) for old, new in corrections.items())
    return coalesce(*cases, col(col_name))


def corrected_isbn(editions: Iterable[Edition]) -> Column:
    """Return ``isbn`` with the corrections for the row's ``edition`` applied."""
    cases = (
        when(
            col("edition") == edition.year, corrected("isbn", edition.isbn_corrections)
        )
        for edition in editions
        if edition.isbn_corrections
    )
    return coalesce(*cases, col("isbn"))


def has_kept_subject(editions: Iterable[Edition]) -> Column:
    """Check whether the row's ``subject`` is in the ``kept_subjects`` of its ``edition``.

    The result is null if the subject is null or the edition is not in ``editions``.
    """
    cases = (
        when(
            col("edition") == edition.year, col("subject").isin(*edition.kept_subjects)
        )
        for edition in editions
    )
    return coalesce(*cases, lit(None).cast("boolean"))


def is_pruned(editions: Iterable[Edition]) -> Column:
    """Check whether pruning deletes the row. Null subjects and unknown editions are kept."""
    return expr(is_pruned_sql(editions))


def is_pruned_sql(editions: Iterable[Edition]) -> str:
    """Return the ``is_pruned`` predicate as a SQL string that can be stored with a table."""

    def build_predicate(edition: Edition) -> str:
        conditions = (
            f"subject <> {sql_string(subject)}" for subject in edition.kept_subjects
        )
        return " AND ".join(
            [f"edition <=> {edition.year}", "subject IS NOT NULL", *conditions]
        )

    return " OR ".join(map(build_predicate, editions)) or "false"
