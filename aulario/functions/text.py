"""Predicates and normalization helpers for string columns."""

import operator
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, regexp_replace, translate, trim, upper


def not_null(*col_names: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(operator.and_, map(isnotnull, col_names))


def all_non_empty(*cols: Column | str) -> Column:
    """Build a filter for rows where all the given columns are non-null and non-empty."""
    columns = (F.col(col) if isinstance(col, str) else col for col in cols)
    return reduce(operator.and_, (column != "" for column in columns))


def ascii_upper(text: Column | str) -> Column:
    """Convert a-z to upper case, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_label(text: Column | str) -> Column:
    """Upper-case ASCII letters, collapse repeated spaces and trim the label."""
    return trim(regexp_replace(ascii_upper(text), " +", " "))


def normalize_words(text: Column | str) -> Column:
    """Normalize text to upper-case, single-spaced words without punctuation or accents."""
    unaccented = translate(upper(text), "ÀÁÈÉÌÍÒÓÙÚ", "AAEEIIOOUU")
    without_combining_marks = regexp_replace(unaccented, r"\p{M}", "")
    return trim(regexp_replace(without_combining_marks, r"[^\p{L}\p{N}]+", " "))


def sql_string(text: str) -> str:
    """Quote and escape a Spark SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
