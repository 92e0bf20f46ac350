"""Expressions for computing and comparing the share of students in religious instruction (IRC)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, try_divide, when

# Substrings that identify school types with a three-year course instead of a five-year one.
SHORT_COURSES = ("primo grado", "infanzia")


def participation_ratio(irc_students: Column, students: Column) -> Column:
    """Return the fraction of students in IRC, or null for a school with no students."""
    return when(students > 0, try_divide(irc_students, students))


def symmetric_change(previous: Column, current: Column) -> Column:
    """Return the change relative to the smaller share, so halving and doubling score the same.

    The result is null if either share is zero. The order of operations is part of the definition:
    in double precision, 4/8 to 7/8 gives exactly 0.75 while 4/9 to 7/9 gives slightly more.
    """
    return try_divide(F.abs(current - previous), least(previous, current))


def signed_change(previous: Column, current: Column) -> Column:
    """Return the change relative to the previous share, or null if that share is zero."""
    return try_divide(current - previous, previous)


def is_jump(previous: Column, current: Column, threshold: float) -> Column:
    """Check whether the symmetric change exceeds the threshold. Any change to or from zero does."""
    return coalesce(
        symmetric_change(previous, current) > threshold, previous != current, lit(False)
    )


def course_length(school_type: Column) -> Column:
    """Return the course length, 3 or 5 years. Only lower-case type names match as short courses."""
    return when(school_type.rlike("|".join(SHORT_COURSES)), 3).otherwise(5)
