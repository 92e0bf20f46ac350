"""Cast and clean raw source data into the typed tables used by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from aulario.editions import Edition
from aulario.functions.parsing import parse_unsigned_int
from aulario.functions.text import sql_string
from aulario.schemas import (
    ADOPTIONS_SCHEMA,
    ENROLMENT_SCHEMA,
    IRC_MASKED_FLAG,
    MASKED_COUNT_TEXT,
    MASKED_COUNT_VALUE,
    NO_PARENT,
    OPTIONAL_REGISTRY_HEADERS,
    PRIVATE,
    SCHOOLS_SCHEMA,
    STUDENTS_MASKED_FLAG,
)


def cast_adoptions(adoptions: DataFrame) -> DataFrame:
    """Parse ``grade`` as an integer, leaving the other raw string columns unchanged."""
    return adoptions.withColumn("grade", parse_unsigned_int("grade"))


def normalize_schools(registry: DataFrame) -> DataFrame:
    """Drop optional columns and fill null parent codes of private schools with a placeholder."""
    placeholder = when(col("kind") == PRIVATE, NO_PARENT)
    return registry.drop(*OPTIONAL_REGISTRY_HEADERS).withColumn(
        "parent_code", coalesce("parent_code", placeholder)
    )


def parse_head_count(raw_count: Column) -> Column:
    """Parse a head count, mapping masked values to their upper bound and invalid ones to null."""
    return (
        when(raw_count == MASKED_COUNT_TEXT, MASKED_COUNT_VALUE)
        .otherwise(parse_unsigned_int(raw_count))
        .cast("long")
    )


def unmask_counts(enrolment: DataFrame) -> DataFrame:
    """Parse both head counts and record which one was masked in ``quality_flag``.

    At most one count per row is imputed, with the total taking precedence. ``irc_unreadable``
    distinguishes an unparseable IRC count from a missing one, and is also set when both counts
    are masked.
    """
    students_masked = col("students") == MASKED_COUNT_TEXT
    irc_students = when(students_masked, parse_unsigned_int("irc_students")).otherwise(
        parse_head_count(col("irc_students"))
    )
    quality_flag = when(students_masked, STUDENTS_MASKED_FLAG).when(
        col("irc_students") == MASKED_COUNT_TEXT, IRC_MASKED_FLAG
    )
    return enrolment.withColumns(
        {
            "students": parse_head_count(col("students")),
            "irc_students": irc_students,
            "quality_flag": quality_flag,
            "irc_unreadable": col("irc_students").isNotNull() & irc_students.isNull(),
        }
    )


def clean_enrolment(enrolment: DataFrame) -> DataFrame:
    """Impute masked counts and drop rows whose total is missing or unparseable."""
    return unmask_counts(enrolment).filter(col("students").isNotNull())


def drop_masked(enrolment: DataFrame) -> DataFrame:
    """Drop rows with an imputed count from a typed enrolment table."""
    return enrolment.filter(col("quality_flag").isNull())


def cast_numeric_fields(df: DataFrame, dataset: str) -> DataFrame:
    """Parse a dataset's numeric columns from raw strings without dropping any rows."""
    if dataset == "adoptions":
        return cast_adoptions(df)
    if dataset == "registry":
        return df.withColumn("school_year", parse_unsigned_int("school_year"))
    return unmask_counts(df)


def build_typed_table_queries(edition: Edition) -> dict[str, tuple[str, str]]:
    """Build the SQL equivalents of this module's conversions, for use in views.

    Maps each typed table to its source table and a query that references the source as ``raw``.
    Adoptions are filtered to ``edition`` and have its ISBN corrections applied.
    """

    def parse_int_sql(name: str) -> str:
        return (
            rf"try_cast(regexp_extract(raw.{name}, r'\A *([0-9]{{1,9}}) *\z') AS INT)"
        )

    def build_select(schema: StructType, **overrides: str) -> str:
        columns = (
            f"CAST({overrides.get(field.name, field.name)} AS {field.dataType.simpleString()})"
            f" AS {field.name}"
            for field in schema
        )
        return f"SELECT {', '.join(columns)} FROM raw"

    students_masked, irc_masked = (
        f"raw.{name} <=> '{MASKED_COUNT_TEXT}'" for name in ("students", "irc_students")
    )
    students = (
        f"if({students_masked}, {MASKED_COUNT_VALUE}, {parse_int_sql('students')})"
    )
    irc_students = f"if({irc_masked} AND NOT {students_masked}, {MASKED_COUNT_VALUE}, {parse_int_sql('irc_students')})"
    enrolment_query = build_select(
        ENROLMENT_SCHEMA,
        students=students,
        irc_students=irc_students,
        quality_flag=f"if({students_masked}, '{STUDENTS_MASKED_FLAG}', if({irc_masked}, '{IRC_MASKED_FLAG}', NULL))",
        irc_unreadable=f"raw.irc_students IS NOT NULL AND {irc_students} IS NULL",
    )
    corrections = (
        f"if(isbn = {sql_string(old_isbn)}, {sql_string(new_isbn)}, NULL), "
        for old_isbn, new_isbn in edition.isbn_corrections.items()
    )
    isbn = f"coalesce({''.join(corrections)}isbn)"
    adoptions_query = build_select(
        ADOPTIONS_SCHEMA, grade=parse_int_sql("grade"), isbn=isbn
    )
    parent_code = f"coalesce(parent_code, if(kind = '{PRIVATE}', '{NO_PARENT}', NULL))"
    return {
        "schools": (
            "school_registry",
            build_select(SCHOOLS_SCHEMA, parent_code=parent_code),
        ),
        "adoptions": ("adoptions", f"{adoptions_query} WHERE edition = {edition.year}"),
        "enrolment": ("enrolment", f"{enrolment_query} WHERE {students} IS NOT NULL"),
        "listed_books": ("listed_books", "SELECT isbn FROM raw"),
    }
