"""Native Spark CSV scan, with checks for whether it can parse an input correctly.

The native reader is several times faster than regex-based parsing, but it cannot distinguish
missing fields from empty ones and handles stray quotes and bare carriage returns differently.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    coalesce,
    format_string,
    from_csv,
    lit,
    regexp_like,
    rtrim,
)

# Disable column pruning so that the parser detects lines with the wrong field count.
_CSV_READ_OPTIONS = {"escape": '"', "lineSep": "\n", "columnPruning": "false"}

_WELL_FORMED_FIELD_PATTERN = r'(?:"(?:[^"\r\x00]++|"")*+"|[^",\r\n\x00]*+)'


def has_well_formed_records(text: Column, widths: Column | range) -> Column:
    """Check that every record is correctly quoted and has a field count allowed by ``widths``."""
    comma_count = (
        f"{widths[0] - 1},{widths[-1] - 1}" if isinstance(widths, range) else widths - 1
    )
    pattern = rf"\A(?:{_WELL_FORMED_FIELD_PATTERN}(?:,{_WELL_FORMED_FIELD_PATTERN}){{%s}}+\r?(?:\n|\z))++\z"
    return regexp_like(text, format_string(pattern, lit(comma_count)))


def is_accepted_by_scan(line: Column, field_count: int) -> Column:
    """Check whether ``scan_records`` would accept a line, even if it is malformed."""
    schema = ", ".join(
        [*(f"field_{i} string" for i in range(field_count)), "dropped string"]
    )
    parsed = from_csv(
        line, schema, _CSV_READ_OPTIONS | {"columnNameOfCorruptRecord": "dropped"}
    )
    return line.contains(",") & parsed["dropped"].isNull()


def scan_records(
    reader: DataFrameReader,
    paths: Iterable[str],
    header: Sequence[str],
    partitions: Sequence[str],
) -> tuple[DataFrame, list[Column]]:
    """Read CSV files with a header row, dropping records with a different field count.

    Returns the DataFrame and its field expressions in header order.
    """
    # Reuse the header names if possible: Spark warns for each file whose header and schema differ.
    is_valid_header = len({name.lower() for name in header if name.isalpha()}) == len(
        header
    )
    column_names = (
        header if is_valid_header else [f"field_{i}" for i in range(len(header))]
    )
    reader.schema(
        ", ".join(f"`{name}` string" for name in [*column_names, *partitions])
    )
    df = reader.options(**_CSV_READ_OPTIONS, header=True, mode="DROPMALFORMED").csv(
        list(paths)
    )
    *fields, last_field = (coalesce(name, lit("")) for name in column_names)
    return df, [*fields, rtrim(last_field, lit("\r"))]
