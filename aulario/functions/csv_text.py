"""Expressions for parsing CSV text stored in a string column.

``from_csv`` parses a single record with a fixed number of fields and cannot distinguish an empty
field from a missing one. These expressions distinguish the two, for any number of fields. They
follow RFC 4180: LF or CRLF line endings, quotes escaped by doubling, line breaks inside quotes,
no trimming, and no backslash escaping.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+[^,\r\n]*+'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = rf"\G(?:{_BYTE_ORDER_MARK})?+[\r\n]*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_VALUE_AND_COMMA = rf'\G"?((?<="){_QUOTED_TEXT}(?=",)|(?<!")[^,]*+)"?,'
_SIMPLY_QUOTED = r'\A(?:(?:"[^"]*+"|[^",]*+)(?:,|\z))*+\z'
_FIELD_AND_COMMA = rf'\G((?:"{_QUOTED_TEXT}")?+[^,]*+),'
_QUOTED_AND_REST = rf'(?s)\A(?:"({_QUOTED_TEXT})")?+(.*)'


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping a leading byte order mark and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values. Text after a closing quote is kept."""
    with_trailing_comma = concat(record, lit(","))

    def unquote(field: Column) -> Column:
        quoted, rest = (
            regexp_extract(field, _QUOTED_AND_REST, group) for group in (1, 2)
        )
        unescaped = concat(replace(quoted, lit('""'), lit('"')), rest)
        return when(field.startswith('"'), unescaped).otherwise(field)

    has_simple_quoting = record.rlike(_SIMPLY_QUOTED)
    return (
        when(~record.contains('"'), split(record, ","))
        .when(
            has_simple_quoting,
            regexp_extract_all(with_trailing_comma, lit(_VALUE_AND_COMMA), 1),
        )
        .otherwise(
            transform(
                regexp_extract_all(with_trailing_comma, lit(_FIELD_AND_COMMA)), unquote
            )
        )
    )


def first_record(text: Column) -> Column:
    """Return the first CSV record in the text, or null if there is none."""
    return nullif(regexp_extract(text, _RECORD, 1), lit(""))


def has_unclosed_quote(text: Column) -> Column:
    """Check for an unterminated quoted field. Only a quote at the start of a field opens one."""
    closed_field = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+[,\r\n]'
    return text.contains('"') & text.rlike(rf'\A(?:{closed_field})*+"{_QUOTED_TEXT}\z')
