"""Parse and validate small CSV files from local offices, held as one file per row.

Each file is parsed, validated and exploded into rows without a shuffle. Files too large to fit
in a row are read by ``aulario.sources.deliveries``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from aulario.functions.csv_text import split_fields, split_records
from aulario.schemas import ENROLMENT_FIELDS, NO_PARENT, REGISTRY_HEADERS
from aulario.sources.layouts import (
    DATASET_FIELDS,
    MISSING_FIELD_POSITION,
    get_field_positions,
    get_header_error,
    get_column_name_error,
)
from aulario.sources.typed import cast_numeric_fields, parse_head_count

PREVIEW_RECORDS = 20

# The delivery metadata column that is propagated from a file to each of its rows.
METADATA_COLUMN_BY_DATASET = {
    "adoptions": "edition",
    "registry": "kind",
    "enrolment": "school_year",
}


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate each file's structure and return its ``status`` and short and long record counts.

    The status is the first of ``empty``, ``bad_width`` and ``long_record`` that applies, or
    ``ok``. Field values are not validated.
    """
    parsed_df = _parse_csv_body(files_df)
    width = size("header")

    def count_records(records: Column) -> Column:
        return coalesce(array_size(records), lit(0)).cast("long")

    return parsed_df.select(
        "file_name",
        "dataset",
        coalesce(_get_structure_error(), lit("ok")).alias("status"),
        count_records(col("records")).alias("records"),
        count_records(F.filter("records", lambda fields: size(fields) < width)).alias(
            "short_records"
        ),
        count_records(F.filter("records", lambda fields: size(fields) > width)).alias(
            "long_records"
        ),
    )


def parse_files(files_df: DataFrame, dataset: str) -> DataFrame:
    """Parse a dataset's files into typed rows, accepting or rejecting each file as a whole.

    An accepted file produces one row per record, with a null ``reason``. Empty fields are empty
    strings, and fields missing from a short record are null. A rejected file produces a single row
    whose ``reason`` is an error status from ``validate_files``, ``bad_header`` or ``bad_total``
    for enrolment, or the file's incoming ``fault`` value.

    Args:
        files_df: ``file_name`` and ``body`` columns, plus ``edition`` for adoption files, ``kind``
            for registry files or ``school_year`` for enrolment files.
        dataset: ``adoptions``, ``registry`` or ``enrolment``.
    """
    metadata_column = METADATA_COLUMN_BY_DATASET[dataset]
    null_string = lit(None).cast("string")
    missing_columns = {
        name: null_string for name in ("kind", "fault") if name not in files_df.columns
    }
    parsed_df = _parse_csv_body(
        files_df.withColumns({"dataset": lit(dataset), **missing_columns})
    )

    errors = [
        col("fault"),
        _get_structure_error(),
        get_column_name_error(col("dataset"), col("header")),
    ]
    if dataset == "enrolment":
        errors.append(_get_total_error())
    validated_df = parsed_df.withColumn("reason", coalesce(*errors))
    output_records = when(isnull("reason"), col("records")).otherwise(
        array(array(null_string))
    )
    records_df = validated_df.select(
        "file_name",
        metadata_column,
        "reason",
        "positions",
        explode(output_records).alias("fields"),
    )
    fields_df = records_df.select(
        "file_name",
        metadata_column,
        *_extract_fields(DATASET_FIELDS[dataset]),
        "reason"
    )
    return cast_numeric_fields(fields_df, dataset)


def preview_rows(files_df: DataFrame, max_records: int = PREVIEW_RECORDS) -> DataFrame:
    """Preview the school code and name in each registry file's first records, for any layout."""
    split_df = files_df.select("file_name", split_records(col("body")).alias("texts"))
    preview_df = split_df.withColumn("header", split_fields(get("texts", 0))).select(
        "file_name",
        "header",
        posexplode(F.slice("texts", 2, max_records)).alias("position", "text"),
    )

    def get_field_by_name(name: str) -> Column:
        position = array_position("header", REGISTRY_HEADERS[name]) - 1
        return get("fields", position.cast("int")).alias(name)

    return preview_df.withColumn("fields", split_fields(col("text"))).select(
        "file_name",
        (col("position") + 1).alias("record_no"),
        size("fields").alias("field_count"),
        get_field_by_name("school_code"),
        get_field_by_name("school_name"),
    )


def _parse_csv_body(files_df: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``header``, data ``records`` and field ``positions``."""
    split_df = files_df.withColumn(
        "lines", transform(split_records(col("body")), split_fields)
    )
    return (
        split_df.withColumns(
            {
                "header": get("lines", 0),
                "records": F.slice("lines", 2, array_size("lines")),
            }
        )
        .withColumn(
            "positions", get_field_positions(col("dataset"), col("kind"), col("header"))
        )
        .drop("body", "lines")
    )


def _get_structure_error() -> Column:
    has_long_record = exists("records", lambda fields: size(fields) > size("header"))
    return coalesce(
        get_header_error(col("dataset"), col("positions")),
        when(has_long_record, "long_record"),
    )


def _get_total_error() -> Column:
    total_index = ENROLMENT_FIELDS.index("students")
    has_invalid_total = exists(
        "records", lambda fields: parse_head_count(get(fields, total_index)).isNull()
    )
    return when(has_invalid_total, "bad_total")


def _extract_fields(names: Sequence[str]) -> list[Column]:
    positions = (get("positions", index) for index in range(len(names)))
    return [
        when(position == MISSING_FIELD_POSITION, NO_PARENT)
        .otherwise(get("fields", position))
        .alias(name)
        for name, position in zip(names, positions, strict=True)
    ]
