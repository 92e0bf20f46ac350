"""Resolve field positions and validate CSV headers.

Fields are mapped by position. Header names are used only where they affect positions: to identify
the optional registry columns and to locate the parent code in private school files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    create_map,
    lit,
    size,
    transform,
    try_element_at,
    when,
)

from aulario.schemas import (
    ADOPTION_FIELDS,
    ENROLMENT_FIELDS,
    ENROLMENT_HEADERS,
    OPTIONAL_REGISTRY_HEADERS,
    PRIVATE,
    REGISTRY_FIELDS,
    REGISTRY_HEADERS,
)

DATASET_FIELDS = {
    "adoptions": ADOPTION_FIELDS,
    "registry": REGISTRY_FIELDS,
    "enrolment": ENROLMENT_FIELDS,
}

# Sentinel position for a missing parent code column, which is filled with the placeholder.
MISSING_FIELD_POSITION = -1


def get_field_positions(dataset: Column, kind: Column, header: Column) -> Column:
    """Return the zero-based position in the file of each dataset field, in schema order."""
    all_positions = transform(header, lambda _, position: position)
    optional_headers = list(OPTIONAL_REGISTRY_HEADERS.values())
    required_positions = F.filter(
        all_positions, lambda position: ~header[position].isin(optional_headers)
    )

    province_position, parent_position = (
        (array_position(header, REGISTRY_HEADERS[name]) - 1).cast("int")
        for name in ("province", "parent_code")
    )
    parent_after_province = concat(
        F.filter(
            required_positions,
            lambda position: (position <= province_position)
            & (position != parent_position),
        ),
        array(parent_position),
        F.filter(
            required_positions,
            lambda position: (position > province_position)
            & (position != parent_position),
        ),
    )
    return (
        when(dataset != "registry", all_positions)
        .when(
            (kind == PRIVATE) & (province_position != MISSING_FIELD_POSITION),
            parent_after_province,
        )
        .otherwise(required_positions)
    )


def get_header_error(dataset: Column, positions: Column) -> Column:
    """Return ``empty`` for a missing header, ``bad_width`` for a wrong field count, else null."""
    expected_widths = create_map(
        *(
            lit(item)
            for name, fields in DATASET_FIELDS.items()
            for item in (name, len(fields))
        )
    )
    has_expected_width = size(positions).eqNullSafe(
        try_element_at(expected_widths, dataset)
    )
    return when(positions.isNull(), "empty").when(~has_expected_width, "bad_width")


def get_column_name_error(dataset: Column, header: Column) -> Column:
    """Return ``bad_header`` if an enrolment file's two count columns are misnamed or misordered."""
    expected_headers = lit(
        [ENROLMENT_HEADERS["students"], ENROLMENT_HEADERS["irc_students"]]
    )
    return when(
        (dataset == "enrolment") & (F.slice(header, 2, 2) != expected_headers),
        "bad_header",
    )
