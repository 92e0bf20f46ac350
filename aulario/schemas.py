"""Column names, table schemas and constants for the school open data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column name to source CSV header mappings for each dataset, in file order.
ADOPTION_HEADERS = {
    "school_code": "CODICESCUOLA",
    "grade": "ANNOCORSO",
    "section": "SEZIONEANNO",
    "level": "TIPOGRADOSCUOLA",
    "track": "COMBINAZIONE",
    "subject": "DISCIPLINA",
    "isbn": "CODICEISBN",
    "authors": "AUTORI",
    "title": "TITOLO",
    "subtitle": "SOTTOTITOLO",
    "volume": "VOLUME",
    "publisher": "EDITORE",
    "price": "PREZZO",
    "newly_adopted": "NUOVAADOZ",
    "to_buy": "DAACQUIST",
    "recommended": "CONSIGLIATO",
}
REGISTRY_HEADERS = {
    "school_year": "ANNOSCOLASTICO",
    "area": "AREAGEOGRAFICA",
    "region": "REGIONE",
    "province": "PROVINCIA",
    "parent_code": "CODICEISTITUTORIFERIMENTO",
    "school_code": "CODICESCUOLA",
    "school_name": "DENOMINAZIONESCUOLA",
    "address": "INDIRIZZOSCUOLA",
    "postcode": "CAPSCUOLA",
    "town_code": "CODICECOMUNESCUOLA",
    "town": "DESCRIZIONECOMUNE",
    "school_type": "DESCRIZIONETIPOLOGIAGRADOISTRUZIONESCUOLA",
    "email": "INDIRIZZOEMAILSCUOLA",
    "certified_email": "INDIRIZZOPECSCUOLA",
    "website": "SITOWEBSCUOLA",
}
ENROLMENT_HEADERS = {
    "school_code": "CODICESCUOLA",
    "students": "NUMEROSTUDENTI",
    "irc_students": "STUDENTIIRC",
}

# Optional registry columns, which can appear at any position in the header. They are not loaded.
OPTIONAL_REGISTRY_HEADERS = {
    "teaching_site": "SEDESCOLASTICA",
    "parent_name": "DENOMINAZIONEISTITUTORIFERIMENTO",
    "school_feature": "DESCRIZIONECARATTERISTICASCUOLA",
    "head_office": "INDICAZIONESEDEDIRETTIVO",
    "all_through_site": "INDICAZIONESEDEOMNICOMPRENSIVO",
}

# School kinds, the placeholder parent code for private schools, and primary school labels.
PUBLIC = "PUBBLICA"
PRIVATE = "PARITARIA"
NO_PARENT = "§"
PRIMARY_SCHOOL = "SCUOLA PRIMARIA"
PRIMARY_LEVEL = "EE"

# The privacy mask for small student counts, its imputed value, and the data quality flags.
MASKED_COUNT_TEXT = "<=3"
MASKED_COUNT_VALUE = 3
STUDENTS_MASKED_FLAG = "NUMEROSTUDENTI<=3"
IRC_MASKED_FLAG = "STUDENTIIRC<=3"
TEMPORAL_INCONSISTENCY_FLAG = "INCOERENZE TEMPORALI"

# Difference between consecutive school years, which are encoded as e.g. 202425 and 202526.
SCHOOL_YEAR_STEP = 101

ADOPTION_FIELDS = tuple(ADOPTION_HEADERS)
REGISTRY_FIELDS = tuple(REGISTRY_HEADERS)
ENROLMENT_FIELDS = tuple(ENROLMENT_HEADERS)
SCHOOL_COLUMNS = (*REGISTRY_FIELDS, "kind")
ENROLMENT_COLUMNS = ("school_year", *ENROLMENT_FIELDS, "quality_flag")

CLASS_KEY = ("school_code", "grade", "section", "track")
SCHOOL_YEAR_KEY = ("school_year", "school_code")
SCHOOL_EDITION_KEY = ("edition", "school_code")

_COLUMN_TYPES = {
    "edition": IntegerType(),
    "school_year": IntegerType(),
    "reissue_id": LongType(),
    "issued_at": TimestampType(),
    "received_at": TimestampType(),
    "payload": BinaryType(),
}


def _build_schema(names: Iterable[str], **types: DataType) -> StructType:
    types = _COLUMN_TYPES | types
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


# Raw tables in a data folder. Values are stored as published, so grades and counts are strings.
RAW_TABLE_SCHEMAS = {
    "adoptions": _build_schema(["source_file", "edition", *ADOPTION_FIELDS]),
    "adoption_reissues": _build_schema(
        ["reissue_id", "edition", "issued_at", "received_at", *ADOPTION_FIELDS]
    ),
    "school_registry": _build_schema(
        ["source_file", "edition", *SCHOOL_COLUMNS, *OPTIONAL_REGISTRY_HEADERS]
    ),
    "enrolment": _build_schema(["source_file", "school_year", *ENROLMENT_FIELDS]),
    "csv_files": _build_schema(
        ["file_name", "dataset", "edition", "kind", "school_year", "body"]
    ),
    "gzip_archives": _build_schema(["file_name", "edition", "payload"]),
    "source_files": _build_schema(["source_file", "dataset", "edition", "received_at"]),
    "listed_books": _build_schema(["isbn"]),
}

_GRADE_TYPES = {"grade": IntegerType()}
_COUNT_TYPES = {
    "students": LongType(),
    "irc_students": LongType(),
    "irc_unreadable": BooleanType(),
}

# Schemas for the typed tables of a built edition.
SCHOOLS_SCHEMA = _build_schema(["source_file", "edition", *SCHOOL_COLUMNS])
ADOPTIONS_SCHEMA = _build_schema(
    ["source_file", "edition", *ADOPTION_FIELDS], **_GRADE_TYPES
)
ENROLMENT_SCHEMA = _build_schema(
    ["source_file", *ENROLMENT_COLUMNS, "irc_unreadable"], **_COUNT_TYPES
)

# Schemas for the typed tables loaded from small local office files.
OFFICE_TABLE_SCHEMAS = {
    "schools": _build_schema(["file_name", *SCHOOL_COLUMNS]),
    "adoptions": _build_schema(
        ["file_name", "edition", *ADOPTION_FIELDS], **_GRADE_TYPES
    ),
    "enrolment": _build_schema(
        ["file_name", *ENROLMENT_COLUMNS, "irc_unreadable"], **_COUNT_TYPES
    ),
    "rejected_files": _build_schema(["file_name", "dataset", "reason"]),
}
