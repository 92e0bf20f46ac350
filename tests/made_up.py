"""Builders for small synthetic test tables. All schools, books and addresses are fictitious."""

import csv
import gzip
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from aulario.schemas import (
    ADOPTION_FIELDS,
    ADOPTION_HEADERS,
    OPTIONAL_REGISTRY_HEADERS,
    RAW_TABLE_SCHEMAS,
    REGISTRY_HEADERS,
)

CORRECT_ISBN = "9788842632900"
INCORRECT_ISBN = "9788867227990"
OTHER_LISTED_ISBN = "9788809971035"
LISTED_BOOKS = [
    {"isbn": isbn} for isbn in (CORRECT_ISBN, OTHER_LISTED_ISBN, "9788847239845")
]

START_TIME = datetime(2024, 9, 30, 23, 30, tzinfo=timezone.utc)

_COLUMN_DEFAULTS = {
    "source_file": "a.csv",
    "edition": 202425,
    "school_year": 202425,
    "kind": "PUBBLICA",
    "reissue_id": 1,
    "issued_at": START_TIME,
    "received_at": START_TIME,
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a raw table's schema. Missing columns get a default or null."""
    schema = to_arrow_schema(RAW_TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist([_COLUMN_DEFAULTS | row for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with a raw table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), RAW_TABLE_SCHEMAS[table_name]
    )


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def append_table_files(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append a Parquet file to each given table and create any other missing tables as empty."""
    for table_name in RAW_TABLE_SCHEMAS:
        table_dir = data_dir / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(table_name, tables.get(table_name, [])),
                table_dir / "_incoming",
            )
            (table_dir / "_incoming").rename(part_path)
    return str(data_dir)


def make_csv_text(rows: Iterable[Iterable], **dialect: object) -> str:
    """Serialize rows to CSV text."""
    buffer = io.StringIO()
    csv.writer(buffer, **({"lineterminator": "\n"} | dialect)).writerows(rows)
    return buffer.getvalue()


def make_adoption_fields(**overrides: str) -> list[str]:
    """Build a 16-field adoption record. Each field defaults to its name, or "1" for grade."""
    return [
        overrides.get(name, "1" if name == "grade" else name)
        for name in ADOPTION_FIELDS
    ]


def make_adoption_csv(*rows: Sequence[str], **dialect: object) -> str:
    """Serialize adoption rows to CSV text with a header."""
    return make_csv_text([ADOPTION_HEADERS.values(), *rows], **dialect)


def write_files(base_dir: Path, files: Mapping[str, str]) -> None:
    """Write each text to its relative path, compressing files whose names end in ``.gz``."""
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        content = text.encode()
        (base_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )


def write_delivery(input_dir: Path) -> Path:
    """Write input files for public school P1, its parent institute IC1 and private school P2."""

    def make_registry_csv(headers: Mapping[str, str], *school_codes: str) -> str:
        defaults = {"school_year": "202425", "parent_code": "IC1", "postcode": "00100"}
        schools = (defaults | {"school_code": code} for code in school_codes)
        rows = ([school.get(name, "") for name in headers] for school in schools)
        return make_csv_text([headers.values(), *rows])

    private_headers = {
        name: header
        for name, header in REGISTRY_HEADERS.items()
        if name != "parent_code"
    }
    retained_subject = "IRC O ATTIVITA ALTERNATIVE"
    enrolment_header = "CODICESCUOLA,NUMEROSTUDENTI,STUDENTIIRC\n"
    files = {
        "SCUANAGRAFESTAT.csv": make_registry_csv(
            OPTIONAL_REGISTRY_HEADERS | REGISTRY_HEADERS, "P1", "IC1"
        ),
        "SCUANAGRAFEPAR.csv.gz": make_registry_csv(private_headers, "P2"),
        "ALTNORD.csv.gz": make_adoption_csv(
            make_adoption_fields(
                school_code="P1", isbn=CORRECT_ISBN, subject=retained_subject
            ),
            make_adoption_fields(
                school_code="P1", isbn=INCORRECT_ISBN, subject=retained_subject
            ),
            make_adoption_fields(school_code="", subject=""),
        ),
        "ALT SUD+[1].csv": make_adoption_csv(
            make_adoption_fields(school_code="P2", isbn=CORRECT_ISBN)
        ),
        "ALTVUOTO.csv": make_adoption_csv(),
        "enrolment/school_year=202324/before.csv": enrolment_header
        + "P1,100,80\nP2,20,<=3\n",
        "enrolment/school_year=202425/after.csv": enrolment_header
        + "P1,100,50\nP2,n.d.,5\n",
        "notes.txt": "not a delivery",
    }
    write_files(input_dir, files)
    return input_dir
