"""Publish an edition's tables and reports as a self-contained folder of plain Parquet files.

The highest-numbered file under ``catalog/`` lists the current objects with their schemas and
files. It is written last, which makes publication atomic. Its paths are relative, so the folder
can be copied anywhere and read with any Parquet reader.
"""

import json
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    to_json,
    xxhash64,
)

from aulario.enrolment.summaries import enrolment_summary, registry_coverage
from aulario.operators.spreading import run_concurrently
from aulario.reports.adoptions import (
    classes_per_school,
    listed_adoptions,
    listed_adoptions_with_parent,
    primary_adoptions,
)
from aulario.schemas import ADOPTION_FIELDS, ENROLMENT_COLUMNS, SCHOOL_COLUMNS
from aulario.sources.filesystem import FileSystem, exact_pattern

CATALOG = "catalog"
PUBLISHED_COLUMNS = {
    "schools": SCHOOL_COLUMNS,
    "adoptions": ADOPTION_FIELDS,
    "enrolment": ENROLMENT_COLUMNS,
}


def edition_reports(tables: dict[str, DataFrame], year: int) -> dict[str, DataFrame]:
    """Build an edition's reports, keyed by name. Enrolment reports need an ``enrolment`` table."""
    schools = tables["schools"]
    in_edition = col("edition") == year
    adoptions = tables["adoptions"].filter(in_edition)
    listed_report = listed_adoptions(adoptions, schools, tables["listed_books"], year)
    primary_report = primary_adoptions(adoptions, schools, year)
    reports = {
        "listed_adoptions": listed_report,
        "listed_adoptions_with_parent": listed_adoptions_with_parent(
            listed_report, schools.filter(in_edition)
        ),
        "primary_adoptions": primary_report,
        "classes_per_school": classes_per_school(primary_report),
    }
    if "enrolment" in tables:
        reports["enrolment_summary"] = enrolment_summary(tables["enrolment"], schools)
        reports["registry_coverage"] = registry_coverage(tables["enrolment"], schools)
    return reports


def publish(
    spark: SparkSession, tables: dict[str, DataFrame], year: int, folder: str
) -> None:
    """Write an edition's tables and reports, unless the inputs match the latest publication."""
    source_names = [
        name for name in (*PUBLISHED_COLUMNS, "listed_books") if name in tables
    ]
    checksums = run_concurrently(
        spark, lambda name: _checksum(tables[name]), source_names
    )
    fingerprint = {"edition": year, "checksums": checksums}
    latest = read_catalog(spark, folder)
    if fingerprint.items() <= latest.items():
        return

    outputs = {
        name: tables[name].select(*columns)
        for name, columns in PUBLISHED_COLUMNS.items()
        if name in tables
    } | edition_reports(tables, year)
    fs = FileSystem(spark, folder)
    target = fs.new_path(folder)
    run_concurrently(
        spark, lambda name: outputs[name].write.parquet(f"{target}/{name}"), outputs
    )
    entries = [
        {
            "name": name,
            "kind": "table" if name in PUBLISHED_COLUMNS else "report",
            "files": f"{PurePosixPath(target).name}/{name}/*.parquet",
            "columns": dict(df.dtypes),
        }
        for name, df in outputs.items()
    ]
    version = latest.get("number", 0) + 1
    catalog_json = json.dumps(
        fingerprint | {"number": version, "objects": entries}, indent=2
    )
    fs.write_at_once(f"{folder}/{CATALOG}/{version:010d}.json", catalog_json)


def read_catalog(spark: SparkSession, folder: str) -> dict:
    """Read the latest catalog, or return an empty dict if nothing has been published."""
    fs = FileSystem(spark, folder)
    catalogs = fs.entries(f"{folder}/{CATALOG}")
    return (
        json.loads(fs.read(f"{folder}/{CATALOG}/{catalogs[-1].name}"))
        if catalogs
        else {}
    )


def describe_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Count columns, rows and distinct schools per published object, reading only ``folder``."""

    def describe_entry(entry: dict) -> DataFrame:
        df = spark.read.parquet(f"{exact_pattern(folder)}/{entry['files']}")
        n_schools = (
            count_distinct("school_code") if "school_code" in df.columns else lit(None)
        )
        return df.agg(
            lit(entry["name"]).alias("object_name"),
            lit(entry["kind"]).alias("object_kind"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            n_schools.cast("long").alias("schools"),
        )

    return reduce(
        DataFrame.union, map(describe_entry, read_catalog(spark, folder)["objects"])
    )


def _checksum(df: DataFrame) -> str:
    """Sum the row hashes. Rows are serialized to JSON first because Spark's hashes skip nulls."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20)")
    return str(df.agg(F.sum(row_hash)).first()[0])
