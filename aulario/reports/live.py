"""Publish an edition as Parquet tables and report views that stay current without this library.

    <year>/schools/  adoptions/  enrolment/  listed_books/    plain Parquet, supports appends
    <year>/spark.sql  duckdb.sql                              table and report view definitions

Reports are not materialized. The views list the table files on every read, so appended Parquet
files are visible immediately, even in existing sessions. The scripts take the folder path as a
variable, so the folder can be copied anywhere.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from aulario.operators.spreading import run_concurrently
from aulario.reports.definitions import report_definitions
from aulario.schemas import (
    ADOPTIONS_SCHEMA,
    ENROLMENT_SCHEMA,
    RAW_TABLE_SCHEMAS,
    SCHOOLS_SCHEMA,
)
from aulario.sources.filesystem import FileSystem

LIVE_TABLES = {
    "schools": SCHOOLS_SCHEMA,
    "adoptions": ADOPTIONS_SCHEMA,
    "enrolment": ENROLMENT_SCHEMA,
    "listed_books": RAW_TABLE_SCHEMAS["listed_books"],
}

# Per engine: the statement that sets the folder variable, and the template for reading a table.
_ENGINES = {
    "spark": ("SET folder = /path/of/this/folder", "parquet.`${{folder}}/{table}`"),
    "duckdb": (
        "SET VARIABLE folder = '/path/of/this/folder'",
        "read_parquet(getvariable('folder') || '/{table}/*.parquet')",
    ),
}


def publish_live(
    spark: SparkSession, tables: dict[str, DataFrame], year: int, folder: str
) -> str:
    """Write an edition's typed tables and report definitions, and return the output folder.

    Publication is atomic: readers never see a partial edition.

    Raises:
        FileExistsError: The edition already exists and may contain rows from other writers.
    """
    fs = FileSystem(spark, folder)
    target_dir = f"{folder}/{year}"
    if fs.exists(target_dir):
        raise FileExistsError(
            f"{target_dir} is published already; append to its tables instead"
        )
    staging_dir = fs.new_path(folder, prefix="_draft-")
    table_names = [name for name in LIVE_TABLES if name in tables]

    def write_table(name: str) -> None:
        tables[name].to(LIVE_TABLES[name]).write.parquet(f"{staging_dir}/{name}")

    run_concurrently(spark, write_table, table_names)
    for engine in _ENGINES:
        fs.write(
            f"{staging_dir}/{engine}.sql", build_init_script(engine, table_names, year)
        )
    fs.rename(staging_dir, target_dir)
    return target_dir


def build_init_script(engine: str, tables: Collection[str], year: int) -> str:
    """Build the SQL script that creates the table and report views in ``spark`` or ``duckdb``."""
    set_folder_sql, read_template = _ENGINES[engine]
    queries = {
        table: f" SELECT * FROM {read_template.format(table=table)}" for table in tables
    }
    queries |= report_definitions(year, "enrolment" in tables)
    views = (
        f"CREATE OR REPLACE TEMP VIEW {name} AS{query};\n"
        for name, query in queries.items()
    )
    return "\n".join(
        [f"-- The tables and reports of {year}. First run: {set_folder_sql}\n", *views]
    )
