"""Register the typed tables and their reports as SQL views in the Spark catalog.

Views are not materialised. They are resolved at query time, so they reflect the current rows of
the underlying tables regardless of the writer. Each folder has its own database, so multiple
editions can coexist.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aulario.editions import Edition
from aulario.functions.text import sql_string
from aulario.reports.definitions import report_definitions
from aulario.schemas import RAW_TABLE_SCHEMAS
from aulario.sources.catalog import use_database
from aulario.sources.filesystem import FileSystem
from aulario.sources.tables import DataFolder
from aulario.sources.typed import build_typed_table_queries
from aulario.sources.warehouse import Warehouse

# Maps each report to the measure column summed for its total.
MEASURES = {
    "listed_adoptions": "classes",
    "listed_adoptions_with_parent": "classes",
    "primary_adoptions": "classes",
    "classes_per_school": "class_count",
    "enrolment_summary": "opt_out",
    "registry_coverage": "row_count",
}


def serve_warehouse(warehouse: Warehouse, year: int) -> str:
    """Register a built edition's tables and report views in the warehouse database.

    Sets it as the current database and returns its name.
    """
    warehouse.register()
    reports = report_definitions(
        year, "enrolment" in warehouse.tables, warehouse.database
    )
    _create_views(warehouse.spark, warehouse.database, reports)
    return warehouse.database


def register_data_folder(data: DataFolder, edition: Edition) -> str:
    """Register a data folder's tables and an edition's report views in the folder's database.

    Sets it as the current database and returns its name.

    The raw tables (``raw_adoptions`` etc.) accept inserts. ``schools``, ``adoptions`` and
    ``enrolment`` are their typed views. The views read the table directories by path, because Spark
    caches a catalog table's file listing and would miss files added externally.
    """
    spark = data.spark
    database = use_database(data.spark, str(data.path))
    views = {}
    for name, (table, query) in build_typed_table_queries(edition).items():
        location = FileSystem(spark, str(data.path)).qualified(data.location(table))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.raw_{table} ({RAW_TABLE_SCHEMAS[table].toDDL()})"
            f" USING parquet LOCATION {sql_string(location)}"
        )
        views[name] = (
            f"WITH raw AS (SELECT * FROM parquet.`{location.replace('`', '``')}`) {query}"
        )
    _create_views(
        spark, database, views | report_definitions(edition.year, True, database)
    )
    return database


def view_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count and the sum of the measure column for each report view."""
    queries = (
        f"SELECT '{report}' AS view_name, count(*) AS row_count,"
        f" coalesce(sum(report.{measure}), 0) AS total FROM {database}.{report} report"
        for report, measure in MEASURES.items()
    )
    return spark.sql(" UNION ALL ".join(queries))


def _create_views(
    spark: SparkSession, database: str, queries: Mapping[str, str]
) -> None:
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
