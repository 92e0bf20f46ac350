"""Ingestion of delivered CSV files into the data folder that the analyses read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit

from aulario.editions import LISTED_ISBNS, Edition
from aulario.schemas import RAW_TABLE_SCHEMAS
from aulario.sources.deliveries import (
    CsvOptions,
    find_deliveries,
    malformed_files_reported,
    read_deliveries,
    union_sources,
)
from aulario.sources.tables import DataFolder, create_literal_df
from aulario.sources.typed import cast_numeric_fields

DATASET_TABLES = {
    "adoptions": "adoptions",
    "registry": "school_registry",
    "enrolment": "enrolment",
}

_FILE_KEY = ["dataset", "source_file"]


def import_deliveries(
    spark: SparkSession,
    edition: Edition,
    input_dir: str,
    data_dir: str,
    options: CsvOptions = CsvOptions(),
) -> None:
    """Append an edition's files to a data folder's raw tables without applying corrections.

    Missing tables are created. Files that already have rows for their year are skipped, so the
    import is safe to rerun after a failure or when more files arrive.
    """
    data = DataFolder(spark, data_dir)
    for table, schema in RAW_TABLE_SCHEMAS.items():
        rows = zip(LISTED_ISBNS) if table == "listed_books" else []
        create_literal_df(spark, rows, schema).write.mode("ignore").parquet(
            data.location(table)
        )

    deliveries = {
        (
            file.dataset,
            file.source_file,
            file.kind,
            file.school_year or edition.year,
        ): file
        for file in find_deliveries(spark, input_dir)
    }
    imported_df = _get_row_sources(data)
    delivered_df = create_literal_df(spark, deliveries, imported_df.schema)
    pending = [
        deliveries[tuple(key)] for key in delivered_df.subtract(imported_df).collect()
    ]

    def append_to_table(table: str, df: DataFrame) -> None:
        output_df = df.withColumn("edition", lit(edition.year)).to(
            RAW_TABLE_SCHEMAS[table]
        )
        output_df.write.mode("append").parquet(data.location(table))

    with malformed_files_reported():
        for dataset, rows in read_deliveries(spark, pending, options).items():
            raw_df = (
                cast_numeric_fields(rows, dataset) if dataset == "registry" else rows
            )
            append_to_table(DATASET_TABLES[dataset], raw_df)
    unrecorded_df = delivered_df.dropDuplicates(["source_file"]).join(
        data.raw("source_files"), "source_file", "left_anti"
    )
    append_to_table(
        "source_files", unrecorded_df.withColumn("received_at", current_timestamp())
    )


def rows_per_source(data: DataFolder) -> DataFrame:
    """Return each source file's ``row_count`` and whether it is ``recorded`` in ``source_files``.

    Files that were received but produced no rows have a count of zero.
    """
    counts_df = (
        _get_row_sources(data).groupBy(*_FILE_KEY).agg(count("*").alias("row_count"))
    )
    received_df = data.raw("source_files").select(
        *_FILE_KEY, lit(True).alias("recorded")
    )
    return received_df.join(counts_df, _FILE_KEY, "full").fillna(
        {"recorded": False, "row_count": 0}
    )


def _get_row_sources(data: DataFolder) -> DataFrame:
    return union_sources(
        data.raw(table).select(
            lit(dataset).alias("dataset"),
            "source_file",
            (col("kind") if dataset == "registry" else lit(None)).alias("kind"),
            col("school_year" if dataset == "enrolment" else "edition").alias("year"),
        )
        for dataset, table in DATASET_TABLES.items()
    )
