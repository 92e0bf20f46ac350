"""Export the main report by region for local follow-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, nullif

from aulario.reports.adoptions import report_sort_order
from aulario.sources.exports import write_partitioned_export, read_export

UNKNOWN_REGION = "UNKNOWN"


def export_by_region(report: DataFrame, export_dir: str) -> DataFrame:
    """Write the report as CSV partitioned by region and sorted by descending class count.

    Overwrites any previous export. Returns per-region totals read back from the written files
    so the export can be verified.
    """
    region = coalesce(nullif("region", lit("")), lit(UNKNOWN_REGION))
    write_partitioned_export(
        report.withColumn("region", region), "region", report_sort_order(), export_dir
    )
    return (
        read_export(report.sparkSession, export_dir, report.schema)
        .groupBy("region")
        .agg(
            count("*").alias("report_rows"),
            count_distinct("school_code").alias("schools"),
            count_distinct("title").alias("titles"),
            F.sum("classes").alias("classes"),
        )
    )
