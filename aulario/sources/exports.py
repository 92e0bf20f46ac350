"""Export a report as CSV, partitioned by a column."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, md5, regexp_replace, substring, when
from pyspark.sql.types import StructType

from aulario.sources.filesystem import FileSystem, exact_pattern

# RFC 4180 CSV with a header. Whitespace is preserved; null and '' are written as empty fields.
CSV_EXPORT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_FOLDER_NAME_LENGTH = 60


@contextmanager
def next_export(spark: SparkSession, export_dir: str) -> Iterator[str]:
    """Yield a staging path and promote it to ``<export_dir>/current`` if the block succeeds.

    The previous export is archived under ``<export_dir>/_replaced``, which readers ignore, rather
    than deleted.
    """
    fs = FileSystem(spark, export_dir)
    run_id = uuid.uuid4().hex
    staging_dir = f"{export_dir}/_draft-{run_id}"
    current_dir = f"{export_dir}/current"
    yield staging_dir
    if fs.exists(current_dir):
        fs.make_folder(f"{export_dir}/_replaced")
        fs.rename(current_dir, f"{export_dir}/_replaced/{run_id}")
    fs.rename(staging_dir, current_dir)


def write_partitioned_export(
    report_df: DataFrame,
    column: str,
    sort_columns: Sequence[Column | str],
    export_dir: str,
) -> None:
    """Write a report to ``<export_dir>/current``, partitioned by a non-null column.

    A large partition is written by several tasks. Read its files in name order to get sorted rows.
    """
    partition_column = f"for_{column}"
    sorted_df = report_df.withColumn(
        partition_column, _sanitize_folder_name(col(column))
    ).orderBy(partition_column, *sort_columns)
    with next_export(report_df.sparkSession, export_dir) as staging_dir:
        sorted_df.write.partitionBy(partition_column).options(**CSV_EXPORT_OPTIONS).csv(
            staging_dir
        )


def read_export(spark: SparkSession, export_dir: str, schema: StructType) -> DataFrame:
    """Read the current export. Empty fields are read as null."""
    reader = spark.read.schema(schema).options(
        **CSV_EXPORT_OPTIONS, recursiveFileLookup=True
    )
    return reader.csv(exact_pattern(f"{export_dir}/current"), lineSep="\n")


def _sanitize_folder_name(value: Column) -> Column:
    """Return the value if it is a safe directory name, else a sanitized form with a hash suffix."""
    sanitized = regexp_replace(
        substring(value, 1, _MAX_FOLDER_NAME_LENGTH), "[^A-Za-z0-9-]", "_"
    )
    with_hash = concat_ws("_", sanitized, substring(md5(value), 1, 8))
    return when((sanitized == value) & (value != ""), value).otherwise(with_hash)
