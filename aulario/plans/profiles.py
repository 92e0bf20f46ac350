"""Column profiling per source file, to detect empty or misaligned fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from aulario.operators.ranking import most_frequent
from aulario.sources.layouts import DATASET_FIELDS


def profile_columns(df: DataFrame, dataset: str) -> DataFrame:
    """Compute null, empty and padded counts and value statistics per ``source_file`` and column.

    Values are counted first in a single scan, so skewed files and values are pre-aggregated
    before any shuffle.
    """
    strings_df = df.select(
        "source_file", *(col(name).cast("string") for name in DATASET_FIELDS[dataset])
    )
    unpivoted_df = strings_df.unpivot("source_file", None, "column_name", "value")
    value, count = col("value"), col("count")

    def count_when(condition: Column) -> Column:
        return when(condition, count).otherwise(0)

    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy(lit(dataset).alias("dataset"), "source_file", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(count_when(value.isNull())).alias("null_rows"),
            F.sum(count_when(value == "")).alias("empty_rows"),
            F.sum(count_when(value.startswith(" ") | value.endswith(" "))).alias(
                "padded_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent(value, count).alias("top_value"),
            F.max(count_when(value.isNotNull())).alias("top_rows"),
        )
    )
