"""Checks that each region has its own adoption file, based on file contents rather than names."""

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from aulario.functions.text import all_non_empty
from aulario.operators.joins import lookup_join
from aulario.schemas import SCHOOL_EDITION_KEY

# A region owns a file if it has more than this percentage of the file's rows for known schools.
FILE_OWNERSHIP_PERCENT = 90

DELIVERED = "delivered"


class IncompleteEditionWarning(UserWarning):
    """An edition has no adoption file for some regions in its registry."""


# By default, Python would show a repeated warning only for the first of several builds.
warnings.simplefilter("always", IncompleteEditionWarning, append=True)


def regional_files(schools: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Summarize adoption file coverage per ``edition`` and ``region`` in that year's registry.

    ``own_files`` counts the files the region owns, ``own_rows`` its rows in those files, and
    ``other_rows`` its rows in other files. ``status`` is ``delivered`` if the region owns a file,
    ``elsewhere`` if it only has rows in other files, and ``missing`` otherwise. A school registered
    in several regions is assigned to the one that sorts first.
    """
    registered_df = schools.filter(
        (col("school_year") == col("edition")) & all_non_empty("region")
    )
    school_regions_df = registered_df.groupBy(*SCHOOL_EDITION_KEY).agg(
        F.min("region").alias("region")
    )
    counts_df = adoptions.groupBy(*SCHOOL_EDITION_KEY, "source_file").agg(
        count("*").alias("rows")
    )
    matched_df = lookup_join(
        counts_df, school_regions_df, SCHOOL_EDITION_KEY, "inner"
    ).drop("school_code")
    zero_counts_df = registered_df.select("edition", "region", lit(0).alias("rows"))

    row_count, is_owner = col("rows"), col("own")
    # The window runs after aggregation, when each file has one row per region.
    file_total = F.sum(row_count).over(Window.partitionBy("edition", "source_file"))
    status = when(col("own_files") > 0, DELIVERED).when(
        col("other_rows") > 0, "elsewhere"
    )
    return (
        matched_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("edition", "source_file", "region")
        .agg(F.sum(row_count).alias("rows"))
        .withColumn("own", 100 * row_count > FILE_OWNERSHIP_PERCENT * file_total)
        .groupBy("edition", "region")
        .agg(
            count_if(is_owner).alias("own_files"),
            F.sum(when(is_owner, row_count).otherwise(0)).alias("own_rows"),
            F.sum(when(is_owner, 0).otherwise(row_count)).alias("other_rows"),
        )
        .withColumn("status", status.otherwise("missing"))
    )


def warn_of_missing_regions(schools: DataFrame, adoptions: DataFrame) -> None:
    """Emit a warning listing an edition's regions that have no adoption file of their own."""
    missing_df = regional_files(schools, adoptions).filter(col("status") != DELIVERED)
    if region_names := sorted(
        region for (region,) in missing_df.select("region").collect()
    ):
        message = (
            f"regions without an adoption file of their own: {', '.join(region_names)}"
        )
        warnings.warn(message, IncompleteEditionWarning, stacklevel=1)
