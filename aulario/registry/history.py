"""Versioned school history (SCD Type 2) and a directory of each school's latest record."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from aulario.functions.text import not_null
from aulario.operators.ranking import min_per_key
from aulario.registry.lookups import school_attributes
from aulario.schemas import SCHOOL_YEAR_KEY, SCHOOL_YEAR_STEP
from aulario.sources.warehouse import Warehouse

VERSIONED_COLUMNS = ("school_name", "school_type", "parent_code", "address", "town")
DIRECTORY = "school_directory"
DIRECTORY_RECORD = (
    "school_name",
    "school_type",
    "parent_code",
    "town",
    "province",
    "region",
    "email",
    "kind",
)

_APPLIED_EDITION = "edition of the school directory"


def build_registry_history(registry: DataFrame) -> DataFrame:
    """Return the numbered versions of each school, each with its first and last year.

    A version ends when the school's name, type, institute or address changes, or when a year is
    missing from the registry.
    """
    school_window = Window.partitionBy("school_code").orderBy("school_year")
    attributes = struct(*VERSIONED_COLUMNS)
    is_same_version = (lag(attributes).over(school_window) == attributes) & (
        lag("school_year").over(school_window).cast("long") + SCHOOL_YEAR_STEP
        == col("school_year")
    )
    return (
        school_attributes(registry, VERSIONED_COLUMNS)
        .withColumn("starts", ~is_same_version.eqNullSafe(True))
        .withColumn("version", count_if("starts").over(school_window).cast("int"))
        .groupBy("school_code", "version", *VERSIONED_COLUMNS)
        .agg(
            F.min("school_year").alias("first_year"),
            F.max("school_year").alias("last_year"),
        )
        .select("school_code", "version", "first_year", "last_year", *VERSIONED_COLUMNS)
    )


def get_latest_records(registry: DataFrame) -> DataFrame:
    """Return each school's record from its latest registered year."""
    valid_df = registry.filter(not_null(*SCHOOL_YEAR_KEY)).withColumn(
        "age", -col("school_year").cast("long")
    )
    latest_df = min_per_key(
        valid_df, ["school_code"], ["age", "school_year", *DIRECTORY_RECORD]
    )
    return latest_df.drop("age")


def upsert_directory(
    warehouse: Warehouse, registry: DataFrame, edition: int
) -> DataFrame:
    """Upsert an edition's registry into the directory table (created if missing) and return it.

    A new record replaces the existing one in full, and schools are never deleted. ``action`` holds
    the outcome of the last upsert: ``inserted``, ``updated``, ``unchanged``, or ``kept`` for schools
    absent from the incoming registry. This is a no-op unless the edition is newer than the last
    one applied.
    """
    if edition > warehouse.properties.get(_APPLIED_EDITION, 0):
        records_df = get_latest_records(registry).withColumn("action", lit("inserted"))
        if DIRECTORY in warehouse.tables:
            records_df = _merge_directory(warehouse.read(DIRECTORY), records_df)
        with warehouse.change() as txn:
            txn.create(DIRECTORY, records_df.schema, exist_ok=True)
            txn.replace(DIRECTORY, records_df)
            txn.properties[_APPLIED_EDITION] = edition
    return warehouse.read(DIRECTORY)


def _merge_directory(directory_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        entry = struct("school_year", struct(*DIRECTORY_RECORD).alias("record"))
        return df.select("school_code", entry.alias(alias))

    joined_df = pack_as_struct(directory_df, "old").join(
        pack_as_struct(incoming_df, "new"), "school_code", "full"
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(col("old.record") == col("new.record"), "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumn("final", coalesce("new", "old")).select(
        "school_code", "final.school_year", "final.record.*", action.alias("action")
    )
