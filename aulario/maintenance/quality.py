"""Validate, quarantine and deduplicate adoption rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from aulario.functions.parsing import is_valid_isbn, is_valid_price, parse_unsigned_int
from aulario.functions.text import all_non_empty, not_null
from aulario.operators.joins import anti_join, lookup_join, mark_matches
from aulario.operators.ranking import least_row
from aulario.registry.lookups import rename_year_to_edition
from aulario.schemas import CLASS_KEY, SCHOOL_EDITION_KEY
from aulario.sources.scratch import materialize
from aulario.sources.warehouse import Warehouse

CLEAN_TABLE = "clean_adoptions"
QUARANTINE_TABLE = "quarantined_adoptions"
DEDUPLICATED_TABLE = "deduplicated_adoptions"

OK = "ok"
DEDUP_KEY = ("edition", *CLASS_KEY, "isbn")
TIEBREAK_COLUMNS = ("title", "subject", "price")


def add_validation_verdict(adoptions: DataFrame, registry: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each row's first failed check, or ``ok``.

    Unregistered schools are found first, using only the key columns. There are far fewer of them
    than registered schools, so the wide rows can usually be validated without a shuffle.
    """
    schools = adoptions.select(*SCHOOL_EDITION_KEY).distinct()
    unknown_schools = materialize(
        anti_join(schools, rename_year_to_edition(registry), SCHOOL_EDITION_KEY)
    )
    verdict = (
        when(col("_unknown"), "unknown_school")
        .when(parse_unsigned_int(col("grade").cast("string")).isNull(), "bad_grade")
        .when(~is_valid_isbn("isbn"), "bad_isbn")
        .when(coalesce(trim("title"), lit("")) == "", "no_title")
        .when(~is_valid_price("price"), "bad_price")
        .otherwise(OK)
    )
    flagged_df = mark_matches(
        adoptions,
        unknown_schools,
        SCHOOL_EDITION_KEY,
        "_unknown",
        nulls_match=True,
        salted=True,
    )
    return flagged_df.withColumn("verdict", verdict).drop("_unknown")


def validate_adoptions(
    warehouse: Warehouse, adoptions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Write valid rows to the clean table and quarantine invalid rows with their ``verdict``.

    Both tables are written in one pass, overwriting the output of earlier runs. Returns the stored
    row counts by source file and verdict.
    """
    validated_df = add_validation_verdict(adoptions, registry)
    with warehouse.change() as txn:
        for table, schema in (
            (CLEAN_TABLE, adoptions.schema),
            (QUARANTINE_TABLE, validated_df.schema),
        ):
            txn.create(table, schema, exist_ok=True)
            txn.drop(table)
        txn.route(
            validated_df,
            when(col("verdict") == OK, CLEAN_TABLE).otherwise(QUARANTINE_TABLE),
        )
    return (
        warehouse.read(CLEAN_TABLE)
        .withColumn("verdict", lit(OK))
        .unionByName(warehouse.read(QUARANTINE_TABLE))
        .groupBy("source_file", "verdict")
        .agg(count("*").alias("row_count"))
    )


def drop_duplicate_adoptions(adoptions: DataFrame) -> DataFrame:
    """Deduplicate by class and book, counting the dropped duplicates in ``removed_rows``.

    Keeps the row that sorts first by title, subject and price. Rows with an incomplete key cannot
    be identified as duplicates and are all kept. Candidate duplicates are found by key hash first,
    so only those few wide rows are sorted.
    """
    has_complete_key = not_null(*DEDUP_KEY) & all_non_empty("school_code", "isbn")
    other_columns = [
        name
        for name in adoptions.columns
        if name not in (*DEDUP_KEY, *TIEBREAK_COLUMNS)
    ]
    hashed_df = adoptions.withColumn(
        "_key", when(has_complete_key, xxhash64(*DEDUP_KEY))
    )
    duplicate_keys = materialize(
        hashed_df.groupBy("_key").count().filter("count > 1").select("_key")
    )
    deduped_df = (
        lookup_join(hashed_df, duplicate_keys, ["_key"], "left_semi", salted=True)
        .withColumn("rest", struct(*other_columns))
        .groupBy(*DEDUP_KEY)
        .agg(
            least_row([*TIEBREAK_COLUMNS, "rest"]).alias("kept"),
            (count("*") - 1).alias("removed_rows"),
        )
        .select("*", "kept.*", "kept.rest.*")
        .select(*adoptions.columns, "removed_rows")
    )
    unique_df = lookup_join(
        hashed_df, duplicate_keys, ["_key"], "left_anti", salted=True
    ).drop("_key")
    return deduped_df.unionByName(unique_df.withColumn("removed_rows", lit(0)))


def dedupe_adoptions(warehouse: Warehouse, adoptions: DataFrame) -> DataFrame:
    """Save the deduplicated adoptions and return the row kept for each group of duplicates."""
    deduped_df = warehouse.save(DEDUPLICATED_TABLE, drop_duplicate_adoptions(adoptions))
    return deduped_df.filter(col("removed_rows") > 0).select(
        *DEDUP_KEY, *TIEBREAK_COLUMNS, "removed_rows"
    )
