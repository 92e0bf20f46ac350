"""Streaming jobs for reissued lists, handling late, duplicate, partial and out-of-order data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, unix_micros, when

from aulario.editions import EDITIONS
from aulario.functions.corrections import corrected_isbn
from aulario.functions.parsing import utc_day
from aulario.functions.text import all_non_empty, not_null
from aulario.maintenance.reissues import LIST_VERSION
from aulario.operators.joins import semi_join
from aulario.operators.merging import in_shards_of, replace_keys
from aulario.operators.ranking import max_per_key
from aulario.reports.adoptions import mark_listed
from aulario.schemas import SCHOOL_EDITION_KEY
from aulario.sources.warehouse import Change, Warehouse
from aulario.streaming.incremental import (
    TotalsTable,
    create_school_table,
    create_running_sum_stream,
)
from aulario.streaming.sink import TableStream

LATEST_REISSUES_TABLE = "latest_reissues"
REISSUE_ACTIVITY = TotalsTable(
    "reissue_activity",
    "edition int, issue_day date",
    ["lists", "deliveries", "late_lists"],
)

LATENESS_THRESHOLD = timedelta(hours=24)


def create_latest_reissue_tracker(
    warehouse: Warehouse, reissues: DataFrame, listed_books: DataFrame
) -> TableStream:
    """Create a stream that tracks each school's latest list, its book count and listed-book flag.

    Spark's state store deduplicates the books in each list, so each is counted only when first
    seen. Each micro-batch is merged with the stored lists, and the latest version per school and
    edition is upserted. Late-arriving books for a stored list are added to that list.
    """
    key_ddl = "edition int, school_code string, issued_at timestamp, reissue_id bigint"
    create_school_table(
        warehouse, LATEST_REISSUES_TABLE, f"{key_ddl}, books bigint, has_listed boolean"
    )
    list_keys = [*SCHOOL_EDITION_KEY, *LIST_VERSION]
    keys = [*list_keys, "isbn"]
    increments = reissues.filter(not_null("school_code")).select(
        *keys, lit(1).alias("rows")
    )

    def process_batch(txn: Change, counts: DataFrame, _batch_id: int) -> None:
        new_books = counts.filter(col("rows_before") == 0)
        affected_schools = new_books.select(*SCHOOL_EDITION_KEY).distinct()
        corrected_books = new_books.withColumn("isbn", corrected_isbn(EDITIONS))
        deltas = mark_listed(corrected_books, listed_books).select(
            *list_keys,
            when(all_non_empty("isbn"), 1).otherwise(0).alias("books"),
            col("listed").alias("has_listed"),
        )
        partitioning = txn.partitioning(LATEST_REISSUES_TABLE)
        existing_df = in_shards_of(
            affected_schools, partitioning, txn.scan(LATEST_REISSUES_TABLE)
        )
        merged_lists = (
            semi_join(
                existing_df.select(deltas.columns), affected_schools, SCHOOL_EDITION_KEY
            )
            .union(deltas)
            .groupBy(*list_keys)
            .agg(
                F.sum("books").alias("books"), bool_or("has_listed").alias("has_listed")
            )
        )
        latest_lists = max_per_key(
            merged_lists, SCHOOL_EDITION_KEY, [*LIST_VERSION, "books", "has_listed"]
        )
        replace_keys(txn, LATEST_REISSUES_TABLE, affected_schools, latest_lists)

    return create_running_sum_stream(
        "latest_reissues", increments, keys, warehouse, process_batch
    )


def create_reissue_activity_monitor(
    warehouse: Warehouse,
    reissues: DataFrame,
    lateness_threshold: timedelta = LATENESS_THRESHOLD,
) -> TableStream:
    """Create a stream that counts lists, deliveries and late lists per UTC issue date.

    Each row is exploded into up to three facts: the list exists, it was delivered at a given time,
    and it arrived on time. Each fact is counted only when first seen. A list counts as late until
    an on-time delivery is seen, so processing one after a late delivery corrects the count.
    """
    REISSUE_ACTIVITY.create(warehouse)
    is_on_time = unix_micros("received_at") - unix_micros("issued_at") <= (
        lateness_threshold // timedelta(microseconds=1)
    )
    fact_types = array(lit("list"), lit("delivery"), when(is_on_time, "on time"))
    facts = reissues.withColumn("fact", explode(fact_types)).select(
        "edition",
        *LIST_VERSION,
        "fact",
        when(col("fact") == "delivery", col("received_at")).alias("received_at"),
    )

    def process_batch(txn: Change, counts: DataFrame, _batch_id: int) -> None:
        new_facts = counts.filter(col("rows_before") == 0)
        lists, deliveries, on_time_lists = (
            col("fact").eqNullSafe(fact).cast("long")
            for fact in ("list", "delivery", "on time")
        )
        deltas = new_facts.select(
            "edition",
            utc_day("issued_at").alias("issue_day"),
            lists.alias("lists"),
            deliveries.alias("deliveries"),
            (lists - on_time_lists).alias("late_lists"),
        )
        REISSUE_ACTIVITY.add(txn, deltas)

    increments = facts.withColumn("rows", lit(1))
    return create_running_sum_stream(
        "reissue_activity", increments, facts.columns, warehouse, process_batch
    )
