"""Point-in-time national counts of listed adoptions, as of each day a reissue was received."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, struct, zeroifnull

from aulario.functions.parsing import utc_day
from aulario.functions.text import not_null
from aulario.maintenance.reissues import LIST_VERSION, MERGED_COLUMNS, listed_rows
from aulario.operators.joins import lookup_join
from aulario.schemas import SCHOOL_EDITION_KEY


def replay_listed_counts(
    adoptions: DataFrame, reissues: DataFrame, listed_books: DataFrame
) -> DataFrame:
    """Count listed rows and adopting schools per edition, as of each UTC day of receipt.

    A school's list on a given day is the latest reissue received by then, or else its original
    list. Totals are running sums of per-school deltas, which avoids replaying each day separately.
    """
    initial_counts = (
        listed_rows(adoptions, listed_books)
        .groupBy(*SCHOOL_EDITION_KEY)
        .agg(count("*").alias("at_first"))
    )
    initial_count = zeroifnull("at_first")

    def build_metrics(listed_count: Column) -> dict[str, Column]:
        return {
            "listed_rows": listed_count,
            "adopting_schools": (listed_count > 0).cast("long"),
            "schools_gained": ((listed_count > 0) & (initial_count == 0)).cast("long"),
            "schools_lost": ((listed_count == 0) & (initial_count > 0)).cast("long"),
        }

    current = build_metrics(col("listed"))
    previous = build_metrics(coalesce("listed_before", initial_count))
    deltas = lookup_join(
        _daily_listed_counts(reissues, listed_books), initial_counts, SCHOOL_EDITION_KEY
    ).select(
        "edition",
        "known_on",
        *((current[name] - previous[name]).alias(name) for name in current)
    )
    # Baseline rows have a null date, so they sort before all deltas.
    baseline = initial_counts.select(
        "edition", lit(None).cast("date"), *build_metrics(initial_count).values()
    )
    running_window = Window.partitionBy("edition").orderBy("known_on")
    return (
        deltas.union(baseline)
        .groupBy("edition", "known_on")
        .agg(*(F.sum(F.sum(name)).over(running_window).alias(name) for name in current))
        .filter(not_null("known_on"))
    )


def _daily_listed_counts(reissues: DataFrame, listed_books: DataFrame) -> DataFrame:
    """Return end-of-day ``listed`` and prior ``listed_before`` counts per school and receipt day."""
    with_school = reissues.filter(not_null("school_code"))
    received = with_school.withColumn("known_on", utc_day("received_at"))
    list_key = [*SCHOOL_EDITION_KEY, *LIST_VERSION]
    new_listed_rows = (
        listed_rows(received.withColumn("given_isbn", col("isbn")), listed_books)
        .groupBy(*MERGED_COLUMNS, "given_isbn")
        .agg(F.min("known_on").alias("known_on"))
        .select(*list_key, "known_on", lit(1).alias("added"))
    )
    list_window = Window.partitionBy(*list_key).orderBy("known_on")
    school_window = Window.partitionBy(*SCHOOL_EDITION_KEY).orderBy("known_on")
    return (
        new_listed_rows.union(received.select(*list_key, "known_on", lit(0)))
        .groupBy(*list_key, "known_on")
        .agg(F.sum(F.sum("added")).over(list_window).alias("listed"))
        .groupBy(*SCHOOL_EDITION_KEY, "known_on")
        .agg(F.max(struct(*LIST_VERSION, "listed")).alias("newest"))
        .withColumn("listed", F.max("newest").over(school_window)["listed"])
        .withColumn("listed_before", lag("listed").over(school_window))
    )
