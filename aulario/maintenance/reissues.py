"""Apply the lists that schools reissue after the regional files are published.

A reissue is a full snapshot of a school's list for an edition. The latest one, by ``issued_at``
and then ``reissue_id``, supersedes all earlier versions, even with late or duplicate deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from aulario.editions import EDITIONS
from aulario.functions.corrections import corrected_isbn
from aulario.functions.parsing import parse_unsigned_int
from aulario.functions.text import not_null
from aulario.operators.joins import semi_join, anti_join, lookup_join
from aulario.operators.merging import replace_keys
from aulario.operators.ranking import max_per_key
from aulario.reports.adoptions import filter_isbns
from aulario.schemas import ADOPTION_FIELDS, SCHOOL_EDITION_KEY
from aulario.sources.scratch import materialize
from aulario.sources.typed import cast_adoptions
from aulario.sources.warehouse import Warehouse

LISTED_COUNTS = "listed_counts"
MERGED_LISTS = "merged_lists"
LIST_VERSION = ("issued_at", "reissue_id")
MERGED_COLUMNS = ("edition", *LIST_VERSION, *ADOPTION_FIELDS)

_COUNT_KEY = (*SCHOOL_EDITION_KEY, "title")


def get_latest_lists(reissues: DataFrame) -> DataFrame:
    """Return the distinct rows of each school's latest reissue."""
    with_school = reissues.filter(not_null("school_code")).select(*MERGED_COLUMNS)
    versions = with_school.select(*SCHOOL_EDITION_KEY, *LIST_VERSION).distinct()
    latest = max_per_key(versions, SCHOOL_EDITION_KEY, LIST_VERSION)
    return lookup_join(
        with_school, latest, latest.columns, "left_semi", salted=True
    ).distinct()


def with_null_version(adoptions: DataFrame) -> DataFrame:
    """Add null version columns so that adoptions match the schema of the merge target."""
    null_version = {
        "issued_at": lit(None).cast("timestamp"),
        "reissue_id": lit(None).cast("long"),
    }
    return adoptions.withColumns(null_version).select(*MERGED_COLUMNS)


def merge_reissues(warehouse: Warehouse, reissues: DataFrame) -> None:
    """Atomically upsert schools' lists into the stored adoptions.

    Previously merged reissues are ranked with the incoming ones, so a stale late-arriving list is
    ignored, a list may be split across merges, and a repeated merge writes nothing. Only the
    partitions of changed schools are rewritten. Tables without a ``reissue_id`` column, such as
    that of a built edition, are delegated to ``merge_whole_lists``.
    """
    if "reissue_id" not in warehouse.read("adoptions").columns:
        merge_whole_lists(warehouse, reissues)
        return
    already_merged = warehouse.read("adoptions").filter(not_null("reissue_id"))
    existing = semi_join(already_merged, reissues, SCHOOL_EDITION_KEY)
    latest = materialize(
        get_latest_lists(existing.unionByName(reissues.select(*MERGED_COLUMNS)))
    )
    changed_keys = materialize(
        latest.subtract(already_merged).select(*SCHOOL_EDITION_KEY).distinct()
    )
    if not changed_keys.isEmpty():
        with warehouse.change() as txn:
            updates = lookup_join(
                latest, changed_keys, SCHOOL_EDITION_KEY, "left_semi", salted=True
            )
            replace_keys(txn, "adoptions", changed_keys, updates)


def merge_whole_lists(warehouse: Warehouse, reissues: DataFrame) -> None:
    """Atomically merge reissues into adoptions that may have been cast, corrected or pruned.

    Such rows no longer identify their source list, so ``merged_lists`` tracks each school's version
    and row count. A list replaces an older version, or the same version with fewer rows. A built
    edition accepts only its own lists, which are cast and corrected like its other rows.
    """
    target = warehouse.read("adoptions")
    built_edition = warehouse.properties.get("edition")
    applicable = (
        reissues.filter(col("edition") == built_edition) if built_edition else reissues
    )
    latest_lists = materialize(get_latest_lists(applicable))
    incoming = latest_lists.groupBy(*SCHOOL_EDITION_KEY, *LIST_VERSION).agg(
        count("*").alias("rows")
    )
    merged = (
        warehouse.read(MERGED_LISTS)
        if MERGED_LISTS in warehouse.tables
        else incoming.limit(0)
    )
    latest_versions = max_per_key(
        merged.union(incoming), SCHOOL_EDITION_KEY, [*LIST_VERSION, "rows"]
    )
    new_versions = materialize(latest_versions.subtract(merged))
    if new_versions.isEmpty():
        return

    changed_keys = new_versions.select(*SCHOOL_EDITION_KEY)
    updates = lookup_join(
        latest_lists, changed_keys, SCHOOL_EDITION_KEY, "left_semi", salted=True
    )
    if ("grade", "int") in target.dtypes:
        updates = cast_adoptions(updates)
    if built_edition:
        updates = updates.withColumn("isbn", corrected_isbn(EDITIONS))
    with warehouse.change() as txn:
        aligned = target.limit(0).unionByName(updates, allowMissingColumns=True)
        replace_keys(txn, "adoptions", changed_keys, aligned)
        txn.create(MERGED_LISTS, new_versions.schema, exist_ok=True)
        replace_keys(txn, MERGED_LISTS, changed_keys, new_versions)


def count_listed(adoptions: DataFrame, listed_books: DataFrame) -> DataFrame:
    """Count ``listed_rows`` per edition, school and title from uncorrected adoptions."""
    by_title = listed_rows(adoptions, listed_books).groupBy(*_COUNT_KEY)
    return by_title.agg(count("*").alias("listed_rows"))


def refresh_listed_counts(
    warehouse: Warehouse, reissues: DataFrame, listed_books: DataFrame
) -> DataFrame:
    """Refresh the stored counts from all reissues received so far, without reading the adoptions.

    Returns the changed counts, each marked ``inserted``, ``updated`` or ``deleted``. The changes
    are applied atomically.
    """
    before = semi_join(warehouse.read(LISTED_COUNTS), reissues, SCHOOL_EDITION_KEY)
    after = count_listed(get_latest_lists(reissues), listed_books)
    action = (
        when(col("rows_before") == 0, "inserted")
        .when(col("rows_after") == 0, "deleted")
        .otherwise("updated")
    )
    changes = materialize(
        before.withColumnRenamed("listed_rows", "rows_before")
        .unionByName(
            after.withColumnRenamed("listed_rows", "rows_after"),
            allowMissingColumns=True,
        )
        .groupBy(*_COUNT_KEY)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            )
        )
        .filter(col("rows_before") != col("rows_after"))
        .withColumn("action", action)
    )
    if not changes.isEmpty():
        counts = changes.withColumnRenamed("rows_after", "listed_rows").filter(
            "listed_rows > 0"
        )
        with warehouse.change() as txn:
            replace_keys(txn, LISTED_COUNTS, changes.select(*_COUNT_KEY), counts)
    return changes


def current_listed_classes(
    adoptions: DataFrame, reissues: DataFrame, listed_books: DataFrame
) -> DataFrame:
    """Count the distinct classes that adopt a listed book in each school's latest list.

    The main report counts rows as originally published. Here each class counts once, even with
    several listed books or duplicate rows, and grades are normalised so that ``1`` equals ``01``.
    Expects uncorrected adoptions.
    """
    original_rows = listed_rows(with_null_version(adoptions), listed_books)
    not_reissued = anti_join(original_rows, reissues, SCHOOL_EDITION_KEY, salted=True)
    grade = coalesce(parse_unsigned_int("grade").cast("string"), "grade")
    return (
        not_reissued.unionByName(listed_rows(get_latest_lists(reissues), listed_books))
        .groupBy(*SCHOOL_EDITION_KEY)
        .agg(
            count_distinct(struct(grade, "section", "track")).alias("classes"),
            bool_or(not_null("reissue_id")).alias("reissued"),
        )
    )


def listed_rows(adoptions: DataFrame, listed_books: DataFrame) -> DataFrame:
    """Return the rows that have a school code and whose corrected ISBN is listed."""
    with_school = adoptions.filter(not_null("school_code"))
    return filter_isbns(
        with_school.withColumn("isbn", corrected_isbn(EDITIONS)), listed_books
    )
