"""Streaming jobs for adoption files and adoption rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from aulario.editions import EDITIONS
from aulario.functions.corrections import corrected_isbn
from aulario.functions.text import not_null
from aulario.operators.joins import lookup_join
from aulario.operators.spreading import ensure_min_parallelism
from aulario.plans.file_loads import add_files, create_load_tables
from aulario.registry.lookups import rename_year_to_edition, school_regions
from aulario.reports.adoptions import filter_isbns
from aulario.schemas import SCHOOL_EDITION_KEY
from aulario.sources.scratch import materialize
from aulario.sources.warehouse import Change, Warehouse
from aulario.streaming.incremental import TotalsTable, create_running_sum_stream
from aulario.streaming.sink import TableStream

LISTED_BY_REGION = TotalsTable(
    "listed_by_region",
    "edition int, region string, isbn string",
    ["listed_rows", "schools"],
)


def create_adoption_file_loader(warehouse: Warehouse, files: DataFrame) -> TableStream:
    """Create a stream that appends files to ``adoptions`` (corrected) or ``rejected_files``."""
    adoption_files = files.filter(col("dataset") == "adoptions")
    with warehouse.change() as txn:
        create_load_tables(txn, "adoptions")

    def process_batch(txn: Change, batch_df: DataFrame, _batch_id: int) -> None:
        add_files(
            txn, ensure_min_parallelism(batch_df, "file_name"), "adoptions", EDITIONS
        )

    return TableStream("adoption_files", adoption_files, warehouse, process_batch)


def listed_adoption_counter(
    warehouse: Warehouse,
    adoptions: DataFrame,
    schools: DataFrame,
    listed_books: DataFrame,
) -> TableStream:
    """Create a stream that maintains row and school counts per listed book, edition and region.

    The stream counts rows per school and book. Each count's delta is added to the regional totals,
    and the school count is incremented whenever the previous count was zero. The registry is read
    once per stream start.
    """
    LISTED_BY_REGION.create(warehouse)
    keys = [*SCHOOL_EDITION_KEY, "isbn"]
    listed_adoptions = filter_isbns(
        adoptions.withColumn("isbn", corrected_isbn(EDITIONS)), listed_books
    )
    regions = materialize(rename_year_to_edition(school_regions(schools)))

    def process_batch(txn: Change, counts: DataFrame, _batch_id: int) -> None:
        is_new_school = (col("rows_before") == 0) & not_null("school_code")
        deltas = {
            "listed_rows": col("rows") - col("rows_before"),
            "schools": is_new_school.cast("long"),
        }
        counts_with_region = lookup_join(counts, regions, SCHOOL_EDITION_KEY)
        LISTED_BY_REGION.add(txn, counts_with_region.withColumns(deltas))

    increments = listed_adoptions.select(*keys, lit(1).alias("rows"))
    return create_running_sum_stream(
        "listed_adoptions", increments, keys, warehouse, process_batch
    )
