"""Maintain one current record per school and year by upserting late-arriving and revised files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from aulario.functions.text import not_null
from aulario.operators.joins import broadcast_if_small, semi_join, lookup_join
from aulario.operators.merging import replace_keys
from aulario.operators.ranking import max_per_key, min_per_key
from aulario.schemas import ENROLMENT_COLUMNS, SCHOOL_YEAR_KEY
from aulario.sources.scratch import materialize
from aulario.sources.warehouse import Warehouse

CURRENT = "current_enrolment"
VERSIONS = "enrolment_versions"

# The current record is the max by these columns: latest file, then tie-breakers. Nulls sort lowest.
_PRECEDENCE_COLUMNS = (
    "received_at",
    "source_file",
    "students",
    "irc_students",
    "quality_flag",
)


def get_earliest_source_files(
    enrolment: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Return the earliest received ``source_file`` for each ``school_year``."""
    files = _with_received_at(
        enrolment.select("school_year", "source_file").distinct(), source_files
    )
    earliest_files = min_per_key(files, ["school_year"], ["received_at", "source_file"])
    return earliest_files.drop("received_at")


def upsert_enrolment(
    warehouse: Warehouse, enrolment: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Upsert typed rows into the current enrolment table and return that table.

    Every distinct row is also stored in ``enrolment_versions``, and a school's current record is
    selected from all of its versions. This makes the upsert idempotent and independent of file
    order: a batch with no new rows is a no-op. A file missing from ``source_files`` is treated
    as the oldest.
    """
    with_school_code = enrolment.filter(not_null("school_code"))
    incoming = _with_received_at(
        with_school_code.select("source_file", *ENROLMENT_COLUMNS).distinct(),
        source_files,
    )
    if VERSIONS not in warehouse.tables:
        with warehouse.change() as txn:
            txn.create(VERSIONS, incoming.schema)
            current = _get_latest_records(txn.append(VERSIONS, incoming))
            txn.create(CURRENT, current.schema)
            return txn.append(CURRENT, current)

    new_versions = materialize(incoming.subtract(warehouse.read(VERSIONS)))
    if not new_versions.isEmpty():
        with warehouse.change() as txn:
            txn.append(VERSIONS, new_versions)
            affected_keys = new_versions.select(*SCHOOL_YEAR_KEY).distinct()
            versions = semi_join(
                txn.read(VERSIONS), affected_keys, SCHOOL_YEAR_KEY, salted=True
            )
            replace_keys(txn, CURRENT, affected_keys, _get_latest_records(versions))
    return warehouse.read(CURRENT)


def _with_received_at(df: DataFrame, source_files: DataFrame) -> DataFrame:
    arrival_times = broadcast_if_small(
        source_files.select("source_file", "received_at")
    )
    return lookup_join(df, arrival_times, ["source_file"])


def _get_latest_records(versions: DataFrame) -> DataFrame:
    order_cols = [name for name in _PRECEDENCE_COLUMNS if name != "source_file"]
    return (
        max_per_key(versions, [*SCHOOL_YEAR_KEY, "source_file"], order_cols)
        .groupBy(*SCHOOL_YEAR_KEY)
        .agg(
            F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
            count("*").alias("versions"),
        )
        .select("*", "winner.*")
        .select(*ENROLMENT_COLUMNS, "source_file", "versions")
    )
