"""Streaming jobs for enrolment data: anomaly alerts and registry coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, inline, lit, struct, when

from aulario.enrolment.anomalies import (
    DEFAULT_RULE,
    JumpRule,
    filter_to_cohort,
    add_previous_observation,
    filter_valid_observations,
)
from aulario.functions.text import not_null
from aulario.operators.merging import replace_keys
from aulario.registry.lookups import filter_years
from aulario.schemas import SCHOOL_YEAR_KEY
from aulario.sources.scratch import Snapshot, materialize
from aulario.sources.typed import clean_enrolment
from aulario.sources.warehouse import Change, Warehouse
from aulario.streaming.incremental import (
    TotalsTable,
    create_school_table,
    create_running_sum_stream,
)
from aulario.streaming.sink import TableStream

JUMP_ALERTS_TABLE = "jump_alerts"
COVERAGE_BY_YEAR = TotalsTable(
    "coverage_by_year",
    "school_year int",
    ["matched_rows", "unmatched_rows", "unmatched_schools"],
)


def jump_alerter(
    warehouse: Warehouse,
    enrolment: DataFrame,
    schools: DataFrame,
    rule: JumpRule = DEFAULT_RULE,
) -> TableStream:
    """Create a stream that maintains an alert for each school with a jump in its IRC share.

    Spark's state store holds each school's distinct observations. A late row is merged into that
    history and can introduce or eliminate a jump. Each micro-batch therefore re-evaluates only the
    affected schools and deletes the alerts of those that no longer have a jump.
    """
    schema_ddl = (
        "school_code string, observations bigint, jumps bigint, last_jump_year int"
    )
    create_school_table(warehouse, JUMP_ALERTS_TABLE, schema_ddl)
    registry_keys = filter_years(schools, rule.cohort_years).select(*SCHOOL_YEAR_KEY)
    cohort = materialize(registry_keys.distinct())

    def process_batch(txn: Change, batch_df: DataFrame, _batch_id: int) -> None:
        snapshot = Snapshot(batch_df, warehouse.spark)
        histories = filter_to_cohort(snapshot.rows, cohort, rule)
        alerts = (
            add_previous_observation(
                histories.select("school_code", "observations", inline("history"))
            )
            .filter(rule.jumps())
            .groupBy("school_code", "observations")
            .agg(
                count("*").alias("jumps"), F.max("school_year").alias("last_jump_year")
            )
        )
        replace_keys(
            txn, JUMP_ALERTS_TABLE, snapshot.rows.select("school_code"), alerts
        )
        snapshot.discard()

    history = collect_set(struct("school_year", "students", "irc_students")).alias(
        "history"
    )
    by_school = filter_valid_observations(clean_enrolment(enrolment)).groupBy(
        "school_code"
    )
    school_states = by_school.agg(count("*").alias("observations"), history)
    return TableStream("jump_alerts", school_states, warehouse, process_batch)


def create_coverage_monitor(
    warehouse: Warehouse, enrolment: DataFrame, registry: DataFrame
) -> TableStream:
    """Create a stream that counts enrolment rows with and without a registry match, per year.

    A stream-stream outer join would require a watermark. Instead, both streams feed one aggregate
    per school and year, so even a registry row that arrives years late reclassifies unmatched rows
    as matched.
    """
    COVERAGE_BY_YEAR.create(warehouse)
    enrolment_increments = enrolment.select(
        *SCHOOL_YEAR_KEY, lit(1).alias("rows"), lit(0).alias("records")
    )
    registry_increments = registry.filter(not_null(*SCHOOL_YEAR_KEY)).select(
        *SCHOOL_YEAR_KEY, lit(0), lit(1)
    )

    def compute_coverage(
        enrolment_count: Column, registry_count: Column
    ) -> dict[str, Column]:
        is_unmatched = (enrolment_count > 0) & (registry_count == 0)
        return {
            "matched_rows": when(is_unmatched, 0).otherwise(enrolment_count),
            "unmatched_rows": when(is_unmatched, enrolment_count).otherwise(0),
            "unmatched_schools": (is_unmatched & not_null("school_code")).cast("long"),
        }

    def process_batch(txn: Change, counts: DataFrame, _batch_id: int) -> None:
        current = compute_coverage(col("rows"), col("records"))
        previous = compute_coverage(col("rows_before"), col("records_before"))
        deltas = {name: current[name] - previous[name] for name in current}
        COVERAGE_BY_YEAR.add(txn, counts.filter(col("rows") > 0).withColumns(deltas))

    increments = enrolment_increments.union(registry_increments)
    return create_running_sum_stream(
        "registry_coverage", increments, SCHOOL_YEAR_KEY, warehouse, process_batch
    )
