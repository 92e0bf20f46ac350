"""Entry points for the enrolment jobs, which read their input tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from aulario.enrolment import anomalies, opt_out, revisions, summaries
from aulario.enrolment.anomalies import DEFAULT_RULE, JumpRule
from aulario.operators.joins import broadcast_if_small
from aulario.schemas import ENROLMENT_COLUMNS, ENROLMENT_FIELDS
from aulario.sources import typed
from aulario.sources.scratch import materialize
from aulario.sources.tables import DataFolder
from aulario.sources.warehouse import Warehouse


def enrolment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student and opt-out counts per school and year, with that year's school attributes."""
    return summaries.enrolment_summary(*_enrolment_and_schools(spark, data_dir))


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolment rows per year with and without a match in the school registry."""
    return summaries.registry_coverage(*_enrolment_and_schools(spark, data_dir))


def enrolment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded, rejected and masked row counts and student totals per enrolment file."""
    return summaries.enrolment_audit(DataFolder(spark, data_dir).raw("enrolment"))


def drop_masked(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an enrolment table that drops masked rows instead of imputing their counts."""
    filtered = typed.drop_masked(DataFolder(spark, data_dir).enrolment())
    stored = Warehouse(spark, output_dir).save("enrolment", filtered)
    return stored.select("school_year", *ENROLMENT_FIELDS)


def mean_irc_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each school's mean number of students in religious instruction."""
    means = summaries.mean_irc_students(DataFolder(spark, data_dir).enrolment())
    return Warehouse(spark, output_dir).save("mean_irc_students", means)


def merge_enrolment_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each year's earliest enrolment file, then upsert late-arriving and revised files."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    enrolment = data.enrolment()
    source_files = data.raw("source_files")
    earliest_files = broadcast_if_small(
        materialize(revisions.get_earliest_source_files(enrolment, source_files))
    )
    revisions.upsert_enrolment(
        warehouse,
        enrolment.join(earliest_files, earliest_files.columns, "left_semi"),
        source_files,
    )
    updates = enrolment.join(earliest_files, earliest_files.columns, "left_anti")
    return revisions.upsert_enrolment(warehouse, updates, source_files)


def cohort_course_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schools in the anomaly check's cohort with their course length."""
    return anomalies.cohort_course_length(DataFolder(spark, data_dir).schools())


def find_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the implausible changes in IRC share that trigger anomaly flags."""
    return anomalies.find_jumps(*_enrolment_and_schools(spark, data_dir))


def signed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed relative change in each cohort school's share between consecutive rows."""
    return anomalies.signed_changes(*_enrolment_and_schools(spark, data_dir))


def flag_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: JumpRule = DEFAULT_RULE,
) -> DataFrame:
    """Flag all rows of schools with a jump, writing the enrolment table first if it is missing."""
    return _store_and_flag(spark, data_dir, output_dir, rule, whole_schools=True)


def flag_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: JumpRule = DEFAULT_RULE,
) -> DataFrame:
    """Flag only the years where a school's share jumps, writing the enrolment table if missing."""
    return _store_and_flag(spark, data_dir, output_dir, rule, whole_schools=False)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schools examined, schools flagged and jumps found by the anomaly check."""
    return anomalies.anomaly_summary(*_enrolment_and_schools(spark, data_dir))


def school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged school's formatted head count history and mean share."""
    return anomalies.school_history(*_enrolment_and_schools(spark, data_dir))


def jump_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the anomaly check would flag across a range of thresholds."""
    return anomalies.threshold_sweep(*_enrolment_and_schools(spark, data_dir))


def opt_out_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly opt-out shares by province, region and nation, excluding anomalous schools."""
    return opt_out.opt_out_by_territory(*_enrolment_and_schools(spark, data_dir))


def opt_out_by_school_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled and median opt-out shares for public and private schools of each type."""
    return opt_out.opt_out_by_school_type(*_enrolment_and_schools(spark, data_dir))


def opt_out_top_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten schools by opt-out share for each region and year."""
    return opt_out.opt_out_top_schools(*_enrolment_and_schools(spark, data_dir))


def opt_out_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's opt-out share year over year, using schools present in both years."""
    return opt_out.opt_out_trend(*_enrolment_and_schools(spark, data_dir))


def opt_out_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on opt-outs per region and year, given privacy masking."""
    data = DataFolder(spark, data_dir)
    return opt_out.opt_out_bounds(data.raw("enrolment"), data.schools())


def _enrolment_and_schools(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return data.enrolment(), data.schools()


def _store_and_flag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    rule: JumpRule,
    whole_schools: bool,
) -> DataFrame:
    enrolment, schools = _enrolment_and_schools(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.save_if_absent("enrolment", enrolment)
    if "edition" in warehouse.properties:
        schools = warehouse.read("schools")
    anomalies.store_flags(warehouse, schools, rule, whole_schools)
    return warehouse.read("enrolment").select(*ENROLMENT_COLUMNS)
