"""Test that each query expressible in SQL matches its reference SQL and has a scalable plan."""

import pytest

from aulario.books import queries as books
from aulario.books import sql as books_sql
from aulario.enrolment import queries as enrolment
from aulario.enrolment import sql as enrolment_sql
from aulario.maintenance import queries as maintenance
from aulario.maintenance import sql as maintenance_sql
from aulario.plans import queries as plans
from aulario.plans import sql as plans_sql
from aulario.registry import queries as registry
from aulario.registry import sql as registry_sql
from aulario.reports import queries as reports
from aulario.reports import sql as reports_sql
from aulario.streaming import queries as streaming
from aulario.streaming import sql as streaming_sql
from tests.comparing import assert_matches_sql
from tests.plan_checks import assert_plan_scales, check_written_plans

REFERENCE_SQL_BY_QUERY = {
    plans.validate_csv_files: plans_sql.FILE_STRUCTURE,
    plans.preview_rows: plans_sql.REGISTRY_PREVIEW,
    plans.load_adoptions: plans_sql.LOADED_ADOPTIONS,
    plans.load_registry: plans_sql.LOADED_REGISTRY,
    plans.load_enrolment: plans_sql.LOADED_ENROLMENT,
    plans.files_to_listed_report: plans_sql.LISTED_REPORT_FROM_FILES,
    plans.resume_stopped_build: plans_sql.TYPED_ADOPTIONS_2025,
    plans.rows_per_source: plans_sql.ROWS_PER_SOURCE,
    plans.profile_source_columns: plans_sql.COLUMN_PROFILES,
    plans.build_when_complete: plans_sql.BUILD_ATTEMPTS,
    plans.check_regional_files: plans_sql.REGIONAL_FILES,
    reports.listed_adoptions: reports_sql.LISTED_ADOPTIONS,
    reports.listed_adoptions_2025: reports_sql.LISTED_ADOPTIONS_2025,
    reports.listed_adoptions_with_parent: reports_sql.LISTED_ADOPTIONS_WITH_PARENT,
    reports.listed_adoptions_with_current_parent: reports_sql.LISTED_ADOPTIONS_WITH_CURRENT_PARENT,
    reports.primary_adoptions: reports_sql.PRIMARY_ADOPTIONS,
    reports.classes_per_school: reports_sql.CLASSES_PER_SCHOOL,
    reports.query_report_views: reports_sql.REPORT_VIEW_TOTALS,
    reports.publish_edition: reports_sql.PUBLISHED_OBJECTS,
    reports.export_regional_reports: reports_sql.REGIONAL_EXPORT_TOTALS,
    reports.listed_share_by_school: reports_sql.LISTED_SHARE_BY_SCHOOL,
    reports.listed_uptake_by_territory: reports_sql.LISTED_UPTAKE_BY_TERRITORY,
    reports.listed_by_institute: reports_sql.LISTED_BY_INSTITUTE,
    reports.listed_change_between_editions: reports_sql.LISTED_CHANGE_BETWEEN_EDITIONS,
    reports.listed_books_by_grade: reports_sql.LISTED_BOOKS_BY_GRADE,
    reports.class_count_check: reports_sql.CLASS_COUNT_CHECK,
    reports.opt_out_without_book: reports_sql.OPT_OUT_WITHOUT_BOOK,
    reports.unserved_pupils_by_territory: reports_sql.UNSERVED_PUPILS_BY_TERRITORY,
    reports.uptake_by_opt_out_band: reports_sql.UPTAKE_BY_OPT_OUT_BAND,
    enrolment.enrolment_summary: enrolment_sql.ENROLMENT_SUMMARY,
    enrolment.registry_coverage: enrolment_sql.REGISTRY_COVERAGE,
    enrolment.enrolment_audit: enrolment_sql.ENROLMENT_AUDIT,
    enrolment.drop_masked: enrolment_sql.UNMASKED_ENROLMENT_ONLY,
    enrolment.mean_irc_students: enrolment_sql.MEAN_IRC_STUDENTS,
    enrolment.merge_enrolment_revisions: enrolment_sql.CURRENT_ENROLMENT,
    enrolment.cohort_course_length: enrolment_sql.COHORT_COURSE_LENGTH,
    enrolment.find_jumps: enrolment_sql.JUMPS,
    enrolment.signed_change: enrolment_sql.SIGNED_CHANGES,
    enrolment.flag_anomalies: enrolment_sql.ENROLMENT_WITH_FLAGGED_SCHOOLS,
    enrolment.flag_years: enrolment_sql.ENROLMENT_WITH_FLAGGED_YEARS,
    enrolment.anomaly_summary: enrolment_sql.ANOMALY_SUMMARY,
    enrolment.school_history: enrolment_sql.SCHOOL_HISTORY,
    enrolment.jump_threshold_sweep: enrolment_sql.JUMP_THRESHOLD_SWEEP,
    enrolment.opt_out_by_territory: enrolment_sql.OPT_OUT_BY_TERRITORY,
    enrolment.opt_out_by_school_type: enrolment_sql.OPT_OUT_BY_SCHOOL_TYPE,
    enrolment.opt_out_top_schools: enrolment_sql.OPT_OUT_TOP_SCHOOLS,
    enrolment.opt_out_trend: enrolment_sql.OPT_OUT_TREND,
    enrolment.opt_out_bounds: enrolment_sql.OPT_OUT_BOUNDS,
    registry.unmatched_school_codes: registry_sql.UNMATCHED_SCHOOL_CODES,
    registry.schools_without_data: registry_sql.SCHOOLS_WITHOUT_DATA,
    registry.registry_duplicates: registry_sql.REGISTRY_DUPLICATES,
    registry.enrolment_latest_registry: registry_sql.ENROLMENT_LATEST_REGISTRY,
    registry.registry_history: registry_sql.REGISTRY_HISTORY,
    registry.upsert_school_directory: registry_sql.SCHOOL_DIRECTORY,
    registry.institute_roots: registry_sql.INSTITUTE_ROOTS,
    registry.institute_networks: registry_sql.INSTITUTE_NETWORKS,
    maintenance.correct_isbn: maintenance_sql.CORRECTED_ADOPTIONS_2024,
    maintenance.prune_subjects: maintenance_sql.PRUNED_ADOPTIONS,
    maintenance.validate_adoptions: maintenance_sql.ADOPTION_VERDICTS,
    maintenance.dedupe_adoptions: maintenance_sql.REPEATED_ADOPTIONS,
    maintenance.merge_reissued_lists: maintenance_sql.MERGED_ADOPTIONS,
    maintenance.refresh_listed_counts: maintenance_sql.LISTED_COUNT_CHANGES,
    maintenance.current_listed_classes: maintenance_sql.CURRENT_LISTED_CLASSES,
    maintenance.listed_counts_as_known: maintenance_sql.LISTED_COUNTS_BY_DAY,
    books.book_catalogue: books_sql.BOOK_CATALOGUE,
    books.suggest_isbn_corrections: books_sql.SUGGESTED_ISBN_CORRECTIONS,
    books.book_families: books_sql.BOOK_FAMILIES,
    books.unlisted_alternative_books: books_sql.UNLISTED_ALTERNATIVE_BOOKS,
    books.pruning_impact: books_sql.PRUNING_IMPACT,
    books.subject_label_drift: books_sql.SUBJECT_LABEL_DRIFT,
    books.top_books_by_region: books_sql.TOP_BOOKS_BY_REGION,
    books.publisher_share: books_sql.PUBLISHER_SHARE,
    books.class_book_cost: books_sql.CLASS_BOOK_COST,
    books.price_changes: books_sql.PRICE_CHANGES,
    books.book_list_turnover: books_sql.BOOK_LIST_TURNOVER,
    books.frequent_book_sets: books_sql.FREQUENT_BOOK_SETS,
    streaming.stream_adoption_files: streaming_sql.CORRECTED_LOADED_ADOPTIONS,
    streaming.stream_listed_adoptions: streaming_sql.LISTED_BY_REGION,
    streaming.stream_latest_reissue: streaming_sql.LATEST_REISSUES,
    streaming.stream_reissue_activity: streaming_sql.REISSUE_ACTIVITY,
    streaming.stream_enrolment_jumps: streaming_sql.JUMP_ALERTS,
    streaming.stream_registry_coverage: streaming_sql.COVERAGE_BY_YEAR,
}

CORE_QUERIES = [
    plans.load_adoptions,
    plans.load_registry,
    plans.load_enrolment,
    reports.listed_adoptions_with_parent,
    reports.primary_adoptions,
    enrolment.enrolment_summary,
    enrolment.flag_anomalies,
    plans.build_when_complete,
    plans.check_regional_files,
    maintenance.listed_counts_as_known,
    books.frequent_book_sets,
    streaming.stream_listed_adoptions,
]

SALTING_QUERIES = [
    reports.listed_adoptions_with_parent,
    enrolment.enrolment_summary,
    enrolment.flag_anomalies,
    registry.enrolment_latest_registry,
    registry.institute_roots,
    maintenance.validate_adoptions,
    maintenance.merge_reissued_lists,
]


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, monkeypatch, query):
    check_written_plans(monkeypatch)
    result_df = query(spark, awkward_dir)
    assert_plan_scales(result_df)
    assert_matches_sql(result_df, REFERENCE_SQL_BY_QUERY[query], awkward_dir)


@pytest.mark.parametrize("query", CORE_QUERIES, ids=lambda query: query.__name__)
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), REFERENCE_SQL_BY_QUERY[query], sample_dir
    )


@pytest.mark.parametrize("query", SALTING_QUERIES, ids=lambda query: query.__name__)
def test_matches_sql_with_salted_joins(
    spark, awkward_dir, set_conf, monkeypatch, query
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("aulario.operators.joins.ROWS_PER_SALT", 2)
    assert_matches_sql(
        query(spark, awkward_dir), REFERENCE_SQL_BY_QUERY[query], awkward_dir
    )
