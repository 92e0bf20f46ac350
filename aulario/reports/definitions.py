"""SQL view definitions for the six reports, compatible with both Spark and DuckDB.

They read the typed tables ``schools``, ``adoptions``, ``enrolment`` and ``listed_books`` by name.
Like the DataFrame reports, they pre-aggregate per school, which reduces a skewed school key to a
few rows before the join. Tables bucketed by school are joined without a shuffle.
"""

from aulario.enrolment.summaries import (
    MATCHED_LABEL,
    SUMMARY_ATTRIBUTES,
    TOTAL_LABEL,
    UNMATCHED_LABEL,
)
from aulario.reports.adoptions import SCHOOL_IDENTITY
from aulario.schemas import PRIMARY_SCHOOL, SCHOOL_COLUMNS

ENROLMENT_REPORTS = ("enrolment_summary", "registry_coverage")

_IDENTITY = ", ".join(SCHOOL_IDENTITY)

# Use BETWEEN: equality would make the year a second join key, and Spark would ignore the
# bucketing by school.
_SAME_SCHOOL_AND_YEAR = """s.school_code = e.school_code
    AND s.school_year BETWEEN e.school_year AND e.school_year"""

_LISTED_ADOPTIONS = f"""
WITH titles AS (
    SELECT school_code AS adopter, title, count(*) AS adoptions
    FROM {{database}}adoptions
    WHERE edition = {{year}} AND isbn IN (SELECT isbn FROM {{database}}listed_books)
    GROUP BY ALL
), registered AS (
    SELECT {_IDENTITY}, count(*) AS registrations,
        first_value(s.parent_code) OVER least_row AS parent_code,
        first_value(s.province) OVER least_row AS province
    FROM {{database}}schools s
    WHERE school_year = {{year}}
    GROUP BY {_IDENTITY}, s.parent_code, s.province
    WINDOW least_row AS (
        PARTITION BY {_IDENTITY}
        ORDER BY s.parent_code NULLS FIRST, s.province NULLS FIRST
    )
)
SELECT CAST(sum(adoptions * coalesce(registrations, 1)) AS BIGINT) AS classes,
    title, school_code, parent_code, school_name, school_type, town, province, region
FROM titles LEFT JOIN registered ON school_code = adopter
GROUP BY ALL
ORDER BY classes DESC, title, {_IDENTITY}"""

_LISTED_ADOPTIONS_WITH_PARENT = f"""
SELECT r.*, {", ".join(f"i.{name} AS institute_{name}" for name in SCHOOL_COLUMNS)}
FROM {{database}}listed_adoptions r
LEFT JOIN {{database}}schools i ON i.school_code = r.parent_code AND i.edition = {{year}}"""

_PRIMARY_ADOPTIONS = f"""
WITH titles AS (
    SELECT school_code AS adopter, title, count(*) AS adoptions
    FROM {{database}}adoptions
    WHERE edition = {{year}}
    GROUP BY ALL
), registered AS (
    SELECT {_IDENTITY}, count(*) AS registrations,
        CASE WHEN count(s.province) = count(*) THEN min(s.province) END AS province
    FROM {{database}}schools s
    WHERE school_year = {{year}} AND school_type = '{PRIMARY_SCHOOL}'
    GROUP BY ALL
)
SELECT adoptions * registrations AS classes,
    title, school_code, school_name, school_type, town, province, region
FROM titles JOIN registered ON school_code = adopter
ORDER BY classes DESC, title, {_IDENTITY}"""

_CLASSES_PER_SCHOOL = """
SELECT max(classes) AS class_count, school_code FROM {database}primary_adoptions GROUP BY ALL"""

_ENROLMENT_SUMMARY = f"""
SELECT e.school_year, e.school_code, students, irc_students,
    students - CASE WHEN irc_unreadable THEN 0 ELSE irc_students END AS opt_out,
    {", ".join(SUMMARY_ATTRIBUTES)}, quality_flag
FROM {{database}}enrolment e
LEFT JOIN {{database}}schools s ON {_SAME_SCHOOL_AND_YEAR}"""

_REGISTRY_COVERAGE = f"""
WITH e AS (
    SELECT school_year, school_code, count(*) AS head_counts
    FROM {{database}}enrolment
    GROUP BY ALL
), s AS (
    SELECT school_year, school_code, count(*) AS registrations, count(area) AS with_area
    FROM {{database}}schools
    GROUP BY ALL
), years AS (
    SELECT e.school_year,
        sum(head_counts * coalesce(with_area, 0)) AS found,
        sum(head_counts * coalesce(registrations - with_area, 1)) AS missed,
        sum(head_counts * coalesce(registrations, 1)) AS total
    FROM e LEFT JOIN s ON {_SAME_SCHOOL_AND_YEAR}
    GROUP BY ALL
)
SELECT CASE outcome WHEN 'found' THEN '{MATCHED_LABEL}' WHEN 'missed' THEN '{UNMATCHED_LABEL}'
        ELSE '{TOTAL_LABEL}' END AS match_label,
    school_year, CAST(pairs AS BIGINT) AS row_count
FROM years UNPIVOT (pairs FOR outcome IN (found, missed, total))
WHERE pairs > 0
ORDER BY school_year, match_label"""

_REPORTS = {
    "listed_adoptions": _LISTED_ADOPTIONS,
    "listed_adoptions_with_parent": _LISTED_ADOPTIONS_WITH_PARENT,
    "primary_adoptions": _PRIMARY_ADOPTIONS,
    "classes_per_school": _CLASSES_PER_SCHOOL,
    "enrolment_summary": _ENROLMENT_SUMMARY,
    "registry_coverage": _REGISTRY_COVERAGE,
}


def report_definitions(
    year: int, with_enrolment: bool, database: str = ""
) -> dict[str, str]:
    """Return an edition's report queries, keyed by name and in dependency order."""
    return {
        name: query.format(year=int(year), database=f"{database}." if database else "")
        for name, query in _REPORTS.items()
        if with_enrolment or name not in ENROLMENT_REPORTS
    }
