"""DuckDB reference queries that define the expected output of the adoption reports."""

from aulario.enrolment.sql import ENROLMENT_SUMMARY, REGISTRY_COVERAGE
from aulario.sql import (
    CORRECTED_ADOPTIONS,
    TYPED_ENROLMENT,
    YEARLY_TOTALS,
    build_registry_dedup_subquery,
    number,
)

_SCHOOLS = """(
    SELECT * REPLACE (coalesce(parent_code, if(kind = 'PARITARIA', '§', NULL)) AS parent_code)
    FROM school_registry
)"""
_PRIMARY_SCHOOLS = (
    "(SELECT * FROM school_registry WHERE school_type = 'SCUOLA PRIMARIA')"
)


def _listed_adoptions_sql(year: int, schools_relation: str) -> str:
    return f"""
WITH {CORRECTED_ADOPTIONS}
SELECT count(*) AS classes, a.title, s.school_code,
       first(s.parent_code ORDER BY s.parent_code NULLS FIRST) AS parent_code,
       s.school_name, s.school_type, s.town,
       first(s.province ORDER BY s.parent_code NULLS FIRST, s.province NULLS FIRST) AS province,
       s.region
FROM corrected a
LEFT JOIN {schools_relation} s ON s.school_code = a.school_code AND s.school_year = {year}
WHERE a.edition = {year} AND a.listed
GROUP BY a.title, s.school_code, s.school_name, s.school_type, s.town, s.region
"""


LISTED_ADOPTIONS = _listed_adoptions_sql(202425, _SCHOOLS)

LISTED_ADOPTIONS_2025 = _listed_adoptions_sql(202526, "school_registry")

LISTED_ADOPTIONS_WITH_PARENT = f"""
SELECT r.*, i.school_year AS institute_school_year, i.area AS institute_area,
       i.region AS institute_region, i.province AS institute_province,
       i.parent_code AS institute_parent_code, i.school_code AS institute_school_code,
       i.school_name AS institute_school_name, i.address AS institute_address,
       i.postcode AS institute_postcode, i.town_code AS institute_town_code,
       i.town AS institute_town, i.school_type AS institute_school_type,
       i.email AS institute_email, i.certified_email AS institute_certified_email,
       i.website AS institute_website, i.kind AS institute_kind
FROM ({LISTED_ADOPTIONS}) r
LEFT JOIN {_SCHOOLS} i ON i.school_code = r.parent_code AND i.edition = 202425
"""

LISTED_ADOPTIONS_WITH_CURRENT_PARENT = (
    f"{LISTED_ADOPTIONS_WITH_PARENT} AND i.school_year = 202425"
)

PRIMARY_ADOPTIONS = f"""
SELECT count(*) AS classes, a.title, s.school_code, s.school_name, s.school_type, s.town,
       first(s.province ORDER BY s.province NULLS FIRST) AS province, s.region
FROM adoptions a JOIN {_PRIMARY_SCHOOLS} s ON s.school_code = a.school_code
WHERE a.edition = 202425 AND s.school_year = 202425
GROUP BY a.title, s.school_code, s.school_name, s.school_type, s.town, s.region
"""

CLASSES_PER_SCHOOL = f"""
SELECT max(classes) AS class_count, school_code FROM ({PRIMARY_ADOPTIONS}) GROUP BY school_code
"""

REPORT_VIEW_TOTALS = "UNION ALL".join(
    f"""
SELECT '{view}' AS view_name, count(*) AS row_count, coalesce(sum(v.{measure}), 0)::BIGINT AS total
FROM ({statement}) v
"""
    for view, measure, statement in [
        ("listed_adoptions", "classes", LISTED_ADOPTIONS),
        ("listed_adoptions_with_parent", "classes", LISTED_ADOPTIONS_WITH_PARENT),
        ("primary_adoptions", "classes", PRIMARY_ADOPTIONS),
        ("classes_per_school", "class_count", CLASSES_PER_SCHOOL),
        ("enrolment_summary", "opt_out", ENROLMENT_SUMMARY),
        ("registry_coverage", "row_count", REGISTRY_COVERAGE),
    ]
)

_PUBLISHED = "UNION ALL".join(
    f"""
SELECT '{name}' AS object_name, '{kind}' AS object_kind, {column_count} AS column_count,
       count(*) AS row_count,
       {"NULL" if name == "registry_coverage" else "count(DISTINCT school_code)"} AS schools
FROM ({statement})
"""
    for name, kind, column_count, statement in [
        ("schools", "table", 16, "FROM school_registry"),
        ("adoptions", "table", 16, "FROM adoptions WHERE edition = 202425"),
        ("enrolment", "table", 5, f"WITH {TYPED_ENROLMENT} FROM typed"),
        ("listed_adoptions", "report", 9, LISTED_ADOPTIONS),
        ("listed_adoptions_with_parent", "report", 25, LISTED_ADOPTIONS_WITH_PARENT),
        ("primary_adoptions", "report", 8, PRIMARY_ADOPTIONS),
        ("classes_per_school", "report", 2, CLASSES_PER_SCHOOL),
        ("enrolment_summary", "report", 15, ENROLMENT_SUMMARY),
        ("registry_coverage", "report", 3, REGISTRY_COVERAGE),
    ]
)

PUBLISHED_OBJECTS = f"""
WITH school_registry AS (FROM main.school_registry WHERE edition = 202425) {_PUBLISHED}
"""

REGIONAL_EXPORT_TOTALS = f"""
SELECT coalesce(nullif(r.region, ''), 'UNKNOWN') AS region, count(*) AS report_rows,
       count(DISTINCT nullif(school_code, '')) AS schools,
       count(DISTINCT nullif(title, '')) AS titles, sum(classes)::BIGINT AS classes
FROM ({LISTED_ADOPTIONS}) r GROUP BY 1
"""

LISTED_SHARE_BY_SCHOOL = f"""
WITH {CORRECTED_ADOPTIONS},
titles AS (
    SELECT edition, school_code, count(*) AS n, count(*) FILTER (listed) AS listed_n
    FROM corrected a
    WHERE EXISTS (SELECT 1 FROM {_PRIMARY_SCHOOLS} s
                  WHERE s.school_code = a.school_code AND s.school_year = a.edition)
    GROUP BY edition, school_code, title
)
SELECT edition, school_code, max(n) AS class_count, sum(listed_n)::BIGINT AS listed_rows,
       sum(listed_n) / max(n) AS listed_share
FROM titles GROUP BY edition, school_code
"""

LISTED_UPTAKE_BY_TERRITORY = f"""
WITH {CORRECTED_ADOPTIONS},
placed AS (
    SELECT school_year AS edition, region, province,
           EXISTS (SELECT 1 FROM corrected a WHERE a.listed
                   AND a.school_code = s.school_code AND a.edition = s.school_year) AS adopts
    FROM {build_registry_dedup_subquery("region, province", _PRIMARY_SCHOOLS)} s
    WHERE school_year IN (SELECT edition FROM adoptions)
),
scoped AS (
    SELECT edition, 'province' AS scope, region, province, adopts FROM placed
    UNION ALL SELECT edition, 'region', region, NULL, adopts FROM placed
    UNION ALL SELECT edition, 'nation', NULL, NULL, adopts FROM placed
)
SELECT edition, scope, region, province, count(*) AS schools,
       count(*) FILTER (adopts) AS adopting_schools, count(*) FILTER (adopts) / count(*) AS uptake
FROM scoped GROUP BY edition, scope, region, province
"""

LISTED_BY_INSTITUTE = f"""
WITH {CORRECTED_ADOPTIONS},
placed AS (
    SELECT edition, school_code,
           coalesce((SELECT min(parent_code) FROM school_registry s
                     WHERE s.school_code = a.school_code AND s.school_year = a.edition
                       AND parent_code NOT IN ('', '§')), school_code) AS institute_code
    FROM corrected a WHERE listed AND school_code IS NOT NULL
)
SELECT p.edition, institute_code, i.school_name AS institute_name, i.email,
       count(DISTINCT p.school_code) AS adopting_schools, count(*) AS listed_rows
FROM placed p
LEFT JOIN {build_registry_dedup_subquery("school_name, email")} i
       ON i.school_code = p.institute_code AND i.school_year = p.edition
GROUP BY p.edition, institute_code, i.school_name, i.email
"""

LISTED_CHANGE_BETWEEN_EDITIONS = f"""
WITH {CORRECTED_ADOPTIONS},
counts AS (
    SELECT school_code,
           count(*) FILTER (listed AND edition = 202425) AS listed_before,
           count(*) FILTER (listed AND edition = 202526) AS listed_after,
           count(*) FILTER (edition = 202425) AS rows_before,
           count(*) FILTER (edition = 202526) AS rows_after
    FROM corrected WHERE school_code IS NOT NULL GROUP BY school_code
)
SELECT school_code, listed_before, listed_after,
       CASE WHEN listed_before > 0 AND listed_after > 0 THEN 'continued'
            WHEN listed_after > 0 THEN if(rows_before = 0, 'first_list', 'started')
            ELSE if(rows_after = 0, 'no_list', 'stopped') END AS status
FROM counts WHERE listed_before + listed_after > 0
"""

LISTED_BOOKS_BY_GRADE = f"""
WITH {CORRECTED_ADOPTIONS},
graded AS (SELECT edition, isbn, school_code, coalesce({number("grade")}, 0) AS g FROM corrected)
SELECT e.edition, b.isbn, count(*) FILTER (g = 1) AS grade_1, count(*) FILTER (g = 2) AS grade_2,
       count(*) FILTER (g = 3) AS grade_3, count(*) FILTER (g = 4) AS grade_4,
       count(*) FILTER (g = 5) AS grade_5, count(*) FILTER (g NOT BETWEEN 1 AND 5) AS other_grade,
       count(DISTINCT school_code) AS schools
FROM (SELECT DISTINCT edition FROM adoptions) e
JOIN listed_books b ON true
LEFT JOIN graded a ON a.edition = e.edition AND a.isbn = b.isbn
GROUP BY e.edition, b.isbn
"""

CLASS_COUNT_CHECK = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY edition, school_code, title) AS title_rows
    FROM adoptions WHERE level = 'EE' AND school_code IS NOT NULL
)
SELECT edition, school_code, max(title_rows) AS estimated_classes,
       count(DISTINCT (grade, section, track))
           FILTER (grade IS NOT NULL AND section IS NOT NULL AND track IS NOT NULL)
           AS distinct_classes,
       estimated_classes - distinct_classes AS difference
FROM counted GROUP BY edition, school_code
"""

OPT_OUT_WITHOUT_BOOK = f"""
WITH {CORRECTED_ADOPTIONS}, {TYPED_ENROLMENT}, {YEARLY_TOTALS},
lists AS (
    SELECT school_code, bool_or(listed) AS adopts
    FROM corrected WHERE edition = 202425 GROUP BY school_code
),
primaries AS (
    SELECT school_code, min(region) AS region
    FROM {_PRIMARY_SCHOOLS} WHERE school_year = 202425 GROUP BY school_code
)
SELECT school_code, region, students, opt_out, adopts IS NOT NULL AS has_list,
       row_number() OVER (PARTITION BY region ORDER BY opt_out DESC, school_code)::INT
           AS region_rank
FROM totals JOIN primaries USING (school_code) LEFT JOIN lists USING (school_code)
WHERE school_year = 202425 AND opt_out > 0 AND adopts IS NOT TRUE
"""

UNSERVED_PUPILS_BY_TERRITORY = f"""
WITH {CORRECTED_ADOPTIONS}, {TYPED_ENROLMENT}, {YEARLY_TOTALS},
placed AS (
    SELECT school_year, region, province, opt_out,
           (SELECT bool_or(listed) FROM corrected a
            WHERE a.edition = 202425 AND a.school_code = t.school_code) AS adopts
    FROM totals t
    JOIN {build_registry_dedup_subquery("region, province", _PRIMARY_SCHOOLS)} USING (school_year, school_code)
    WHERE school_year = 202425 AND opt_out > 0
),
scoped AS (
    SELECT school_year, 'province' AS scope, region, province, opt_out, adopts FROM placed
    UNION ALL SELECT school_year, 'region', region, NULL, opt_out, adopts FROM placed
    UNION ALL SELECT school_year, 'nation', NULL, NULL, opt_out, adopts FROM placed
)
SELECT school_year, scope, region, province,
       sum(if(adopts IS TRUE, opt_out, 0))::BIGINT AS served,
       sum(if(adopts IS FALSE, opt_out, 0))::BIGINT AS unserved,
       sum(if(adopts IS NULL, opt_out, 0))::BIGINT AS unknown,
       unserved / nullif(served + unserved, 0) AS unserved_share
FROM scoped GROUP BY school_year, scope, region, province
"""

UPTAKE_BY_OPT_OUT_BAND = f"""
WITH {CORRECTED_ADOPTIONS}, {TYPED_ENROLMENT}, {YEARLY_TOTALS},
lists AS (
    SELECT school_code, bool_or(listed) AS adopts
    FROM corrected WHERE edition = 202425 GROUP BY school_code HAVING bool_or(level = 'EE')
)
SELECT least(greatest(10 * t.opt_out // t.students, 0), 9)::INT AS band, count(*) AS schools,
       count(*) FILTER (adopts) AS adopting_schools, count(*) FILTER (adopts) / count(*) AS uptake,
       sum(t.opt_out)::BIGINT AS opt_out
FROM totals t JOIN lists USING (school_code) WHERE school_year = 202425 GROUP BY 1
"""
