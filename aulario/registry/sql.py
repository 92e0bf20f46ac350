"""DuckDB SQL equivalents of the registry jobs."""

from aulario.sql import ascii_upper, build_registry_dedup_subquery

UNMATCHED_SCHOOL_CODES = f"""
WITH codes AS (
    SELECT edition, school_code, count(*) AS adoption_rows FROM adoptions GROUP BY 1, 2
)
SELECT edition, school_code, adoption_rows,
       (SELECT max(school_year) FROM school_registry s WHERE s.school_code = a.school_code)
           AS last_registry_year,
       CASE WHEN coalesce(school_code, '') = '' THEN 'no_code'
            WHEN EXISTS (SELECT 1 FROM school_registry s WHERE s.school_year = a.edition
                         AND s.school_code = {ascii_upper("trim(a.school_code, ' ')")})
                THEN 'misspelt'
            WHEN EXISTS (SELECT 1 FROM school_registry s
                         WHERE s.school_code = a.school_code AND s.school_year IS NOT NULL)
                THEN 'other_year'
            ELSE 'unknown' END AS cause
FROM codes a
WHERE NOT EXISTS (SELECT 1 FROM school_registry s
                  WHERE s.school_code = a.school_code AND s.school_year = a.edition)
"""

SCHOOLS_WITHOUT_DATA = f"""
WITH schools AS (
    SELECT region, school_type,
           NOT EXISTS (SELECT 1 FROM adoptions a
                       WHERE a.school_code = s.school_code AND a.edition = 202425) AS no_list,
           NOT EXISTS (SELECT 1 FROM enrolment e
                       WHERE e.school_code = s.school_code AND e.school_year = 202425) AS no_count
    FROM {build_registry_dedup_subquery("region, school_type")} s WHERE school_year = 202425
)
SELECT region, school_type, count(*) AS schools, count(*) FILTER (no_list) AS without_list,
       count(*) FILTER (no_count) AS without_enrolment,
       count(*) FILTER (no_list AND no_count) AS without_both
FROM schools GROUP BY region, school_type
"""

REGISTRY_DUPLICATES = """
WITH repeated AS (
    SELECT school_year, school_code, count(*) AS registry_rows,
           count(DISTINCT (area, region, province, parent_code, school_name, address, postcode,
                           town_code, town, school_type, email, certified_email, website, kind))
               AS variants
    FROM school_registry WHERE school_year IS NOT NULL AND school_code IS NOT NULL
    GROUP BY school_year, school_code HAVING count(*) > 1
),
adopted AS (
    SELECT *, (SELECT count(*) FROM adoptions a
               WHERE a.school_code = r.school_code AND a.edition = r.school_year) AS adoption_rows
    FROM repeated r
)
SELECT *, adoption_rows * (registry_rows - 1) AS excess_rows FROM adopted
"""

ENROLMENT_LATEST_REGISTRY = f"""
SELECT e.school_year, e.school_code, students, irc_students, s.school_year AS registry_year,
       region, province, school_type
FROM enrolment e
ASOF LEFT JOIN {build_registry_dedup_subquery("region, province, school_type")} s
       ON s.school_code = e.school_code AND e.school_year >= s.school_year
"""

REGISTRY_HISTORY = f"""
WITH states AS (
    SELECT *, [school_name, school_type, parent_code, address, town] AS state
    FROM {build_registry_dedup_subquery("school_name, school_type, parent_code, address, town")}
),
changes AS (
    SELECT *, (lag(state) OVER w IS DISTINCT FROM state)
              OR (lag(school_year) OVER w IS DISTINCT FROM school_year - 101) AS starts
    FROM states WINDOW w AS (PARTITION BY school_code ORDER BY school_year)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY school_code ORDER BY school_year)::INT AS version
    FROM changes
)
SELECT school_code, version, min(school_year) AS first_year, max(school_year) AS last_year,
       school_name, school_type, parent_code, address, town
FROM numbered GROUP BY ALL
"""

SCHOOL_DIRECTORY = """
WITH records AS (
    SELECT *, [school_name, school_type, parent_code, town, province, region, email, kind] AS record
    FROM school_registry
    WHERE school_code IS NOT NULL AND school_year IS NOT NULL AND edition IN (202425, 202526)
    QUALIFY row_number() OVER (
        PARTITION BY edition, school_code
        ORDER BY school_year DESC, school_name, school_type, parent_code, town, province, region,
                 email, kind) = 1
)
SELECT school_code, school_year, school_name, school_type, parent_code, town, province, region,
       email, kind,
       CASE WHEN edition = 202425 THEN 'kept'
            WHEN lag(edition) OVER w IS NULL THEN 'inserted'
            WHEN lag(record) OVER w IS DISTINCT FROM record THEN 'updated'
            ELSE 'unchanged' END AS action
FROM records
WINDOW w AS (PARTITION BY school_code ORDER BY edition)
QUALIFY lead(edition) OVER w IS NULL
"""

INSTITUTE_ROOTS = """
WITH RECURSIVE nodes AS (
    SELECT school_year, school_code, min(parent_code) AS parent FROM school_registry
    WHERE school_year IS NOT NULL AND school_code IS NOT NULL GROUP BY school_year, school_code
),
rooted AS (
    SELECT school_year, school_code, school_code AS root_code, 0 AS depth FROM nodes n
    WHERE NOT EXISTS (SELECT 1 FROM nodes p WHERE p.school_year = n.school_year
                      AND p.school_code = n.parent AND p.school_code <> n.school_code)
    UNION ALL
    SELECT n.school_year, n.school_code, r.root_code, r.depth + 1
    FROM nodes n JOIN rooted r ON r.school_year = n.school_year AND r.school_code = n.parent
    WHERE n.parent <> n.school_code
)
SELECT school_year, school_code, root_code, depth, root_code IS NULL AS in_loop
FROM nodes LEFT JOIN rooted USING (school_year, school_code)
"""

INSTITUTE_NETWORKS = """
WITH RECURSIVE links AS (
    SELECT school_code AS a, parent_code AS b FROM school_registry
    UNION SELECT parent_code, school_code FROM school_registry
),
reach AS (
    SELECT a AS code, a AS other FROM links WHERE a NOT IN ('', '§')
    UNION SELECT code, b FROM reach JOIN links ON a = other WHERE b NOT IN ('', '§')
)
SELECT code, min(other) AS network_code, count(*) AS network_size FROM reach GROUP BY code
"""
