"""DuckDB reference queries for the results of the maintenance jobs."""

from aulario.sql import (
    CORRECTED_ISBN,
    IS_LISTED,
    IS_RETAINED_SUBJECT,
    VALID_PRICE,
    number,
)

CORRECTED_ADOPTIONS_2024 = f"""
SELECT * EXCLUDE (source_file, edition) REPLACE ({CORRECTED_ISBN} AS isbn)
FROM adoptions WHERE edition = 202425
"""

PRUNED_ADOPTIONS = f"""
SELECT * EXCLUDE (source_file) FROM adoptions
WHERE edition IN (202425, 202526) AND (subject IS NULL OR {IS_RETAINED_SUBJECT})
"""

ADOPTION_VERDICTS = f"""
WITH judged AS (
    SELECT source_file,
           CASE WHEN NOT EXISTS (SELECT 1 FROM school_registry s
                                 WHERE s.school_code = a.school_code AND s.school_year = a.edition)
                    THEN 'unknown_school'
                WHEN ({number("grade")}) IS NULL THEN 'bad_grade'
                WHEN regexp_full_match(isbn, '[0-9]{{13}}') IS NOT TRUE THEN 'bad_isbn'
                WHEN list_sum([try_cast(isbn[i] AS INT) * (3 - 2 * (i % 2)) FOR i IN range(1, 14)])
                     % 10 <> 0 THEN 'bad_isbn'
                WHEN coalesce(trim(title, ' '), '') = '' THEN 'no_title'
                WHEN ({VALID_PRICE}) IS NULL THEN 'bad_price'
                ELSE 'ok' END AS verdict
    FROM adoptions a
)
SELECT source_file, verdict, count(*) AS row_count FROM judged GROUP BY source_file, verdict
"""

REPEATED_ADOPTIONS = """
SELECT edition, school_code, grade, section, track, isbn, title, subject, price,
       count(*) OVER repeats - 1 AS removed_rows
FROM adoptions
WHERE school_code <> '' AND isbn <> ''
  AND grade IS NOT NULL AND section IS NOT NULL AND track IS NOT NULL
WINDOW repeats AS (PARTITION BY edition, school_code, grade, section, track, isbn)
QUALIFY removed_rows > 0 AND row_number() OVER (repeats ORDER BY title, subject, price) = 1
"""

MERGED_ADOPTIONS = """
WITH winners AS (
    SELECT * FROM adoption_reissues WHERE school_code IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY edition, school_code
                         ORDER BY issued_at DESC, reissue_id DESC) = 1
)
SELECT DISTINCT edition, reissue_id, * EXCLUDE (edition, reissue_id, issued_at, received_at)
FROM winners
UNION ALL
SELECT edition, NULL, * EXCLUDE (edition, source_file) FROM adoptions a
WHERE NOT EXISTS (SELECT 1 FROM winners w
                  WHERE w.edition = a.edition AND w.school_code = a.school_code)
"""

LISTED_COUNT_CHANGES = f"""
WITH both_states AS (
    SELECT edition, school_code, title, isbn, false AS merged FROM adoptions
    UNION ALL SELECT edition, school_code, title, isbn, true FROM ({MERGED_ADOPTIONS})
)
SELECT edition, school_code, title, count(*) FILTER (NOT merged) AS rows_before,
       count(*) FILTER (merged) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'inserted' WHEN rows_after = 0 THEN 'deleted'
            ELSE 'updated' END AS action
FROM both_states WHERE school_code IS NOT NULL AND {IS_LISTED}
GROUP BY edition, school_code, title HAVING rows_before <> rows_after
"""

CURRENT_LISTED_CLASSES = f"""
SELECT edition, school_code,
       count(DISTINCT (coalesce({number("grade")}::VARCHAR, grade), section, track)) AS classes,
       count(reissue_id) > 0 AS reissued
FROM ({MERGED_ADOPTIONS}) WHERE school_code IS NOT NULL AND {IS_LISTED}
GROUP BY edition, school_code
"""

LISTED_COUNTS_BY_DAY = f"""
WITH arrivals AS (
    SELECT * EXCLUDE (received_at), make_timestamp(epoch_us(received_at))::DATE AS received_on
    FROM adoption_reissues WHERE school_code IS NOT NULL
),
days AS (SELECT DISTINCT edition, received_on AS known_on FROM arrivals),
lists AS (
    SELECT DISTINCT * EXCLUDE (received_on) FROM days JOIN arrivals USING (edition)
    WHERE received_on <= known_on
    QUALIFY rank() OVER (PARTITION BY edition, known_on, school_code
                         ORDER BY issued_at DESC, reissue_id DESC) = 1
),
both_states AS (
    SELECT edition, known_on, school_code, {IS_LISTED} AS listed, true AS reissued FROM lists
    UNION ALL
    SELECT edition, known_on, school_code, true, false FROM days JOIN adoptions USING (edition)
    WHERE school_code IS NOT NULL AND {IS_LISTED}
),
schools AS (
    SELECT edition, known_on, count(*) FILTER (NOT reissued) AS at_first,
           if(bool_or(reissued), count(*) FILTER (reissued AND listed), at_first) AS that_day
    FROM both_states GROUP BY edition, known_on, school_code
)
SELECT edition, known_on, sum(that_day)::BIGINT AS listed_rows,
       count(*) FILTER (that_day > 0) AS adopting_schools,
       count(*) FILTER (that_day > 0 AND at_first = 0) AS schools_gained,
       count(*) FILTER (that_day = 0 AND at_first > 0) AS schools_lost
FROM schools GROUP BY edition, known_on
"""
