"""DuckDB reference queries for the streaming results after all input has been processed."""

from aulario.plans.sql import LOADED_ADOPTIONS
from aulario.sql import (
    CORRECTED_ADOPTIONS,
    CORRECTED_ISBN,
    IS_LISTED,
    JUMP_CTES,
    SCHOOL_REGIONS,
)

CORRECTED_LOADED_ADOPTIONS = f"""
SELECT * REPLACE ({CORRECTED_ISBN} AS isbn) FROM ({LOADED_ADOPTIONS})
"""

LISTED_BY_REGION = f"""
WITH {CORRECTED_ADOPTIONS}, {SCHOOL_REGIONS}
SELECT edition, r.region, isbn, count(*) AS listed_rows, count(DISTINCT a.school_code) AS schools
FROM corrected a LEFT JOIN regions r ON r.school_code = a.school_code AND r.school_year = a.edition
WHERE listed GROUP BY edition, r.region, isbn
"""

LATEST_REISSUES = f"""
WITH winners AS (
    SELECT *, {IS_LISTED} AS listed FROM adoption_reissues WHERE school_code IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY edition, school_code
                         ORDER BY issued_at DESC, reissue_id DESC) = 1
)
SELECT edition, school_code, reissue_id, count(DISTINCT nullif(isbn, '')) AS books,
       bool_or(listed) AS has_listed
FROM winners GROUP BY edition, school_code, reissue_id
"""

REISSUE_ACTIVITY = """
WITH issued AS (
    SELECT edition, make_timestamp(epoch_us(issued_at))::DATE AS issue_day,
           count(DISTINCT received_at) AS arrivals,
           epoch_us(min(received_at)) - epoch_us(issued_at) > 86400000000 AS late
    FROM adoption_reissues GROUP BY edition, reissue_id, issued_at
)
SELECT edition, issue_day, count(*) AS lists, sum(arrivals)::BIGINT AS deliveries,
       count(*) FILTER (late) AS late_lists
FROM issued GROUP BY edition, issue_day
"""

JUMP_ALERTS = f"""
WITH {JUMP_CTES}
SELECT school_code,
       (SELECT count(*) FROM series s WHERE s.school_code = j.school_code) AS observations,
       count(*) AS jumps, max(school_year) AS last_jump_year
FROM jumps j GROUP BY school_code
"""

COVERAGE_BY_YEAR = """
WITH marked AS (
    SELECT *, EXISTS (SELECT 1 FROM school_registry s
                      WHERE s.school_code = e.school_code AND s.school_year = e.school_year)
              AS found
    FROM enrolment e
)
SELECT school_year, count(*) FILTER (found) AS matched_rows,
       count(*) FILTER (NOT found) AS unmatched_rows,
       count(DISTINCT school_code) FILTER (NOT found) AS unmatched_schools
FROM marked GROUP BY school_year
"""
