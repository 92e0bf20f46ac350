"""DuckDB queries for the ground truth used to evaluate the models."""

from aulario.sql import IS_LISTED, TYPED_ENROLMENT

ADOPTION_OUTCOMES = f"""
SELECT school_code, bool_or({IS_LISTED} AND edition = 202425) AS adopted_before,
       bool_or({IS_LISTED} AND edition = 202526) AS adopted
FROM adoptions WHERE school_code IS NOT NULL AND edition IN (202425, 202526)
GROUP BY school_code HAVING count(DISTINCT edition) FILTER (level = 'EE') = 2
"""

LAST_AND_ACTUAL_SHARES = f"""
WITH {TYPED_ENROLMENT},
yearly AS (
    SELECT school_code, school_year, sum(irc_students) / sum(students) AS share
    FROM usable GROUP BY school_code, school_year
)
SELECT school_code, lag(share) OVER (PARTITION BY school_code ORDER BY school_year) AS last_share,
       share AS actual_share
FROM yearly QUALIFY school_year = 202425 AND last_share IS NOT NULL
"""
