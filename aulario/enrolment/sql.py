"""DuckDB reference queries that define the expected output of the enrolment jobs."""

from aulario.sql import (
    JUMP_CTES,
    SCHOOL_REGIONS,
    TYPED_ENROLMENT,
    YEARLY_TOTALS,
    ascii_upper,
    is_jump,
    build_registry_dedup_subquery,
    number,
)

ENROLMENT_SUMMARY = f"""
WITH {TYPED_ENROLMENT}
SELECT school_year, school_code, students, irc_students,
       CASE WHEN irc_text IS NOT NULL THEN students - coalesce(irc_students, 0) END AS opt_out,
       area, region, province, postcode, town_code, town, school_name, school_type, kind,
       quality_flag
FROM typed LEFT JOIN school_registry USING (school_year, school_code)
"""

REGISTRY_COVERAGE = f"""
WITH summary AS ({ENROLMENT_SUMMARY})
SELECT if(area IS NULL, 'NO', 'SÌ') AS match_label, school_year, count(*) AS row_count
FROM summary GROUP BY 1, 2
UNION ALL
SELECT 'TOTALE', school_year, count(*) FROM summary GROUP BY school_year
"""

ENROLMENT_AUDIT = f"""
WITH {TYPED_ENROLMENT}
SELECT source_file, school_year, count(u.students) AS rows_loaded,
       count(*) - count(u.students) AS rows_rejected,
       count(u.students) FILTER (quality_flag IS NOT NULL) AS masked_rows,
       coalesce(sum(u.students), 0)::BIGINT AS students,
       coalesce(sum(u.students) FILTER (quality_flag = 'STUDENTIIRC<=3'), 0)::BIGINT
           AS students_irc_masked
FROM unmasked u GROUP BY source_file, school_year
"""

UNMASKED_ENROLMENT_ONLY = f"""
WITH {TYPED_ENROLMENT}
SELECT school_year, school_code, students, irc_students FROM typed WHERE quality_flag IS NULL
"""

MEAN_IRC_STUDENTS = f"""
WITH {TYPED_ENROLMENT}
SELECT school_code, avg(irc_students) AS mean_irc_students FROM typed GROUP BY school_code
"""

CURRENT_ENROLMENT = f"""
WITH {TYPED_ENROLMENT}
SELECT school_year, school_code, students, irc_students, quality_flag, source_file,
       count(DISTINCT source_file) OVER (PARTITION BY school_year, school_code) AS versions
FROM typed LEFT JOIN source_files USING (source_file)
WHERE school_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY school_year, school_code
    ORDER BY received_at DESC NULLS LAST, source_file DESC, students DESC,
             irc_students DESC NULLS LAST, quality_flag DESC NULLS LAST) = 1
"""

COHORT_COURSE_LENGTH = """
SELECT DISTINCT school_code, school_type,
       CASE WHEN school_type LIKE '%primo grado%' OR school_type LIKE '%infanzia%' THEN 3
            ELSE 5 END AS course_years
FROM school_registry WHERE school_year IN (202122, 202223)
"""

JUMPS = f"""
WITH {JUMP_CTES}
SELECT school_code, previous_year, school_year, previous_share, share,
       abs(share - previous_share) / nullif(least(share, previous_share), 0) AS change
FROM jumps
"""

SIGNED_CHANGES = f"""
WITH {JUMP_CTES}
SELECT school_code, previous_year, school_year,
       (share - previous_share) / nullif(previous_share, 0) AS change
FROM series WHERE previous_year IS NOT NULL
"""

ENROLMENT_WITH_FLAGGED_SCHOOLS = f"""
WITH {JUMP_CTES}
SELECT school_year, school_code, students, irc_students,
       CASE WHEN school_code IN (SELECT school_code FROM jumps) THEN 'INCOERENZE TEMPORALI'
            ELSE quality_flag END AS quality_flag
FROM typed
"""

ENROLMENT_WITH_FLAGGED_YEARS = f"""
WITH {JUMP_CTES}
SELECT school_year, school_code, students, irc_students,
       CASE WHEN EXISTS (SELECT 1 FROM jumps j
                         WHERE j.school_code = t.school_code AND j.school_year = t.school_year)
            THEN 'INCOERENZE TEMPORALI' ELSE quality_flag END AS quality_flag
FROM typed t
"""

ANOMALY_SUMMARY = f"""
WITH {JUMP_CTES},
cohort AS ({COHORT_COURSE_LENGTH}),
examined AS (
    SELECT if(school_code IN (SELECT school_code FROM jumps), 1, count(*)) AS visits
    FROM cohort WHERE school_code IN (SELECT school_code FROM typed WHERE quality_flag IS NULL)
    GROUP BY school_code
)
SELECT (SELECT count(*) FROM cohort) AS cohort_pairs,
       (SELECT count(*) FROM examined) AS schools_examined,
       (SELECT coalesce(sum(visits), 0)::BIGINT FROM examined) AS school_visits,
       (SELECT count(DISTINCT school_code) FROM jumps) AS schools_flagged,
       (SELECT count(*) FROM jumps) AS jumps
"""

SCHOOL_HISTORY = f"""
WITH {JUMP_CTES}
SELECT school_code,
       string_agg(school_year || ': ' || irc_students || '/' || students, chr(10)
                  ORDER BY school_year, students, irc_students) AS history,
       avg(share) AS mean_share
FROM series WHERE school_code IN (SELECT school_code FROM jumps) GROUP BY school_code
"""

JUMP_THRESHOLD_SWEEP = f"""
WITH {JUMP_CTES},
thresholds AS (SELECT unnest([0.25, 0.5, 0.75, 1, 2, 4])::DOUBLE AS threshold),
flagged AS (
    SELECT threshold, count(*) FILTER ({is_jump("threshold")}) AS n, count(*) AS usable_rows
    FROM series, thresholds GROUP BY threshold, school_code HAVING n > 0
)
SELECT threshold, coalesce(sum(n), 0)::BIGINT AS jumps, count(n) AS schools_flagged,
       coalesce(sum(usable_rows), 0)::BIGINT AS rows_flagged
FROM thresholds LEFT JOIN flagged USING (threshold) GROUP BY threshold
"""

OPT_OUT_BY_TERRITORY = f"""
WITH {JUMP_CTES},
placed AS (
    SELECT school_year, region, province, students AS pupils, students - irc_students AS outside
    FROM usable LEFT JOIN {build_registry_dedup_subquery("region, province")} USING (school_year, school_code)
    WHERE school_code NOT IN (SELECT school_code FROM jumps)
),
scoped AS (
    SELECT school_year, 'province' AS scope, region, province, pupils, outside FROM placed
    UNION ALL SELECT school_year, 'region', region, NULL, pupils, outside FROM placed
    UNION ALL SELECT school_year, 'nation', NULL, NULL, pupils, outside FROM placed
)
SELECT school_year, scope, region, province, sum(pupils)::BIGINT AS students,
       sum(outside)::BIGINT AS opt_out, sum(outside) / sum(pupils) AS opt_out_share
FROM scoped GROUP BY school_year, scope, region, province
"""

_UPPER_CASE_TYPES = f"""(
    SELECT * REPLACE ({ascii_upper("school_type")} AS school_type) FROM school_registry
)"""

OPT_OUT_BY_SCHOOL_TYPE = f"""
WITH {TYPED_ENROLMENT}, {YEARLY_TOTALS}
SELECT school_year, kind, school_type, count(*) AS schools,
       sum(opt_out) / sum(students) AS opt_out_share, median(opt_out / students) AS median_share
FROM totals
JOIN {build_registry_dedup_subquery("kind, school_type", _UPPER_CASE_TYPES)} USING (school_year, school_code)
GROUP BY school_year, kind, school_type
"""

OPT_OUT_TOP_SCHOOLS = f"""
WITH {TYPED_ENROLMENT}, {YEARLY_TOTALS}, {SCHOOL_REGIONS}
SELECT school_year, region,
       row_number() OVER (PARTITION BY school_year, region
                          ORDER BY opt_out / students DESC, students DESC, school_code)::INT
           AS place,
       school_code, students, opt_out, opt_out / students AS opt_out_share
FROM totals LEFT JOIN regions USING (school_year, school_code)
QUALIFY place <= 10
"""

OPT_OUT_TREND = f"""
WITH {TYPED_ENROLMENT}, {YEARLY_TOTALS}, {SCHOOL_REGIONS}
SELECT a.school_year, r.region, count(*) AS schools,
       sum(b.opt_out) / sum(b.students) AS share_before,
       sum(a.opt_out) / sum(a.students) AS share_after,
       count(*) FILTER (a.opt_out / a.students > b.opt_out / b.students) AS schools_rising
FROM totals a
JOIN totals b ON b.school_code = a.school_code AND b.school_year = a.school_year - 101
LEFT JOIN regions r ON r.school_code = a.school_code AND r.school_year = a.school_year
GROUP BY a.school_year, r.region
"""

OPT_OUT_BOUNDS = f"""
WITH {SCHOOL_REGIONS},
counts AS (
    SELECT school_year, school_code, {number("students")} AS total, {number("irc_students")} AS irc
    FROM enrolment
    WHERE (students = '<=3' OR total IS NOT NULL) AND (irc_students = '<=3' OR irc IS NOT NULL)
)
SELECT school_year, region, count(*) AS row_count,
       count(*) FILTER (total IS NULL OR irc IS NULL) AS masked_rows,
       sum(greatest(coalesce(total, 0) - coalesce(irc, 3), 0))::BIGINT AS opt_out_min,
       sum(greatest(coalesce(total, 3) - coalesce(irc, 0), 0))::BIGINT AS opt_out_max
FROM counts LEFT JOIN regions USING (school_year, school_code) GROUP BY school_year, region
"""
