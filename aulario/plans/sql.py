"""DuckDB SQL reference queries for the results of the load jobs."""

from aulario.sql import IS_LISTED, number, build_typed_enrolment_ctes

# The ``files`` CTE holds each file's ``header``, data ``records`` and 1-based field ``positions``.
# Position 0 means the file has no parent code column.
_FILES = r"""
texts AS (
    SELECT * EXCLUDE (body),
           regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')
               AS texts
    FROM csv_files
),
split AS (
    SELECT * EXCLUDE (texts),
           [[if(value LIKE '"%', replace(value[2:-2], '""', '"'), value)
             FOR value IN regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1)]
            FOR text IN texts] AS lines
    FROM texts
),
headed AS (
    SELECT *, lines[1] AS header, lines[2:] AS records,
           list_position(lines[1], 'PROVINCIA') AS province_at,
           coalesce(list_position(lines[1], 'CODICEISTITUTORIFERIMENTO'), 0) AS parent_at,
           [i FOR i IN range(1, len(lines[1]) + 1)
            IF dataset <> 'registry' OR lines[1][i] NOT IN (
                'SEDESCOLASTICA', 'DENOMINAZIONEISTITUTORIFERIMENTO',
                'DESCRIZIONECARATTERISTICASCUOLA', 'INDICAZIONESEDEDIRETTIVO',
                'INDICAZIONESEDEOMNICOMPRENSIVO')] AS required
    FROM split
),
files AS (
    SELECT *, len([r FOR r IN records IF len(r) > len(header)]) AS long_records,
           CASE WHEN dataset = 'registry' AND kind = 'PARITARIA' AND province_at IS NOT NULL
                THEN flatten([if(i = province_at, [i, parent_at], [i])
                              FOR i IN required IF i <> parent_at])
                ELSE required END AS positions
    FROM headed
)"""


def _records_sql(dataset: str, width: int) -> str:
    return f"""(
    SELECT file_name, edition, kind, school_year, header,
           [if(i = 0, '§', record[i]) FOR i IN positions] AS f
    FROM (SELECT file_name, edition, kind, school_year, header, positions, unnest(records) AS record
          FROM files WHERE dataset = '{dataset}' AND len(positions) = {width} AND long_records = 0)
)"""


FILE_STRUCTURE = f"""
WITH {_FILES}
SELECT file_name, dataset,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN len(positions) <> CASE dataset WHEN 'adoptions' THEN 16 WHEN 'registry' THEN 15
                                                WHEN 'enrolment' THEN 3 ELSE -1 END THEN 'bad_width'
            WHEN f.long_records > 0 THEN 'long_record'
            ELSE 'ok' END AS status,
       len(f.records) AS records,
       len([r FOR r IN f.records IF len(r) < len(header)]) AS short_records, f.long_records
FROM files f
"""

REGISTRY_PREVIEW = f"""
WITH {_FILES},
numbered AS (
    SELECT file_name, header, unnest(records) AS record,
           generate_subscripts(records, 1)::INT AS record_no
    FROM files WHERE dataset = 'registry'
)
SELECT file_name, record_no, len(record)::INT AS field_count,
       record[list_position(header, 'CODICESCUOLA')] AS school_code,
       record[list_position(header, 'DENOMINAZIONESCUOLA')] AS school_name
FROM numbered WHERE record_no <= 20
"""

LOADED_ADOPTIONS = f"""
WITH {_FILES}
SELECT file_name, edition, f[1] AS school_code, {number("f[2]")} AS grade, f[3] AS section,
       f[4] AS level, f[5] AS track, f[6] AS subject, f[7] AS isbn, f[8] AS authors, f[9] AS title,
       f[10] AS subtitle, f[11] AS volume, f[12] AS publisher, f[13] AS price,
       f[14] AS newly_adopted, f[15] AS to_buy, f[16] AS recommended
FROM {_records_sql("adoptions", 16)}
"""

LOADED_REGISTRY = f"""
WITH {_FILES}
SELECT file_name, {number("f[1]")} AS school_year, f[2] AS area, f[3] AS region, f[4] AS province,
       f[5] AS parent_code, f[6] AS school_code, f[7] AS school_name, f[8] AS address,
       f[9] AS postcode, f[10] AS town_code, f[11] AS town, f[12] AS school_type, f[13] AS email,
       f[14] AS certified_email, f[15] AS website, kind
FROM {_records_sql("registry", 15)}
"""

LOADED_ENROLMENT = f"""
WITH {_FILES},
delivered AS (
    SELECT file_name, school_year, f[1] AS school_code, f[2] AS students, f[3] AS irc_students
    FROM {_records_sql("enrolment", 3)} WHERE header[2:] = ['NUMEROSTUDENTI', 'STUDENTIIRC']
),
{build_typed_enrolment_ctes("delivered")}
SELECT file_name, school_year, school_code, students, irc_students, quality_flag FROM unmasked
WHERE file_name NOT IN (SELECT file_name FROM unmasked WHERE students IS NULL)
"""

LISTED_REPORT_FROM_FILES = f"""
SELECT count(*) AS classes, a.title, s.school_code,
       first(s.parent_code ORDER BY s.parent_code NULLS FIRST) AS parent_code,
       s.school_name, s.school_type, s.town,
       first(s.province ORDER BY s.parent_code NULLS FIRST, s.province NULLS FIRST) AS province,
       s.region
FROM (SELECT * FROM ({LOADED_ADOPTIONS}) WHERE edition = 202425 AND {IS_LISTED}) a
LEFT JOIN (SELECT * FROM ({LOADED_REGISTRY})
           WHERE school_year = 202425
             AND file_name IN (SELECT file_name FROM csv_files WHERE edition = 202425)) s
       ON s.school_code = a.school_code
GROUP BY a.title, s.school_code, s.school_name, s.school_type, s.town, s.region
"""

TYPED_ADOPTIONS_2025 = f"""
SELECT * EXCLUDE (edition) REPLACE ({number("grade")} AS grade)
FROM adoptions WHERE edition = 202526
"""

ROWS_PER_SOURCE = """
WITH mentions AS (
    SELECT dataset, source_file, true AS receipt FROM source_files
    UNION ALL SELECT 'adoptions', source_file, false FROM adoptions
    UNION ALL SELECT 'registry', source_file, false FROM school_registry
    UNION ALL SELECT 'enrolment', source_file, false FROM enrolment
)
SELECT dataset, source_file, bool_or(receipt) AS recorded,
       count(*) FILTER (NOT receipt) AS row_count
FROM mentions GROUP BY dataset, source_file
"""

BUILD_ATTEMPTS = """
WITH expected AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS day,
           (SELECT count(*) FROM school_registry r WHERE f.dataset = 'registry'
            AND r.source_file = f.source_file AND r.edition = f.edition) AS schools,
           (SELECT count(*) FROM adoptions a WHERE f.dataset = 'adoptions'
            AND a.source_file = f.source_file AND a.edition = f.edition) AS books
    FROM source_files f WHERE dataset IN ('registry', 'adoptions')
)
SELECT edition, attempt_day, if(max(day) > attempt_day, 'stopped', 'built') AS status,
       count(*) FILTER (day <= attempt_day) AS present_files,
       count(*) FILTER (day > attempt_day) AS absent_files,
       min(source_file) FILTER (day > attempt_day) AS first_absent,
       if(status = 'built', sum(schools), 0)::BIGINT AS school_rows,
       if(status = 'built', sum(books), 0)::BIGINT AS adoption_rows
FROM (SELECT DISTINCT edition, day AS attempt_day FROM expected) JOIN expected USING (edition)
GROUP BY edition, attempt_day
"""

_CELLS = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, * FROM (SELECT COLUMNS(* EXCLUDE ({excluded_columns}))::VARCHAR FROM {table})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))"""
    for dataset, table, excluded_columns in [
        ("adoptions", "adoptions", "edition"),
        (
            "registry",
            "school_registry",
            "edition, kind, parent_name, school_feature, head_office, all_through_site, "
            "teaching_site",
        ),
        ("enrolment", "enrolment", "school_year"),
    ]
)

COLUMN_PROFILES = f"""
WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY dataset, source_file, column_name, value) AS times
    FROM ({_CELLS})
)
SELECT dataset, source_file, column_name, count(*) AS row_count,
       count(*) - count(value) AS null_rows, count(*) FILTER (value = '') AS empty_rows,
       count(*) FILTER (value <> trim(value, ' ')) AS padded_rows,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
       first(value ORDER BY times DESC, value) AS top_value, max(times) AS top_rows
FROM cells GROUP BY dataset, source_file, column_name
"""

REGIONAL_FILES = """
WITH registered AS (FROM school_registry WHERE school_year = edition AND region <> ''),
homes AS (SELECT edition, school_code, min(region) AS region FROM registered GROUP BY ALL),
placed AS (
    SELECT edition, region, source_file,
           10 * count(*) OVER (PARTITION BY edition, source_file, region)
           > 9 * count(*) OVER (PARTITION BY edition, source_file) AS own
    FROM adoptions JOIN homes USING (edition, school_code)
)
SELECT edition, region, count(DISTINCT source_file) FILTER (own) AS own_files,
       count(*) FILTER (own) AS own_rows, count(*) FILTER (NOT own) AS other_rows,
       if(own_files > 0, 'delivered', if(other_rows > 0, 'elsewhere', 'missing')) AS status
FROM (SELECT DISTINCT edition, region FROM registered) LEFT JOIN placed USING (edition, region)
GROUP BY edition, region
"""
