"""Shared parts of the DuckDB statements that say, in plain SQL, what each query returns.

Each package keeps its statements in its own ``sql`` module, and the tests compare the queries
with them. They are written for clarity and not for speed, and spell their constants out, so that
they share nothing with the code that they check. They read the tables of a data folder by name.
"""

CORRECTED_ISBN = """
CASE WHEN edition = 202425 AND isbn = '9788867227990' THEN '9788842632900' ELSE isbn END"""

IS_LISTED = f"coalesce({CORRECTED_ISBN} IN (SELECT isbn FROM listed_books), false)"

CORRECTED_ADOPTIONS = f"""
corrected AS (
    SELECT * REPLACE ({CORRECTED_ISBN} AS isbn), {IS_LISTED} AS listed FROM adoptions
)"""

IS_RETAINED_SUBJECT = """
CASE edition
    WHEN 202425 THEN subject IN (
        'ADOZIONE ALTERNATIVA ART. 156 D.L. 297/94 ', 'IRC O ATTIVITA ALTERNATIVE')
    WHEN 202526 THEN subject IN (
        'ADOZIONE ALTERNATIVA ART. 156 D.L. 297/94', 'RELIGIONE CATTOLICA/ATTIVITA'' ALTERNATIVA')
END"""

VALID_PRICE = """
CASE WHEN regexp_full_match(price, '[0-9]{1,6}([.,][0-9]{1,2})?')
     THEN try_cast(replace(price, ',', '.') AS DECIMAL(18, 2)) END"""

SCHOOL_REGIONS = """
regions AS (
    SELECT school_year, school_code, min(region) AS region
    FROM school_registry GROUP BY school_year, school_code
)"""


def number(text: str) -> str:
    """The integer that a text of one to nine digits stands for, outer spaces ignored."""
    return f"if(regexp_full_match({text}, ' *[0-9]{{1,9}} *'), try_cast({text} AS INT), NULL)"


def ascii_upper(text: str) -> str:
    """A text with a-z in upper case."""
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def build_registry_dedup_subquery(
    columns: str, registry: str = "school_registry"
) -> str:
    """A subquery with the least combination of some columns for each school and year."""
    return f"""(
    SELECT school_year, school_code, {columns} FROM {registry}
    WHERE school_year IS NOT NULL AND school_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school_year, school_code ORDER BY {columns}) = 1
)"""


def build_typed_enrolment_ctes(enrolment: str = "enrolment") -> str:
    """The tables ``unmasked``, ``typed`` (with a total) and ``usable`` (with a share)."""
    return f"""
unmasked AS (
    SELECT * EXCLUDE (students, irc_students),
           if(e.students = '<=3', 3, {number("e.students")})::BIGINT AS students,
           (CASE WHEN e.irc_students = '<=3' AND e.students <> '<=3' THEN 3
                 ELSE {number("e.irc_students")} END)::BIGINT AS irc_students,
           CASE WHEN e.students = '<=3' THEN 'NUMEROSTUDENTI<=3'
                WHEN e.irc_students = '<=3' THEN 'STUDENTIIRC<=3' END AS quality_flag,
           e.irc_students AS irc_text
    FROM {enrolment} e
),
typed AS (SELECT * FROM unmasked WHERE students IS NOT NULL),
usable AS (
    SELECT school_code, school_year, students, irc_students, irc_students / students AS share
    FROM typed
    WHERE school_code IS NOT NULL AND quality_flag IS NULL
      AND students > 0 AND irc_students IS NOT NULL
)"""


def is_jump(threshold: str) -> str:
    """Whether a row of ``series`` jumps from the one before it."""
    return f"""
CASE WHEN previous_share IS NULL THEN false
     WHEN least(share, previous_share) = 0 THEN share <> previous_share
     ELSE abs(share - previous_share) / least(share, previous_share) > {threshold} END"""


def build_jump_ctes(registry: str = "school_registry") -> str:
    """The tables ``series`` (the cohort's usable rows with their neighbours) and ``jumps``."""
    return f"""
series AS (
    SELECT *, lag(school_year) OVER w AS previous_year, lag(share) OVER w AS previous_share
    FROM usable
    WHERE school_code IN (SELECT school_code FROM {registry} WHERE school_year IN (202122, 202223))
    WINDOW w AS (PARTITION BY school_code ORDER BY school_year, students, irc_students)
),
jumps AS (SELECT * FROM series WHERE {is_jump("0.75")})"""


TYPED_ENROLMENT = build_typed_enrolment_ctes()

JUMP_CTES = f"{TYPED_ENROLMENT},{build_jump_ctes()}"

YEARLY_TOTALS = """
totals AS (
    SELECT school_year, school_code, sum(students)::BIGINT AS students,
           sum(usable.students - irc_students)::BIGINT AS opt_out
    FROM usable GROUP BY school_year, school_code
)"""
