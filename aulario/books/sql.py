"""DuckDB SQL reference queries for the book jobs."""

from aulario.sql import (
    CORRECTED_ADOPTIONS,
    IS_RETAINED_SUBJECT,
    SCHOOL_REGIONS,
    VALID_PRICE,
    ascii_upper,
)


def _mode_subquery(column: str) -> str:
    return f"""(
    SELECT {column} FROM corrected c
    WHERE c.edition = b.edition AND c.isbn = b.isbn AND {column} <> ''
    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
) AS {column}"""


BOOK_CATALOGUE = f"""
WITH {CORRECTED_ADOPTIONS},
books AS (
    SELECT edition, isbn, count(DISTINCT nullif(title, '')) AS title_variants,
           count(*) AS adoption_rows, count(DISTINCT school_code) AS schools
    FROM corrected WHERE isbn <> '' GROUP BY edition, isbn
)
SELECT edition, isbn, {_mode_subquery("title")}, {_mode_subquery("authors")}, {_mode_subquery("publisher")},
       {_mode_subquery("subject")}, title_variants, adoption_rows, schools
FROM books b
"""

SUGGESTED_ISBN_CORRECTIONS = """
WITH counts AS (
    SELECT isbn, title, publisher, volume, count(*) AS n FROM adoptions
    WHERE isbn <> '' AND title <> '' AND publisher <> '' AND volume <> '' GROUP BY ALL
),
usual_books AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY n DESC, title, publisher, volume) = 1
),
usual_isbns AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY title, publisher, volume ORDER BY n DESC, isbn) = 1
)
SELECT b.isbn, i.isbn AS suggested_isbn, title, b.n AS wrong_rows, i.n AS suggested_rows
FROM usual_books b JOIN usual_isbns i USING (title, publisher, volume) WHERE b.isbn <> i.isbn
"""

BOOK_FAMILIES = """
WITH RECURSIVE pairs AS (
    SELECT isbn, title, count(*) AS n FROM adoptions WHERE isbn <> '' AND title <> '' GROUP BY ALL
),
links AS (
    SELECT isbn, title FROM pairs
    QUALIFY 10 * n >= sum(n) OVER (PARTITION BY isbn) OR 10 * n >= sum(n) OVER (PARTITION BY title)
),
reach AS (
    SELECT isbn, isbn AS other FROM pairs
    UNION
    SELECT r.isbn, b.isbn
    FROM reach r JOIN links a ON a.isbn = r.other JOIN links b ON b.title = a.title
)
SELECT r.isbn, min(other) AS family_isbn, count(DISTINCT other) AS family_isbns,
       count(DISTINCT title) AS family_titles
FROM reach r LEFT JOIN links l ON l.isbn = r.other GROUP BY r.isbn
"""

UNLISTED_ALTERNATIVE_BOOKS = f"""
WITH {CORRECTED_ADOPTIONS},
unlisted AS (SELECT *, {IS_RETAINED_SUBJECT} AS kept FROM corrected WHERE isbn <> '' AND NOT listed),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY edition, isbn, kept, title) AS title_rows FROM unlisted
)
SELECT edition, isbn,
       first(c.title ORDER BY title_rows DESC, c.title)
           FILTER (kept AND c.title IS NOT NULL) AS title,
       count(*) FILTER (kept) AS kept_rows, count(DISTINCT school_code) FILTER (kept) AS schools,
       count(*) FILTER (kept) / count(*) AS kept_share
FROM counted c GROUP BY edition, isbn HAVING kept_rows > 0
"""

PRUNING_IMPACT = f"""
WITH {CORRECTED_ADOPTIONS},
judged AS (SELECT *, ({IS_RETAINED_SUBJECT}) IS FALSE AS deleted FROM corrected WHERE listed),
marked AS (
    SELECT *, bool_and(deleted) OVER (PARTITION BY edition, school_code) AS lost FROM judged
)
SELECT edition, subject, count(*) AS rows_lost, count(DISTINCT school_code) AS schools_affected,
       count(DISTINCT school_code) FILTER (lost) AS schools_lost
FROM marked WHERE deleted GROUP BY edition, subject
"""

SUBJECT_LABEL_DRIFT = f"""
WITH labels_seen AS (
    SELECT subject,
           trim(regexp_replace({ascii_upper("subject")}, ' +', ' ', 'g'), ' ') AS normal_form,
           count(*) FILTER (edition = 202425) AS rows_before,
           count(*) FILTER (edition = 202526) AS rows_after
    FROM adoptions WHERE edition IN (202425, 202526) AND subject IS NOT NULL GROUP BY subject
)
SELECT *,
       first_value(CASE WHEN rows_before > 0 THEN subject END)
           OVER (PARTITION BY normal_form ORDER BY rows_before DESC, subject) AS main_before,
       first_value(CASE WHEN rows_after > 0 THEN subject END)
           OVER (PARTITION BY normal_form ORDER BY rows_after DESC, subject) AS main_after
FROM labels_seen
"""

TOP_BOOKS_BY_REGION = f"""
WITH {SCHOOL_REGIONS},
counts AS (
    SELECT edition, region, level, subject, isbn, count(DISTINCT a.school_code) AS schools
    FROM adoptions a JOIN regions r ON r.school_code = a.school_code AND r.school_year = a.edition
    WHERE a.school_code <> '' AND level <> '' AND subject <> '' AND isbn <> ''
      AND region IS NOT NULL
    GROUP BY ALL
)
SELECT edition, region, level, subject,
       row_number() OVER (PARTITION BY edition, region, level, subject
                          ORDER BY schools DESC, isbn)::INT AS place,
       isbn, schools
FROM counts QUALIFY place <= 5
"""

PUBLISHER_SHARE = f"""
WITH tidied AS (
    SELECT edition, {ascii_upper("trim(level, ' ')")} AS level,
           {ascii_upper("trim(subject, ' ')")} AS subject,
           {ascii_upper("trim(publisher, ' ')")} AS publisher, newly_adopted
    FROM adoptions
)
SELECT edition, level, subject, publisher, count(*) AS adoption_rows,
       count(*) FILTER (newly_adopted = 'Si') AS new_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY edition, level, subject) AS share
FROM tidied WHERE level <> '' AND subject <> '' AND publisher <> ''
GROUP BY edition, level, subject, publisher
"""

CLASS_BOOK_COST = f"""
WITH bought AS (
    SELECT edition, school_code, grade, section, track, max({VALID_PRICE}) AS amount
    FROM adoptions
    WHERE to_buy = 'Si' AND isbn <> '' AND school_code IS NOT NULL AND grade IS NOT NULL
      AND section IS NOT NULL AND track IS NOT NULL
    GROUP BY edition, school_code, grade, section, track, isbn
)
SELECT edition, school_code, grade, section, track, count(*) AS books,
       count(*) - count(amount) AS unpriced_books, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS cost
FROM bought GROUP BY edition, school_code, grade, section, track
"""

PRICE_CHANGES = f"""
WITH counts AS (
    SELECT edition, isbn, {VALID_PRICE} AS amount, count(*) AS n
    FROM adoptions WHERE isbn <> '' AND amount > 0 GROUP BY ALL
),
usual AS (
    SELECT edition, isbn, first(amount ORDER BY n DESC, amount) AS price, sum(n)::BIGINT AS priced
    FROM counts GROUP BY edition, isbn
)
SELECT isbn, b.price AS price_before, a.price AS price_after, a.priced AS rows_after,
       ((a.price - b.price)::DECIMAL(28, 2) * a.priced)::DECIMAL(28, 2) AS extra_cost
FROM usual b JOIN usual a USING (isbn) WHERE b.edition = 202425 AND a.edition = 202526
"""

BOOK_LIST_TURNOVER = f"""
WITH {CORRECTED_ADOPTIONS},
books AS (
    SELECT school_code, min(edition) AS first_in, max(edition) AS last_in FROM corrected
    WHERE edition IN (202425, 202526) AND school_code <> '' AND isbn <> ''
    GROUP BY school_code, isbn
)
SELECT school_code, count(*) FILTER (first_in <> last_in) AS kept,
       count(*) FILTER (last_in = 202425) AS dropped, count(*) FILTER (first_in = 202526) AS added,
       count(*) FILTER (first_in = last_in) / count(*) AS turnover
FROM books GROUP BY school_code
"""


def _frequent_itemsets_cte(size: int) -> str:
    return f"""
held_{size} AS (
    SELECT h.class, h.isbns || ',' || b.isbn AS isbns, b.isbn
    FROM held_{size - 1} h JOIN held_1 b ON b.class = h.class AND b.isbn > h.isbn
    QUALIFY count(*) OVER (PARTITION BY h.isbns, b.isbn) >= (SELECT classes FROM support)
)"""


FREQUENT_BOOK_SETS = f"""
WITH held_1 AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY school_code, grade, section, track) AS class,
           isbn AS isbns, isbn
    FROM adoptions
    WHERE edition = 202425 AND level = 'EE' AND isbn <> '' AND school_code IS NOT NULL
      AND grade IS NOT NULL AND section IS NOT NULL AND track IS NOT NULL
),
support AS (SELECT greatest(5, count(DISTINCT class) / 1000) AS classes FROM held_1),
{_frequent_itemsets_cte(2)}, {_frequent_itemsets_cte(3)}, {_frequent_itemsets_cte(4)}, {_frequent_itemsets_cte(5)}
SELECT isbns, 2 AS books, count(*) AS classes FROM held_2 GROUP BY isbns
UNION ALL SELECT isbns, 3, count(*) FROM held_3 GROUP BY isbns
UNION ALL SELECT isbns, 4, count(*) FROM held_4 GROUP BY isbns
UNION ALL SELECT isbns, 5, count(*) FROM held_5 GROUP BY isbns
"""
