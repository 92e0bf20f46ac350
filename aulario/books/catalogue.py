"""Build a book catalogue by reconciling inconsistent metadata in the adoption rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    least,
    lit,
    struct,
    substr,
    when,
)

from aulario.functions.text import all_non_empty, not_null
from aulario.operators.graphs import connected_components
from aulario.operators.joins import lookup_join
from aulario.operators.ranking import most_frequent
from aulario.sources.scratch import materialize

DESCRIPTION_COLUMNS = ("title", "authors", "publisher", "subject")
BOOK_KEY = ("title", "publisher", "volume")

# Link an ISBN and a title if the pair accounts for at least 1 in N rows of either.
FAMILY_LINK_RARITY = 10


def book_catalogue(adoptions: DataFrame) -> DataFrame:
    """Return one record per edition and ISBN, with the mode of each description column."""
    key_cols = ["edition", "isbn"]
    books = adoptions.filter(all_non_empty("isbn"))
    adoption_counts = books.groupBy(*key_cols).agg(
        count("*").alias("adoption_rows"),
        count_distinct("school_code").alias("schools"),
    )
    descriptions = get_most_common_values(books, key_cols, DESCRIPTION_COLUMNS)
    return descriptions.select(*key_cols, *DESCRIPTION_COLUMNS, "title_variants").join(
        adoption_counts, key_cols
    )


def get_most_common_values(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each column's most common non-empty value and ``<column>_variants`` count per key.

    Identical rows are pre-aggregated and all columns are processed together, so the input is read
    and shuffled once regardless of the number of columns.
    """
    value_counts = (
        df.groupBy(*key_cols, *value_cols)
        .count()
        .unpivot([*key_cols, "count"], list(value_cols), "description", "value")
        .groupBy(*key_cols, "description", "value")
        .agg(F.sum("count").alias("count"))
    )
    value_exprs = {
        name: when((col("description") == name) & all_non_empty("value"), col("value"))
        for name in value_cols
    }
    return value_counts.groupBy(*key_cols).agg(
        *(
            most_frequent(expr, col("count")).alias(name)
            for name, expr in value_exprs.items()
        ),
        *(count(expr).alias(f"{name}_variants") for name, expr in value_exprs.items()),
    )


def suggest_isbn_corrections(adoptions: DataFrame) -> DataFrame:
    """Suggest corrections for ISBNs whose most frequent book usually has a different ISBN.

    A book is identified by title, publisher and volume. Review the suggestions manually before
    adding them to an edition's corrections.
    """
    counts = (
        adoptions.filter(all_non_empty("isbn", *BOOK_KEY))
        .groupBy("isbn", *BOOK_KEY)
        .count()
    )
    row_count = col("count")
    top_book_per_isbn = (
        counts.groupBy("isbn")
        .agg(
            most_frequent(
                struct(*BOOK_KEY, row_count.alias("wrong_rows")), row_count
            ).alias("usual")
        )
        .select("isbn", "usual.*")
    )
    suggestion = struct(
        col("isbn").alias("suggested_isbn"), row_count.alias("suggested_rows")
    )
    top_isbn_per_book = (
        counts.groupBy(*BOOK_KEY)
        .agg(most_frequent(suggestion, row_count).alias("usual"))
        .select(*BOOK_KEY, "usual.*")
    )
    return (
        lookup_join(top_book_per_isbn, top_isbn_per_book, BOOK_KEY, "inner")
        .filter(col("isbn") != col("suggested_isbn"))
        .select("isbn", "suggested_isbn", "title", "wrong_rows", "suggested_rows")
    )


def book_families(
    adoptions: DataFrame, inverse_min_share: int = FAMILY_LINK_RARITY
) -> DataFrame:
    """Cluster related ISBNs and title variants into families, identified by their smallest ISBN.

    Pairs that are rare for both the ISBN and the title are treated as data entry errors and not
    linked; otherwise a few wrong ISBNs would merge the whole catalogue into one component.
    """
    # ISBNs and titles are nodes of a bipartite graph, distinguished by a one-letter prefix.
    isbn_node, title_node = (
        concat(lit(prefix), name) for prefix, name in (("i", "isbn"), ("t", "title"))
    )
    pair_counts = materialize(
        adoptions.filter(all_non_empty("isbn", "title"))
        .groupBy("isbn", "title")
        .count()
        .select(title_node.alias("source"), isbn_node.alias("target"), "count")
    )
    edges = pair_counts
    for endpoint in ("source", "target"):
        totals = pair_counts.groupBy(endpoint).agg(
            F.sum("count").alias(f"{endpoint}_rows")
        )
        edges = lookup_join(edges, totals, [endpoint], "inner")
    edges = edges.filter(
        col("count") * inverse_min_share >= least("source_rows", "target_rows")
    )
    nodes = pair_counts.select(
        explode(array("source", "target")).alias("node")
    ).distinct()

    is_isbn = col("node").startswith("i")
    members = materialize(
        connected_components(nodes, edges).select(
            "component", when(is_isbn, substr("node", lit(2))).alias("isbn")
        )
    )
    families = members.groupBy("component").agg(
        F.min("isbn").alias("family_isbn"),
        count("isbn").alias("family_isbns"),
        count_if(isnull("isbn")).alias("family_titles"),
    )
    isbns = members.filter(not_null("isbn"))
    return lookup_join(isbns, families, ["component"], "inner", salted=True).drop(
        "component"
    )
