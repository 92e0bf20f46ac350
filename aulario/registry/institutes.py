"""Parent institute hierarchies and networks, tracked across mergers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull

from aulario.functions.text import not_null
from aulario.operators.graphs import connected_components, find_roots
from aulario.operators.joins import lookup_join
from aulario.registry.lookups import is_valid_code
from aulario.schemas import SCHOOL_YEAR_KEY
from aulario.sources.scratch import materialize


def institute_roots(registry: DataFrame) -> DataFrame:
    """Return each school's root institute and hierarchy depth for each year.

    Mergers can create cycles in the parent links. Schools whose parent chain reaches a cycle have
    ``in_loop`` set and a null root.
    """
    nodes_df = (
        registry.filter(not_null(*SCHOOL_YEAR_KEY))
        .groupBy("school_year", col("school_code").alias("node"))
        .agg(F.min("parent_code").alias("parent"))
    )
    return find_roots(nodes_df, ["school_year"]).select(
        "school_year",
        col("node").alias("school_code"),
        col("root").alias("root_code"),
        col("depth").cast("int"),
        isnull("root").alias("in_loop"),
    )


def institute_networks(registry: DataFrame) -> DataFrame:
    """Find connected components of parent links across all years, labelled by their minimum code.

    Schools move between institutes within a network but never leave it, so aggregates by network
    are comparable across years.
    """
    edges_df = registry.select(
        col("school_code").alias("source"), col("parent_code").alias("target")
    )
    nodes_df = edges_df.select(explode(array("source", "target")).alias("node"))
    components_df = materialize(
        connected_components(
            nodes_df.filter(is_valid_code("node")).distinct(),
            edges_df.filter(is_valid_code("source") & is_valid_code("target")),
        )
    )
    networks_df = components_df.groupBy("component").agg(
        F.min("node").alias("network_code"), count("*").alias("network_size")
    )
    return lookup_join(
        components_df, networks_df, ["component"], "inner", salted=True
    ).select(col("node").alias("code"), "network_code", "network_size")
