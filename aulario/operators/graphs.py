"""Root finding and connected components, each in a logarithmic number of iterations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from aulario.operators.joins import lookup_join, mark_matches
from aulario.sources.scratch import Snapshot, materialize


def find_roots(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` by following its ``parent`` links.

    Expects one row per node and scope; links are resolved within a scope. A root is a node whose
    parent is null, itself or missing from the input. Root and depth are null for nodes whose path
    leads into a cycle.

    Uses pointer jumping: each iteration extends an unresolved path with the path of the node it
    has reached, doubling its length. The shortest resolvable path always resolves in the next
    iteration, so once an iteration resolves none, only cycles remain.
    """
    parent_keys = nodes.select(*scope, col("node").alias("parent"))
    is_child = col("has_parent") & (col("parent") != col("node"))
    paths = materialize(
        mark_matches(nodes, parent_keys, [*scope, "parent"], "has_parent").select(
            *scope,
            "node",
            when(is_child, col("parent")).otherwise(col("node")).alias("reached"),
            is_child.cast("long").alias("depth"),
            (~is_child).alias("ended"),
        )
    )
    resolved = []
    while paths.select("ended").distinct().count() == 2:
        next_hops = reduce(DataFrame.union, resolved, paths).select(
            *scope,
            col("node").alias("reached"),
            struct("reached", "depth", "ended").alias("onward"),
        )
        resolved.append(paths.filter("ended"))
        unresolved = paths.filter(~col("ended"))
        paths = materialize(
            lookup_join(
                unresolved, next_hops, [*scope, "reached"], "inner", salted=True
            ).select(
                *scope,
                "node",
                "onward.reached",
                (col("depth") + col("onward.depth")).alias("depth"),
                "onward.ended",
            )
        )
    return reduce(DataFrame.union, resolved, paths).select(
        *scope,
        "node",
        when(col("ended"), col("reached")).alias("root"),
        when(col("ended"), col("depth")).alias("depth"),
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with the ID of its connected ``component``.

    Links are undirected edges with ``source`` and ``target`` columns. The graph is contracted
    until no edges remain: each iteration merges the nodes that choose the same neighbour under a
    freshly seeded hash order, which shrinks any graph by a constant factor on average
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

    The first iteration maps each source to its minimum target, so many-to-one edges, such as
    schools to institutes, collapse immediately. Neighbours are chosen with plain aggregates, so
    a high-degree node's adjacency list is never collected. The result is materialized and the
    intermediate snapshots are discarded.
    """
    snapshots = [Snapshot(_clean_edges(links))]
    mappings = []
    while not (edges := snapshots[-1].rows).isEmpty():
        mapping = (
            _choose_merges_by_hash(edges, seed=len(mappings))
            if mappings
            else _min_target_per_node(edges)
        )
        mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "source", mapping), "target", mapping
        )
        snapshots.append(Snapshot(_clean_edges(relabelled)))

    # Each hash-based mapping covers every node of the next iteration, so they compose into one.
    # Composing in reverse joins each of the large early mappings only once.
    while len(mappings) > 2:
        next_mapping = mappings.pop()
        mappings[-1] = _relabel_nodes(mappings[-1], "merged", next_mapping)
    labelled = nodes.withColumn("component", col("node"))
    for mapping in mappings:
        labelled = _relabel_nodes(labelled, "component", mapping)
    components = materialize(labelled)
    for snapshot in snapshots:
        snapshot.discard()
    return components


def _clean_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )


def _min_target_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("source").alias("node")).agg(
        F.min("target").alias("merged")
    )


def _choose_merges_by_hash(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("order"), col(column).alias("name"))
        for column in ("source", "target")
    ]
    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("merged"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(col("node").alias(column), col("merged").alias("_new_name"))
    relabelled = lookup_join(df, labels, [column]).withColumn(
        column, coalesce("_new_name", column)
    )
    return relabelled.drop("_new_name")
