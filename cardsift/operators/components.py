"""Compute connected components of arbitrarily large graphs using only joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.operators.skew import HOT_KEY_ROWS, skew_join
from cardsift.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by the edges ``(a, b)``.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). Each iteration relabels a node with the lowest-hashing node among itself
    and its neighbours, then drops self-loops. The graph shrinks by a constant factor per iteration,
    so even a long chain converges in O(log n) iterations. Each component is identified by one of
    its nodes.
    """
    iterations = []
    edges = materialize(_to_undirected_edges(input_edges))
    while num_edges := edges.count():
        hot_keys = None if num_edges > HOT_KEY_ROWS else ()
        labels = materialize(_find_min_hash_neighbours(edges, seed=len(iterations)))
        for endpoint in ("a", "b"):
            labelled_edges = skew_join(
                edges,
                labels.withColumnRenamed("node", endpoint),
                endpoint,
                "inner",
                hot_keys,
            )
            edges = labelled_edges.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges = materialize(_to_undirected_edges(edges))
        iterations.append((labels, hot_keys))

    components = (
        iterations.pop()[0] if iterations else edges.toDF("node", "component").limit(0)
    )
    for labels, hot_keys in reversed(iterations):
        joined = skew_join(
            labels, components.toDF("component", "later"), "component", busy=hot_keys
        )
        components = materialize(
            joined.select("node", F.coalesce("later", "component").alias("component"))
        )
    return components


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_endpoint = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )
