"""Connected components of a graph represented as an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020), which takes a logarithmic number of iterations regardless of graph diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunkhouse.storage.scratch import materialize, materialize_counted


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in the edges `(a, b)`, with a representative node as its `component`.

    The graph is contracted until no edges remain. Nodes that have only self-loops are excluded.
    """
    edges, edge_count = materialize_counted(_normalize_edges(edges))
    contractions = []
    while edge_count:
        node_mapping = materialize(_choose_neighbours(edges, len(contractions)))
        for end in ("a", "b"):
            edges = (
                edges.join(node_mapping.toDF(end, "target"), end)
                .drop(end)
                .withColumnRenamed("target", end)
            )
        edges, edge_count = materialize_counted(_normalize_edges(edges))
        contractions.append(node_mapping)

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for node_mapping in reversed(contractions):
        joined = node_mapping.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return materialize(labels) if contractions else labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks nodes by value, which collapses a star centred on its lowest node in one step.
    Each later iteration ranks by a new hash, so that no node numbering along a path can slow convergence.
    """

    def rank(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(iteration)) if iteration else F.col(node_col)

    lower_ranked = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), lower_ranked.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", rank("offer")).alias("target")
    )
