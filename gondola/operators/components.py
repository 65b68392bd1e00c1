"""Connected components by iterative graph contraction.

Each node is labelled with its lowest-hash neighbour, including itself, and nodes with the same label are merged.
The graph shrinks by a constant factor per iteration, even for long chains, so the number of iterations is
logarithmic (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from gondola.operators.joins import lookup_join
from gondola.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, which is identified by one of its members.

    ``edge_list`` must have two columns of non-null nodes. Edge direction and duplicate edges are ignored.
    """
    directed = edge_list.toDF("node", "neighbour")
    edges = _simplify_edges(
        directed.select(
            inline(array(_edge("node", "neighbour"), _edge("neighbour", "node")))
        )
    )
    label_history = []
    while not edges.isEmpty():
        iteration = len(label_history)
        min_hash_node = F.min(
            least(_ranked_node("node", iteration), _ranked_node("neighbour", iteration))
        )["name"]
        labels = materialize(
            edges.groupBy("node").agg(min_hash_node.alias("component"))
        )
        label_history.append(labels)
        # Edges are symmetric, so two rounds of relabelling the source and reversing the edge relabel both endpoints.
        half_relabelled = _relabel_and_reverse_edges(
            lookup_join(edges, labels, "node", "inner", rescan=True)
        )
        edges = _simplify_edges(
            _relabel_and_reverse_edges(
                lookup_join(half_relabelled, labels, "node", "inner")
            )
        )

    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for labels in reversed(label_history):
        joined = lookup_join(
            labels, components.toDF("component", "later_name"), "component", rescan=True
        )
        components = materialize(
            joined.select(
                "node", coalesce("later_name", "component").alias("component")
            )
        )
    return components


def _edge(node: str, neighbour: str) -> Column:
    return struct(col(node).alias("node"), col(neighbour).alias("neighbour"))


def _ranked_node(node: str, iteration: int) -> Column:
    return struct(xxhash64(lit(iteration), node).alias("rank"), col(node).alias("name"))


def _relabel_and_reverse_edges(labelled_edges: DataFrame) -> DataFrame:
    return labelled_edges.select(
        col("neighbour").alias("node"), col("component").alias("neighbour")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.where(col("node") != col("neighbour")).distinct())
