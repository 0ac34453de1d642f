"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration assigns the nodes a new random order and merges every node into the minimum of itself
and its neighbors. This removes a constant fraction of the nodes regardless of graph topology.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.checkpoints import Checkpoint, checkpoint
from tallyhouse.operators.lookups import Lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by an edge (``a``, ``b``).

    Nodes are 64-bit integers, and each component is labeled with one of its nodes.
    """
    edges = _distinct_edges(input_edges)
    contractions = []
    while edges.count:
        leaders = Lookup.of(_elect_leaders(edges.rows, seed=len(contractions)))
        contractions.append(leaders)
        src_mapped_df = leaders.joined_to(
            edges.rows.selectExpr("a AS node", "b"), ["node"]
        )
        mapped_df = leaders.joined_to(
            src_mapped_df.selectExpr("leader AS a", "b AS node"), ["node"]
        )
        edges = _distinct_edges(mapped_df.selectExpr("a", "leader AS b"))

    labels = (contractions.pop().rows if contractions else edges.rows).toDF(
        "node", "component"
    )
    for leaders in reversed(contractions):
        leader_labels = Lookup.of(labels.withColumnRenamed("node", "leader"))
        joined_df = leader_labels.joined_to(leaders.rows, ["leader"], "left")
        labels = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _distinct_edges(edges: DataFrame) -> Checkpoint:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return checkpoint(canonical_edges.distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("leader")
    )
