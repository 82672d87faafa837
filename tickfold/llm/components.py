"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of nodes, in any order and direction.  Returns
    (node, component) for every node that occurs in them.

    Two steps alternate until nothing changes.  Each node first ties its
    larger neighbours to the smallest neighbour, then itself and its smaller
    neighbours.  The graph turns into stars around the smallest nodes after
    a number of rounds that grows with the logarithm of its size.  The
    smallest neighbour is an aggregate, combined before the shuffle, so a
    node with very many links costs no task more than others.
    """
    a, b = links.columns
    edges = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        # Larger neighbours go to the smallest node in sight.
        edges = (
            both.where("to > node")
            .join(least, "node")
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .distinct()
        )
        # Smaller neighbours, and the node itself, go to the smallest of them.
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        edges = checkpointed(
            edges.join(least, "node")
            .select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
            .where("node > to")
            .distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("to").alias("node")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(roots.select("node", F.col("node").alias("component")))
