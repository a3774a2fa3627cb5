"""Connected components using distributed union-find. Edges are never collected to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.skew import lookup
from reelwise.sources.workspace import discard, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each non-root ``node`` to its component's smallest node, as ``parent``.

    ``edges`` has the same two columns, with ``parent < node``. In each iteration, a node keeps its smallest parent
    and attaches its other parents to it (union), then every edge is redirected to its grandparent (path halving).
    Both steps use only aggregations and joins, so a very large component does not overload a single task.
    """
    edges = store(edges.distinct(), "links")
    while True:
        parents = edges.groupBy("node").agg(
            F.min("parent").alias("least"), F.count("*").alias("n_parents")
        )
        parents = store(parents, "parents")
        multi_parent_nodes = parents.filter("n_parents > 1").select("node")
        internal_nodes = parents.select("node").intersect(
            edges.select("parent").distinct()
        )
        if multi_parent_nodes.union(internal_nodes).isEmpty():
            discard(parents)
            return edges
        child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("parent")
        )
        merged = lookup(edges, parents, ["node"], "inner").select(
            child.alias("child"), F.col("least").alias("node")
        )
        halved = (
            lookup(merged, parents, ["node"])
            .select("child", F.coalesce("least", "node"))
            .toDF("node", "parent")
        )
        previous_edges = edges
        edges = store(halved.distinct(), "links")
        discard(previous_edges)
        discard(parents)
