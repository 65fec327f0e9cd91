"""Connected components of a graph, as iterated DataFrame joins.

Every round contracts the graph: each node moves to the neighbour (or itself)
that comes first in a random order drawn for the round, edges follow their
ends, and edges that became loops or repeats go. The order is a hash of node
and round, so a retried task sees the same one. A round removes a constant
share of the nodes in expectation whatever the graph's shape, so a chain takes
a number of rounds that grows with the logarithm of its length. The loop ends
when no edge is left.

A node with very many edges is combined by partial aggregation before its
shuffle, and the joins read checkpointed tables, so Spark can split a hot key.
The joins are merge joins: a broadcast would pass each round's nodes through the
driver, which keeps them until its next garbage collection.
Checkpoints go to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitmetrics.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) per node of ``edges``; component is one node of the component.

    ``edges`` has one row per link between the nodes in columns ``a`` and ``b``,
    in either direction; repeats are fine, rows with a NULL end are ignored and
    a node linked only to itself is its own component.
    """
    checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    links = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = links.distinct().checkpoint()
    moves = []
    while not moves or not links.isEmpty():
        def drawn(node: str):
            return F.struct(F.xxhash64(F.lit(len(moves)), node), F.col(node).alias("to"))

        first = links.groupBy("a").agg(F.min(drawn("b")).alias("best"))
        move = first.select(F.col("a").alias("node"),
                            F.least(drawn("a"), "best")["to"].alias("to")).checkpoint()
        links = (
            links.join(move.toDF("a", "new_a").hint("merge"), "a").join(
                move.toDF("b", "new_b").hint("merge"), "b")
            .where("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .distinct().checkpoint()
        )
        moves.append(move)
    found = moves.pop()
    while moves:
        found = moves.pop().join(found.toDF("to", "end").hint("merge"), "to", "left").select(
            "node", F.coalesce("end", "to").alias("to")).checkpoint()
    return found.toDF("node", "component")


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, right, component) per distinct edge; component is the smallest left node.

    ``edges`` holds one row per link; rows with a NULL end are ignored.
    """
    links = edges.select(left, right).dropna().distinct()
    found = connected_components(
        links.select(F.struct(F.lit(0).alias("side"), F.col(left).alias("id")).alias("a"),
                     F.struct(F.lit(1).alias("side"), F.col(right).alias("id")).alias("b")),
        "a", "b")
    labels = found.where("node.side = 0").select(F.col("node.id").alias(left), "component")
    smallest = labels.groupBy("component").agg(F.min(left).alias("smallest"))
    labels = labels.join(smallest.hint("merge"), "component").select(left, F.col("smallest").alias("component"))
    return links.join(labels.hint("merge"), left).select(left, right, "component")


def supplier_sku_components(forecast_lines: DataFrame) -> DataFrame:
    """Groups of SKUs linked through shared suppliers, pooled over all forecasts.

    One row per SKU with a supplier link: its component (the smallest SKU code
    in it) and the number of distinct SKUs and suppliers in the component.
    """
    linked = bipartite_components(forecast_lines, "sku_code", "supplier_code")
    sizes = linked.groupBy("component").agg(
        F.count_distinct("sku_code").cast("long").alias("component_skus"),
        F.count_distinct("supplier_code").cast("long").alias("component_suppliers"),
    )
    skus = linked.select("sku_code", "component").distinct()
    return skus.join(sizes.hint("merge"), "component").select(
        "sku_code", "component", "component_skus", "component_suppliers")
