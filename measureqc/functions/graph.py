"""Connected components with DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.staging import stage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (undirected, both ends among
    the nodes). In each round every end of an edge takes its smallest neighbour as parent, if that
    is smaller than itself, and then its parent's parent. Both ends of each edge are replaced by
    these labels, and edges inside one component and repeated ones are dropped. So the edges
    shrink from round to round, a hub keeps one edge per component around it, and the loop ends
    when none is left. Returns (id, component).
    """
    labels = nodes.select("id").distinct().withColumn("component", F.col("id"))
    left = stage(_between(edges.select("src", "dst")), "component-edges")
    while left.take(1):
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        parent = both.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("to"))
        parent = parent.select("id", F.least("id", "to").alias("to"))
        parent = stage(
            parent.alias("p").join(parent.alias("q"), F.col("p.to") == F.col("q.id"))
            .select(F.col("p.id").alias("id"), F.col("q.to").alias("to")),
            "component-parents",
        )
        labels = _relabel(labels, "component", parent)
        left = stage(_between(_relabel(_relabel(left, "src", parent), "dst", parent)), "component-edges")
    return labels


def _relabel(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    to = parent.select(F.col("id").alias(column), F.col("to").alias("_to"))
    return rows.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to").select(*rows.columns)


def _between(edges: DataFrame) -> DataFrame:
    """Each edge once, from the smaller to the larger end, without loops."""
    return (edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .where("src != dst").distinct())
