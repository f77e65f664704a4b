"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each step joins every node to its smallest neighbour and links what is left.
    Only nodes smaller than all their neighbours remain, so few steps are needed,
    and a node with very many links costs no more than the links themselves.
    """
    links = stored(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy(F.col("a").alias("child")).agg(F.min("b").alias("parent"))
                         .select("child", F.least("child", "parent").alias("parent")), "parents")
        labels = stored(labels.join(parents, F.col("component") == F.col("child"), "left")
                        .select("node", F.coalesce("parent", "component").alias("component")), "labels")
        of_a, of_b = (parents.select(F.col("child").alias(x), F.col("parent").alias(f"{x}_parent")) for x in "ab")
        links = stored(links.join(of_a, "a").join(of_b, "b").filter("a_parent <> b_parent")
                       .select(F.least("a_parent", "b_parent").alias("a"), F.greatest("a_parent", "b_parent").alias("b"))
                       .distinct(), "links")
    return labels
