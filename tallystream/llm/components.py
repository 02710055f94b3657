"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b), as (node, root).

    Each round hooks every node to its smallest neighbour and shrinks the link
    table to the links between different roots.  Nodes should be hashes: then
    a constant part of them disappears per round on average, whatever the
    shape of the graph.  A node with a great many links is reduced by partial
    aggregation before it is shuffled.  Every round is checkpointed.
    """
    links = (links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
             .where("a <> b").distinct().checkpoint())
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while not links.isEmpty():
        hooks = links.groupBy("a").agg(F.least("a", F.min("b")).alias("hook"))
        roots = (roots.join(hooks.withColumnRenamed("a", "root"), "root", "left")
                 .select("node", F.coalesce("hook", "root").alias("root")).checkpoint())
        links = (links.join(hooks, "a").select("b", F.col("hook").alias("to"))
                 .join(hooks.withColumnRenamed("a", "b"), "b")
                 .select(F.col("to").alias("a"), F.col("hook").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    return roots
