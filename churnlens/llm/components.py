"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.staging import cut
from churnlens.session import round_tables


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is one of its nodes.

    In each round every node moves to the neighbour, or itself, that a fresh
    hash puts first, and links follow their ends. A constant share of the nodes
    disappears in each round, whatever the shape of the graph, so rounds grow
    with the logarithm of the largest component.
    """
    with round_tables(links.sparkSession) as store:
        links = store(links.select("a", "b").where("a <> b"))
        placed = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
        turn = 0
        while not links.isEmpty():
            turn += 1
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            first = F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("h"), F.col("b").alias("to")))
            own = F.struct(F.xxhash64("a", F.lit(turn)).alias("h"), F.col("a").alias("to"))
            moves = store(both.groupBy("a").agg(first.alias("best")).select(
                F.col("a").alias("node"), F.least("best", own)["to"].alias("to")))
            links = store(links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("_a")), "a")
                          .join(moves.select(F.col("node").alias("b"), F.col("to").alias("_b")), "b").where("_a <> _b")
                          .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
            if turn == 1:
                placed = moves.select("node", F.col("to").alias("component"))
            else:
                step = moves.select(F.col("node").alias("component"), "to")
                placed = store(placed.join(step, "component", "left")
                               .select("node", F.coalesce("to", "component").alias("component")))
        return cut(placed)
