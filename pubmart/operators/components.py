"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubmart.session import Workspace


def _towards_smallest(work: Workspace, links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of every node at the smallest node among them.

    With ``larger_only`` a node redirects its larger neighbours, otherwise its
    smaller ones and itself. The smallest neighbours are written first: a
    join of two stored tables can be split where one node has very many links.
    """
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(back) if larger_only else links
    least = work.put("least", around.groupBy("a").agg(F.min("b").alias("m")))
    joined = around.join(least, "a").withColumn("m", F.least("m", "a"))
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(work: Workspace, links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node, as (``node``, ``root``).

    ``links`` has two columns of one comparable type, in either order. Large
    and small stars alternate until nothing changes, which takes a number of
    steps that grows with the logarithm of the largest component. Nodes
    without links to another node, and links with a null end, are left out.
    """
    one, two = links.columns
    tidy = links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
    tidy = tidy.where(F.col(one).isNotNull() & F.col(two).isNotNull()).where("a > b").distinct()
    edges, before = work.put("edges", tidy), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        edges = work.put("edges", _towards_smallest(work, edges, larger_only=True))
        edges = work.put("edges", _towards_smallest(work, edges, larger_only=False))
