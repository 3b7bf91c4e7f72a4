"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import saved


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def _link_to_smallest(pairs: DataFrame) -> DataFrame:
    """Each (node, near) pair with the smallest of the node and all near it.

    The centre of a star is near to everything in it. The minima are saved, so
    that both sides of the join are plain shuffles: adaptive execution splits
    such a node's pairs among tasks.
    """
    least = saved(pairs.groupBy(F.col("node").alias("of")).agg(F.min("near").alias("least")), "least")
    return pairs.join(least, F.col("node") == F.col("of")).withColumn("least", F.least("least", "node"))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of ``links`` but each component's smallest.

    Two steps alternate until nothing changes (Kiveris et al., 2014,
    "Connected Components in MapReduce and Beyond"): every node links its
    larger neighbours, then its smaller ones, to the smallest of them all.
    Each step is a grouped minimum and a join, the number of rounds grows with
    the logarithm of the size, and every round is saved.
    """
    node, root = F.greatest(a, b), F.least(a, b)
    edges = saved(links.select(node.alias("node"), root.alias("root")).where("node > root").distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.select("node", F.col("root").alias("near")).unionByName(
            edges.select(F.col("root").alias("node"), F.col("node").alias("near"))
        )
        larger = _link_to_smallest(both).where("near > node")
        larger = saved(larger.select(F.col("near").alias("node"), F.col("least").alias("near")).distinct(), "larger")
        smaller = _link_to_smallest(larger)
        edges = saved(
            smaller.select(F.col("near").alias("node"), F.col("least").alias("root"))
            .unionByName(smaller.select("node", F.col("least").alias("root")))
            .where("node > root")
            .distinct(),
            "links",
        )
    return edges
