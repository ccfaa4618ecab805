"""Connected components of a graph that may be as large as its source tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, root`` for each node of ``links`` (columns ``a`` and ``b``) but the roots.

    The root is the smallest node that can be reached.  Each round hangs every
    node's neighbours on the smallest one, first the larger neighbours, then
    the smaller ones, until only stars are left.  Rounds grow with the
    logarithm of a component's size, and no round gathers a node's neighbours.
    ``keep`` stores a round's links in a shared folder and gives them back.
    """
    links = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        lower = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = keep(lower.unionByName(least.withColumnRenamed("least", "b")).distinct())
