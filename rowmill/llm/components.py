"""Connected components of a link table, for graphs larger than one machine.

Alternating star contraction: every node's links are turned to its smallest
neighbour, first from the larger neighbours, then from the smaller ones, until
each component is a star around its smallest node. Rounds grow with the
logarithm of the component size, and no step gathers a node's links in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.session import work_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    turned = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b")
    return turned.where("a < b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("b").agg(F.min("a").alias("m"))
    turned = links.join(least, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return turned.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``); ``root`` is its component's smallest node."""
    work_root(links.sparkSession)
    a, b = F.least("a", "b"), F.greatest("a", "b")
    links = links.select(a.alias("a"), b.alias("b")).where("a < b").distinct().checkpoint()
    before = None
    while True:
        size = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if size == before:
            break
        before = size
        links = _small_star(_large_star(links)).checkpoint()
    nodes = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return nodes.union(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
