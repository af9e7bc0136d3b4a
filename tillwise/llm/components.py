"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours linked to the smallest of its neighbourhood."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("n"), F.least("m", "a").alias("m"))
    return (both.join(least, F.col("a") == F.col("n")).filter("b > a")
            .select(F.col("m").alias("a"), "b").filter("a < b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node's smaller neighbours, and the node, linked to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("m")).select(F.col("b").alias("n"), "m")
    moved = links.join(least, F.col("b") == F.col("n")).select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("m").alias("a"), F.col("n").alias("b"))).filter("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node in ``links``.

    ``links`` has long columns ``a`` < ``b``. Each round stores its links, so
    lineage stays short; the links stop changing when every component is a
    star around its smallest node. Nodes without links are not returned.
    """
    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    links = stored(links, "links")
    before = state(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .union(links.select("a", "a").distinct()))
