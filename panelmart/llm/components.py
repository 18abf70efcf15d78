"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.session import cut_lineage


def _minima(links: DataFrame) -> DataFrame:
    return cut_lineage(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(_minima(both), "a").filter("b > a")
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _minima(down)
    moved = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two bigint columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node that has a link to another node; a node
    without links has no row. Repeated links, both directions and links of a
    node to itself are fine; links with a null end are ignored.

    Alternates large-star and small-star steps: each moves links towards the
    smallest neighbour, and the number of steps grows with the logarithm of
    the component's size. Every step is written to the shared checkpoint
    folder, so a lost executor repeats one step at most.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    links = links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
    links = cut_lineage(links.filter("a != b").distinct())
    seen = mark(links)
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        now = mark(links)
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
