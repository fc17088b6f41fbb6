"""Connected components of a large graph, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.session import saved


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour of a node to the least node among them.

    With ``larger_only`` only neighbours above the node move, else only those below.
    """
    if larger_only:
        sides = links.union(links.select("b", "a"))
        least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = sides.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.union(least)
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the least ``root`` it is linked to, for each node with a link.

    ``links`` has two columns of one orderable type. Links to itself or to null are
    ignored. The rounds grow with the logarithm of the longest chain. A node with
    very many links is no burden: its least neighbour comes from a partial
    aggregate, and the join back can be split.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` <> `{b}`").distinct()
    now, state = saved(now), None
    while True:
        now = saved(_stars(_stars(now, larger_only=True), larger_only=False))
        # Done when every link leads straight to a root, so a round changes nothing.
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
