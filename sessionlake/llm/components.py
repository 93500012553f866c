"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node it touches."""
    near = _both_ways(links).toDF("u", "v")
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return near.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    return (down.join(least, "u").select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
            .where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links of long ids -> node, component: the smallest node that links reach.

    Nodes without a link to another node are not listed.  Every round is
    written out, so neither the plan nor the work to repeat after a loss
    grows; the number of rounds is logarithmic in the longest chain.
    """
    links, before = stored(links.where("a <> b").distinct(), "links"), None
    while True:
        state = links.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        links, before = stored(_small_star(_large_star(links)), "stars"), state
    return links.union(links.select("b", "b").distinct()).toDF("node", "component")
