"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import settle


def _to_minimum(links: DataFrame) -> DataFrame:
    """Relink every ``(node, neighbour)`` row to the smallest neighbour of its node, or the node itself."""
    lowest = links.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    return links.join(lowest, "node").select("node", "neighbour", F.least("node", "lowest").alias("lowest"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of an edge; the component is its smallest member.

    ``edges`` has two columns of one orderable type; null ends are ignored.
    Alternates two steps that hang neighbours onto smaller nodes, until only
    stars are left.  That takes about log(n) rounds even for long chains.
    Each round combines before its shuffles, and its result is stored, so a
    lost executor repeats one round at most.
    """
    high, low = edges.columns
    links = edges.select(F.greatest(high, low).alias("node"), F.least(high, low).alias("neighbour")).where(
        F.col(high).isNotNull() & F.col(low).isNotNull()).distinct()
    links, before = settle(links, "components"), None
    while True:
        both = links.unionAll(links.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
        up = _to_minimum(both).where(F.col("neighbour") > F.col("node")).select(
            F.col("neighbour").alias("node"), F.col("lowest").alias("neighbour")).distinct()
        down = _to_minimum(up)
        links = settle(
            down.select("node", F.col("lowest").alias("neighbour"))
            .unionAll(down.select(F.col("neighbour").alias("node"), F.col("lowest").alias("neighbour")))
            .where(F.col("node") >= F.col("neighbour")).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.groupBy(F.col("node").alias("id")).agg(F.min("neighbour").alias("component"))
