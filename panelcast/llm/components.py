"""Connected components of a link table, in Spark jobs that halve long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest node reachable from every linked node: columns ``node``, ``component``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to its smallest neighbour.  Rounds
    grow with the logarithm of the longest chain, and each writes its links to
    the checkpoint folder, so a lost executor costs one round at most.  Links
    of a node to itself and links with a null end are ignored.
    """
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = both.join(_smallest_neighbour(both), "node").where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("other")),
                              F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("link"))
        links = smaller.select("link.*").where("node != other").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("other").alias("component"))
        state = now
