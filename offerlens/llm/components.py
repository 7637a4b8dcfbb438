"""Connected components of links between numbered items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.stored import discard, write


def connected_components(links: DataFrame) -> DataFrame:
    """Per item of ``links`` (a long, b long): ``item`` and ``component``, the smallest item reachable.

    Each round points every item at its smallest neighbour and then hands its other neighbours to that one, which
    turns chains into stars in a number of rounds that grows with the logarithm of their length.  Links are written
    to shared storage each round and never collected.  NULLs and links to itself are ignored.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def starred(df: DataFrame, below_only: bool) -> DataFrame:
        """Move the links of every item to its smallest neighbour: those to larger items, or those to smaller ones."""
        both = df if below_only else df.unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.join(least, "a")
        if below_only:
            moved = moved.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                                   F.struct("a", F.col("least").alias("b")))).alias("x")).select("x.*")
        else:
            moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.where(F.col("a") != F.col("b")).distinct()

    path = write(links.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    edges, before = links.sparkSession.read.parquet(path), None
    while (now := state(edges)) != before:
        before = now
        old, path = path, write(starred(starred(edges, below_only=False), below_only=True), "links")
        edges = links.sparkSession.read.parquet(path)
        discard(edges, old)
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct())
