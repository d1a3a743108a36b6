"""Connected components over links of any number, as joins and aggregates of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    What follows depends on the files alone, so a lost executor repeats nothing before them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Each node's neighbours tied to the least of them.

    ``larger`` ties the neighbours above the node, else the node and those below it. Both keep
    the connected components as they are.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = edges.join(least, "a")
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = (tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(least.select("a", F.col("least").alias("b"))))
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): each linked ``node`` with its ``root``, the
    smallest node that it can reach.

    Every round ties neighbours to their least neighbour, so the number of rounds grows with
    the logarithm of a component's size. Rounds go through stored tables.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = stored(_star(_star(edges, larger=True), larger=False), "links")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct())
