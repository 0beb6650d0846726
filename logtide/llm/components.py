"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sinks.staging import stage


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    ``edges`` has columns ``a`` and ``b``.  Each round, every node joins its
    smallest neighbour and the edges are rewritten to the joined nodes, until
    none is left.  Each round's table is written to the shared folder.
    """
    edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = stage(spark, edges, "edges")
    joined = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("to"))
        step = stage(spark, step, "joined")
        if joined is None:
            joined = step
        else:
            moved = joined.join(step.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left")
            joined = stage(spark, moved.select("node", F.coalesce("next", "to").alias("to")), "components")
        edges = edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
        edges = edges.join(step.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
        edges = edges.where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
        edges = stage(spark, edges.distinct(), "edges")
    if joined is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return joined.select("node", F.col("to").alias("component"))
