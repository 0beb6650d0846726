"""Categories for endpoints that the dimension lacks, from known endpoints under the same path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.routes import route


def leading_paths(endpoint: Column) -> Column:
    """The first one, two, three ... segments of an endpoint's route, without query text."""
    parts = F.filter(F.split(route(F.substring_index(endpoint, "?", 1)), "/", -1), lambda p: p != "")
    lengths = F.when(F.size(parts) > 0, F.sequence(F.lit(1), F.size(parts))).otherwise(F.array().cast("array<int>"))
    return F.transform(lengths, lambda n: F.struct(n.alias("length"), F.array_join(F.slice(parts, 1, n), "/").alias("path")))


def suggest_categories(unknown: DataFrame, dimension: DataFrame) -> DataFrame:
    """The most frequent category among the known endpoints that share the most leading segments.

    ``unknown`` has ``endpoint`` and ``requests``.  Returns them with ``category``,
    ``shared_segments`` and ``agreement``, the share of those known endpoints that have this
    category.  Without a shared segment there is no suggestion.  Endpoints join the dimension on
    each of their leading paths, so no endpoint is compared with all others.
    """
    known = dimension.select("category", F.explode(leading_paths(F.col("endpoint"))).alias("lead"))
    counts = known.groupBy("lead.path", "category").agg(F.count("*").alias("n"))
    every = Window.partitionBy("path")
    best = F.row_number().over(every.orderBy(F.col("n").desc(), "category")) == 1
    paths = counts.withColumn("agreement", F.col("n") / F.sum("n").over(every)).withColumn("best", best).where("best")
    asked = unknown.select("endpoint", "requests", F.explode_outer(leading_paths(F.col("endpoint"))).alias("lead"))
    asked = asked.select("endpoint", "requests", "lead.length", "lead.path")
    found = asked.join(paths.select("path", "category", "agreement"), "path", "left")
    hit = F.when(F.col("category").isNotNull(), F.struct(F.col("length"), F.col("category"), F.col("agreement")))
    deepest = found.groupBy("endpoint", "requests").agg(F.max(hit).alias("hit"))
    return deepest.select("endpoint", "requests", "hit.category", F.coalesce("hit.length", F.lit(0)).alias("shared_segments"), "hit.agreement")
