"""From raw documents to training shards.

``STAGES`` names the steps in order.  Each takes the session, the documents kept
so far and the folder of the other tables, and returns a table that is
written and read again before the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.config import table_path
from logtide.llm import jaccard, mixing, sharding, templates, toxicity
from logtide.sinks.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not take for toxic."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    toxic = toxicity.score_toxicity(docs, model, 0.5).where("predicted = 1").select("doc_id").distinct()
    return _without(docs, toxic)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    groups = jaccard.linked_documents(spark, docs, size=5, least_pct=80)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id").distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = templates.benchmark_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _without(docs, leaks.select("doc_id").distinct())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    copies = mixing.mix_sources(spark, docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"])).select(*[docs[c] for c in docs.columns], "_copies")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies", "_copy")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return sharding.shard_documents(docs, sharding.tree(2, 3, 4))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), name)
    return docs
