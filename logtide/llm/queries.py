"""The jobs of this package over a folder of Parquet tables.

Each function takes the session and the folder, runs its operator over the
whole table, and returns a digest of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.config import table_path
from logtide.llm import (
    jaccard, language, mixing, quality, repetition, secret_scan, sharding, substrings, templates, toxicity, url_filter, vector_codes,
)
from logtide.llm.labels import fold
from logtide.sinks.staging import stage


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw one fold of four."""
    docs, held = read(spark, folder, "documents"), toxicity.held_out_fold(4, 2)
    model = toxicity.train_toxicity(docs, read(spark, folder, "labels"), fold(F.col("doc_id"), 4) != 2)
    return toxicity.score_toxicity(docs, model, 0.3).withColumn("held_out", held).select("doc_id", "held_out", "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return jaccard.linked_documents(spark, read(spark, folder, "documents"), size=4, least_pct=85)


#: Sites let in or kept out whatever the classifier says.
SITE_RULES = (
    url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"), url_filter.Rule("block", "com", "/de/"),
)


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to keep, by site rules and a URL classifier."""
    model = url_filter.train_url_model(url_filter.example_urls(spark))
    return url_filter.filter_urls(read(spark, folder, "pages"), SITE_RULES, model)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 13 words or more that an earlier one holds."""
    left = substrings.remove_repeats(read(spark, folder, "documents"), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document, by kind and position."""
    found = secret_scan.find_secrets(read(spark, folder, "documents"))
    base = [r.kind for r in secret_scan.BASE_RULES]
    count = lambda kind: F.size(F.filter("kind", lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    spans = F.arrays_zip("kind", "start", "end")
    return found.select(
        "doc_id", *map(count, base), F.sha2(text(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        text(spans).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers or names."""
    return templates.benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw one fold of five."""
    docs, held = read(spark, folder, "documents"), toxicity.held_out_fold(5, 0)
    model = quality.train_quality(docs, read(spark, folder, "labels"), fold(F.col("doc_id"), 5) != 0)
    return quality.score_quality(docs, model, 0.3).withColumn("held_out", held).select("doc_id", "held_out", "score", "predicted")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep, by how much they repeat themselves."""
    return repetition.repetition_rules(read(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards: two regions of three racks of four."""
    return sharding.shard_documents(read(spark, folder, "documents"), sharding.tree(2, 3, 4))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each document for a mix with the sources weighted 5, 2 and 1 in turn."""
    mix = mixing.mix_sources(spark, read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a network that never saw one fold of four."""
    docs, held = read(spark, folder, "documents"), toxicity.held_out_fold(4, 2)
    model = language.train_languages(docs, fold(F.col("doc_id"), 4) != 2)
    return language.identify_languages(docs, model).withColumn("held_out", held).select("doc_id", "held_out", "lang_pred", "score")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, two hexadecimal digits a part, and the error of each and of its label."""
    made = vector_codes.compress_vectors(spark, read(spark, folder, "embeddings"))
    errors = made.codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    errors = stage(spark, errors, "label-errors")  # Spark knows its size when it plans the join
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code")
    return made.codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code, "error", "label_error", F.lit(made.digest()).alias("codebooks_sha256")
    )
