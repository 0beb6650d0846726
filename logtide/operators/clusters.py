"""Client behaviour clusters (distributed k-means on per-client features)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_requests", "endpoints_log", "error_share", "server_error_share", "log_latency")


def client_features(events: DataFrame) -> DataFrame:
    """Per address: volume, endpoint breadth, error shares and mean latency,
    log-scaled where the raw value has a long tail."""
    with_ip = events.where(F.col("source_ip").isNotNull())
    per_pair = with_ip.groupBy("source_ip", "endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") >= 400).alias("e4"),
        F.count_if(F.col("status") >= 500).alias("e5"),
        F.sum(F.col("response_ms").cast("long")).alias("lat_sum"),
        F.count("response_ms").alias("lat_n"),
    )
    per = per_pair.groupBy("source_ip").agg(
        F.sum("n").alias("requests"),
        F.count(F.lit(1)).alias("endpoints"),
        F.sum("e4").alias("e4"),
        F.sum("e5").alias("e5"),
        F.sum("lat_sum").alias("lat_sum"),
        F.sum("lat_n").alias("lat_n"),
    )
    mean_latency = F.coalesce(F.col("lat_sum") / F.col("lat_n"), F.lit(0.0))
    return per.select(
        "source_ip", "requests", "endpoints",
        F.round(F.col("e4") / F.col("requests") * 100, 2).alias("error_pct"),
        F.round(mean_latency, 2).alias("avg_response_ms"),
        F.log1p("requests").alias("log_requests"),
        F.log1p("endpoints").alias("endpoints_log"),
        (F.col("e4") / F.col("requests")).alias("error_share"),
        (F.col("e5") / F.col("requests")).alias("server_error_share"),
        F.log1p(mean_latency).alias("log_latency"),
    )


def behaviour_clusters(events: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign each address to one of ``k`` behaviour clusters (standardised
    features, Spark ML k-means).  Columns ``source_ip, cluster, requests,
    endpoints, error_pct, avg_response_ms``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = client_features(events)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=30),
        ]
    )
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "source_ip", F.col("cluster").cast("int").alias("cluster"), "requests", "endpoints", "error_pct", "avg_response_ms"
    )
