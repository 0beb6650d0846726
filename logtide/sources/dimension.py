"""The endpoint-to-category dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.schemas import DIMENSION

#: Largest dimension the jobs broadcast; a larger one is joined by shuffle.
MAX_BROADCAST_ROWS = 200_000


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DIMENSION).parquet(path)


def validated(dim: DataFrame) -> DataFrame:
    """The dimension unchanged, failing the job if an endpoint occurs twice
    (a repeated key would multiply joined counts).

    The check is an expression of the same plan (``raise_error``), so it runs
    when the rows are produced and never returns a partial dimension.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("endpoint"))
    return dim.select(
        F.when(n > 1, F.raise_error(F.concat(F.lit("repeated endpoint in dimension: "), F.col("endpoint"))))
        .otherwise(F.col("endpoint"))
        .alias("endpoint"),
        F.col("category"),
    )


def join_side(dim: DataFrame) -> DataFrame:
    """The dimension as the build side of a join: broadcast when its row count
    is within :data:`MAX_BROADCAST_ROWS`, otherwise left to a shuffle join."""
    rows = dim.limit(MAX_BROADCAST_ROWS + 1).count()
    return F.broadcast(dim) if rows <= MAX_BROADCAST_ROWS else dim
