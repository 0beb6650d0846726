"""Loading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.config import table_path, use_utc
from logtide.sources.dimension import read_dimension, validated
from logtide.sources.serving import read_cells
from logtide.sources.topic import read_topic

ACCESS_TOPIC = "access_topic"
TREND_TOPIC = "trend_topic"
LOG_LINES = "log_lines"
DIMENSION = "endpoint_categories"
SERVING_CELLS = "serving_cells"


def access_topic(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, table_path(base, ACCESS_TOPIC))


def trend_topic(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, table_path(base, TREND_TOPIC))


def dimension(spark: SparkSession, base: str) -> DataFrame:
    return validated(read_dimension(spark, table_path(base, DIMENSION)))


def serving_cells(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_cells(spark, table_path(base, SERVING_CELLS))


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    from logtide.schemas import LOG_LINES as SCHEMA

    from logtide.sources.topic import spread

    return spread(spark, spark.read.schema(SCHEMA).parquet(table_path(base, LOG_LINES)), ("host", "file", "line_no"))
