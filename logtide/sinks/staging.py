"""Staging tables: cut a plan's lineage by writing it once.

Used where one parsed input feeds several branches of a plan (for example
the arrival-order maximum, which needs both a bucket table and the rows), so
the expensive JSON parse runs once.  The table goes to a new folder under the
shared checkpoint folder, which survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.config import scratch_dir


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back."""
    path = scratch_dir(spark, f"stage-{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
