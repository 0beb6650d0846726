"""Parquet snapshots, catalog tables and day-partitioned histories."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet snapshot."""
    df.write.mode("overwrite").parquet(path)


def write_catalog_table(
    spark: SparkSession, df: DataFrame, database: str, table: str, database_location: str | None = None
) -> str:
    """Create the database if absent (optionally at a given location) and
    replace a managed Parquet table."""
    if not (_NAME.match(database) and _NAME.match(table)):
        raise ValueError("database and table must be plain identifiers")
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    name = f"{database}.{table}"
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return name


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Every row of a catalog table, read back by name with SQL."""
    if not (_NAME.match(database) and _NAME.match(table)):
        raise ValueError("database and table must be plain identifiers")
    return spark.sql(f"SELECT * FROM {database}.{table}")


def write_day_partitions(df: DataFrame, path: str, ts_col: str = "hour", files: int = 8) -> None:
    """Write rows partitioned by UTC event day, replacing only the days
    present in ``df`` (dynamic partition overwrite); other days survive.
    The rows of a day are dealt over ``files`` tasks by a hash."""
    part = F.pmod(F.xxhash64(*df.columns), F.lit(files))
    (
        df.withColumn("day", F.to_date(F.col(ts_col)))
        .repartition("day", part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
