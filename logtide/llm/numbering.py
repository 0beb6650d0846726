"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, keys: list[str], by: str, name: str, buckets: int = 64) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each group of equal ``keys`` (nulls are equal).

    A group is dealt over ``buckets`` by a hash of ``by``; rows are numbered
    within a bucket and moved up by the rows of the buckets before it, so no
    task sorts a whole group.  The order is that of the hash and of ``by``.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(by), F.lit(buckets)).cast("int"))
    sizes = df.groupBy(*keys, "_bucket").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(by)) - 1
    same = F.col("_bucket") == F.col("_of")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    out = df.withColumn("_within", within).join(sizes, same)
    return out.withColumn(name, F.col("_within") + F.col("_before")).select(*[c for c in df.columns if c != "_bucket"], name)
