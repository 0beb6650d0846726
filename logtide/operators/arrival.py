"""Running maximum along arrival order, without a single-task window.

The trend stream's watermark is a prefix maximum: for each message, the
greatest event time among *earlier* arrivals (arrival order is broker
timestamp, then partition, then offset).  An unpartitioned window would put
every row in one task.  Instead the maximum is built in three levels:

1. coarse buckets (default one hour of broker time): prefix over the bucket
   maxima, one small row per bucket;
2. fine buckets (default one second) inside each coarse bucket: prefix over
   fine-bucket maxima, partitioned by coarse bucket;
3. rows inside each fine bucket: a window partitioned by the fine bucket.

The rows are shuffled once, by fine bucket; the join with the bucket table and
the row window share that partitioning.  The result is exact and independent
of how the input is split into files, batches or tasks, and of the bucket
widths, which only trade the size of the bucket table against the rows per
window partition: :func:`bucket_widths` picks the widest fine bucket whose
expected row count stays under a target, from the measured arrival rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("arrival", "partition", "offset")

#: Fine bucket widths to choose from (ms); each divides the coarse width.
FINE_WIDTHS = (1, 10, 100, 1_000, 10_000, 60_000, 600_000)
COARSE_MS = 3_600_000


#: Rows that one task may put in order.
ROWS_PER_BUCKET = 100_000


def bucket_widths(df: DataFrame, arrival_ms: Column | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[int, int]:
    """(coarse, fine) widths in ms for :func:`prefix_max` from the row count
    and arrival span of ``df`` (one small aggregation)."""
    a = arrival_ms if arrival_ms is not None else F.unix_millis(F.col(ARRIVAL[0]))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(a).alias("lo"), F.max(a).alias("hi")).first()
    if row is None or not row["n"]:
        return COARSE_MS, 1_000
    span = max(1, int(row["hi"]) - int(row["lo"]))
    fine = FINE_WIDTHS[0]
    for w in FINE_WIDTHS:
        if w * row["n"] / span <= rows_per_bucket:
            fine = w
    return COARSE_MS, fine


def prefix_max(
    df: DataFrame,
    value: str,
    *,
    arrival_ms: Column | None = None,
    order: Sequence[str] = ARRIVAL,
    coarse_ms: int | None = None,
    fine_ms: int | None = None,
    seed: Column | None = None,
) -> DataFrame:
    """Add ``max_before`` (greatest ``value`` among strictly earlier rows,
    null for the first row) and ``max_total`` (greatest ``value`` of all rows).

    ``arrival_ms`` is the bucketing time in milliseconds (default: the
    ``arrival`` timestamp); it must be non-decreasing along ``order``.
    ``seed`` is a maximum carried in from earlier input (for micro-batches).
    Bucket widths default to :func:`bucket_widths` of ``df``.
    """
    if coarse_ms is None or fine_ms is None:
        auto_coarse, auto_fine = bucket_widths(df, arrival_ms)
        coarse_ms = coarse_ms or auto_coarse
        fine_ms = fine_ms or auto_fine
    if coarse_ms % fine_ms:
        raise ValueError("coarse bucket width must be a multiple of the fine width")
    a = arrival_ms if arrival_ms is not None else F.unix_millis(F.col(order[0]))
    rows = df.withColumn("_fine", F.floor(a / F.lit(fine_ms)).cast("long"))
    rows = rows.withColumn("_coarse", F.floor(F.col("_fine") * F.lit(fine_ms) / F.lit(coarse_ms)).cast("long"))

    fine = rows.groupBy("_coarse", "_fine").agg(F.max(value).alias("_fmax"))
    fine = fine.withColumn(
        "_fine_before",
        F.max("_fmax").over(Window.partitionBy("_coarse").orderBy("_fine").rowsBetween(Window.unboundedPreceding, -1)),
    )
    coarse = fine.groupBy("_coarse").agg(F.max("_fmax").alias("_cmax"))
    coarse = coarse.select(
        "_coarse",
        F.max("_cmax").over(Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)).alias("_coarse_before"),
        F.max("_cmax").over(Window.partitionBy(F.lit(0))).alias("max_total"),
    )
    buckets = fine.join(F.broadcast(coarse), "_coarse").select(
        "_fine",
        F.greatest(F.col("_fine_before"), F.col("_coarse_before")).alias("_bucket_before"),
        "max_total",
    )
    joined = rows.join(buckets, "_fine")
    row_before = F.max(value).over(
        Window.partitionBy("_fine").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    out = joined.withColumn("max_before", F.greatest(F.col("_bucket_before"), row_before))
    if seed is not None:
        out = out.withColumn("max_before", F.greatest(F.col("max_before"), seed)).withColumn(
            "max_total", F.greatest(F.col("max_total"), seed)
        )
    return out.drop("_fine", "_coarse", "_bucket_before")


def prefix_max_of_few(df: DataFrame, value: str, *, order: Sequence[str] = ARRIVAL, seed: Column | None = None) -> DataFrame:
    """:func:`prefix_max` of no more rows than one bucket may hold (``ROWS_PER_BUCKET``).

    A micro-batch of bounded size then needs one sort instead of bucket tables and their jobs.
    """
    rows = Window.orderBy(*order)
    before = F.max(value).over(rows.rowsBetween(Window.unboundedPreceding, -1))
    total = F.max(value).over(rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    if seed is not None:
        before, total = F.greatest(before, seed), F.greatest(total, seed)
    return df.select("*", total.alias("max_total"), before.alias("max_before"))
