"""Incremental endpoint insights: each run reads only the offsets not yet
read and adds their partial metrics to the stored ones.

Partial metrics (counts, sums, maxima) are additive, so a run appends only
its own delta: a folder ``batch=<n>`` with the partials of the new messages
and the last offset read per partition, committed together by one
``_SUCCESS`` marker written after both.  A run that fails before the marker
leaves nothing a reader sees, and repeating it rewrites the same batch; a
committed batch is never re-read, so every message is counted exactly once.
A run costs the size of the new data; reading the result merges the
committed deltas in one aggregation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.config import use_utc
from logtide.operators import events as ev
from logtide.operators import insights as ins
from logtide.sinks import cell_log, fs

PARTIALS = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("latency_sum", T.LongType()),
        T.StructField("latency_n", T.LongType()),
        T.StructField("errors_5xx", T.LongType()),
        T.StructField("errors_4xx_5xx", T.LongType()),
        T.StructField("last_event", T.TimestampType()),
    ]
)
OFFSETS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def _above(offsets: dict[int, int]) -> Column:
    """Messages beyond the given offsets, and all of other partitions."""
    seen = [(F.col("partition") == p) & (F.col("offset") > o) for p, o in sorted(offsets.items())]
    return reduce(or_, seen, ~F.col("partition").isin(sorted(offsets))) if seen else F.lit(True)


def _up_to(offsets: dict[int, int]) -> Column:
    """Messages of the given partitions up to the given offsets."""
    return reduce(or_, [(F.col("partition") == p) & (F.col("offset") <= o) for p, o in sorted(offsets.items())], F.lit(False))


class IncrementalInsights:
    """Stored partial-insight deltas plus read positions, under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> list[int]:
        return cell_log.batches(self.spark, self.path)

    def _read(self, part: str, schema) -> DataFrame:
        done = self._committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{cell_log.batch_path(self.path, b)}/{part}" for b in done])

    def offsets(self) -> DataFrame:
        """Last offset read per partition over all committed runs."""
        return self._read("offsets", OFFSETS).groupBy("partition").agg(F.max("offset").alias("offset"))

    def run(self, topic: DataFrame) -> int:
        """Fold the messages of ``topic`` above the recorded offsets into the
        store; returns the committed batch number."""
        use_utc(self.spark)
        done = self._committed()
        batch = (done[-1] + 1) if done else 0
        # One row per topic partition.  The bounds are literals, so they reach the scan, and both are fixed before
        # anything is read: messages that arrive meanwhile are left to the next run.
        after = _above({r["partition"]: r["offset"] for r in self.offsets().collect()})
        ends = topic.where(after).groupBy("partition").agg(F.max("offset").alias("offset")).collect()
        fresh = topic.where(after & _up_to({r["partition"]: r["offset"] for r in ends}))
        target = cell_log.batch_path(self.path, batch)
        ins.partials(ev.access_events(fresh)).write.mode("overwrite").parquet(f"{target}/partials")
        self.spark.createDataFrame(ends, OFFSETS).write.mode("overwrite").parquet(f"{target}/offsets")
        fs.write_text(self.spark, f"{target}/_SUCCESS", "")
        return batch

    def insights(self, dim: DataFrame) -> DataFrame:
        """Endpoint insights of everything read so far."""
        return ins.finish_insights(ins.merge_partials(self._read("partials", PARTIALS)), dim)
