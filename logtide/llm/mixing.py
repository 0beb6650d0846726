"""Mixing of sources to target weights by entropy balancing.

Every document gets a rate: how often it should occur in the mix.  The rates meet
the word target of each source exactly.  They also keep, as far as that and the limit on
copies allow, the shares of short, medium and long documents in all words, so that more
of one source does not change how long texts are.  Of all such rates, those nearest to
one in relative entropy are exponential: ``min(most, exp(a + b))``, with ``a`` from
the document's source and ``b`` from its length band.

The multipliers solve a convex dual problem by Newton steps.  Given those of the bands,
each source finds its own; Spark does so for all sources and sums gradient and
curvature, a few numbers, for the next step.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.numbering import numbered
from logtide.sinks.staging import stage

#: What counts as a word, for SQL's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most: float) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources
    are ordered by code point, null last, and take the weights in turn.  They
    share ``total_share`` times all words by weight; no target exceeds ``most``
    times its source, and what is cut off is shared again by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("place"), F.lit(len(weights))))
    sizes = sizes.withColumn("place", F.row_number().over(order) - 1).withColumn("weight", weight)
    limit = most * F.col("source_size")
    # Sources are full in the order of limit / weight; the level of the others follows from the sums on both sides.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    full = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    sizes = sizes.withColumn("limit", limit.cast("double")).withColumn("all", F.sum("source_size").over(everything) * total_share)
    sizes = sizes.withColumn("level", (F.col("all") - full) / rest)
    sizes = sizes.withColumn("open", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
    # The first source in that order which is not full sets the level of all that follow.
    place = F.when(F.col("open").isNotNull(), F.struct(F.col("limit") / F.col("weight"), "place"))
    sizes = sizes.withColumn("level", F.min_by("open", place).over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return sizes.select("source", "source_size", target.alias("target"))


def source_rates(words: np.ndarray, target: np.ndarray, bands: np.ndarray, most: float) -> np.ndarray:
    """Rate of each band in each source, so that the source meets its target.

    ``words`` has a row per source and a column per band, ``bands`` the multipliers of the bands.
    """
    low, high = np.full(len(words), -60.0), np.full(len(words), np.log(most) - bands.min())
    for _ in range(70):
        middle = (low + high) / 2
        enough = (words * np.minimum(np.exp(middle[:, None] + bands), most)).sum(axis=1) >= target
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
    return np.minimum(np.exp(high[:, None] + bands), most)


def balanced_rates(spark: SparkSession, cells: DataFrame, bands: int, most: float, give: float = 1e-3, steps: int = 40) -> DataFrame:
    """``source``, ``target`` and the ``rates`` of its bands, from ``cells`` with ``source, target, band, words``.

    ``give`` says how much the shares of the bands may give way before a multiplier grows large.
    """
    each = [F.sum(F.when(F.col("band") == b, F.col("words")).otherwise(0)).cast("double") for b in range(bands)]
    sources = stage(spark, cells.groupBy("source", "target").agg(F.array(*each).alias("words")), "sources")
    arrays = lambda column: np.array(column.to_pylist(), np.float64).reshape(len(column), bands)
    total = sources.agg(F.sum("target"), *[F.sum(F.get("words", F.lit(b))) for b in range(bands)]).first()
    found, everything = np.array([x or 0.0 for x in total[1:]]), float(total[0] or 0)
    wanted, multipliers = found / max(found.sum(), 1.0) * everything, np.zeros(bands)

    def slopes(now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of each band in the mix, and how they change with the multipliers."""

        def run(batches):
            for batch in batches:
                words = arrays(batch.column("words"))
                rates = source_rates(words, batch.column("target").to_numpy(), now, most)
                free = words * rates * (rates < most)
                shared = free / np.maximum(free.sum(axis=1, keepdims=True), 1e-300)
                bend = np.diag(free.sum(axis=0)) - free.T @ shared
                values = np.concatenate(((words * rates).sum(axis=0), bend.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

        parts = sources.select("words", "target").mapInArrow(run, "place long, value double")
        rows = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow().column("value").to_numpy()
        return rows[:bands], rows[bands:].reshape(bands, bands)

    for _ in range(steps if everything else 0):
        mixed, bend = slopes(multipliers)
        gap = mixed - wanted + give * everything * multipliers
        step = np.linalg.solve(bend + give * everything * np.eye(bands), gap)
        multipliers = multipliers - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break

    def rate(batches):
        for batch in batches:
            rates = source_rates(arrays(batch.column("words")), batch.column("target").to_numpy(), multipliers, most)
            yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("target"), pa.array(list(rates), pa.list_(pa.float64()))], names=["source", "target", "rates"])

    return sources.mapInArrow(rate, "source string, target double, rates array<double>")


def balanced_copies(cells: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies for each length of one source, given its counts by length and their rates."""
    cells = cells.sort_values("size", ascending=False)
    size, count, rates = (cells[c].to_numpy(np.float64) for c in ("size", "documents", "rate"))
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for i, z in enumerate(size):  # longest first, so that short documents settle what rounding owes
        if z:
            owed += size[i] * count[i] * rates[i]
            copies[i] = min(max(round(owed / z), 0), int(most * count[i]))
            owed -= copies[i] * z
    return cells.assign(copies=copies)[["source", "size", "source_size", "target", "documents", "copies"]]


def mix_sources(
    spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most: int = 2,
    lengths: Sequence[int] = (100, 1_000),
) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  One row comes back for each input row.  ``size`` is the number of
    words (0 for a null text); documents without words are not taken.  A null
    source is a source of its own.  No document is taken more than ``most``
    times.  ``lengths`` are the least words of medium and of long documents.  The copies of a length go to its documents in the order of a hash
    of ``doc_id``, so that reruns agree.
    """
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = stage(spark, rows, "mixing")
    cells = rows.groupBy("source", "size").agg(F.count("*").alias("documents"))
    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = source_targets(sizes, weights, total_share, most)
    cells = cells.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
    band = sum((F.col("size") >= n).cast("int") for n in lengths) if lengths else F.lit(0)
    cells = cells.select("c.source", "size", "documents", "source_size", "target", band.alias("band"))
    cells = stage(spark, cells, "lengths")
    rates = balanced_rates(spark, cells.withColumn("words", F.col("size") * F.col("documents")), len(lengths) + 1, most)
    rates = rates.select(F.col("source").alias("of"), F.posexplode("rates").alias("in", "rate"))
    cells = cells.join(rates, F.col("source").eqNullSafe(F.col("of")) & (F.col("band") == F.col("in"))).drop("of", "in", "band")
    schema = "source string, size long, source_size long, target double, documents long, copies long"
    shares = cells.groupBy("source").applyInPandas(lambda x: balanced_copies(x, most), schema)
    rows = numbered(rows, ["source", "size"], "doc_id", "number", 16).alias("r")
    taken = rows.join(shares.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.size") == F.col("s.size")))
    each = F.floor(F.col("copies") / F.col("documents")) + (F.col("number") < F.col("copies") % F.col("documents")).cast("long")
    return taken.select(
        "doc_id", "r.source", "r.size", "source_size", "target", each.cast("int").alias("copies"), (each * F.col("r.size")).alias("taken")
    )
