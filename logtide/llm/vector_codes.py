"""Compression of vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learnt by rounds of assigning every part to its nearest entry and
moving each entry to the mean of its parts.  Most assignments do not change
from one round to the next, and bounds on distances show which cannot: a part
remembers its next closest entries with lower bounds, in ascending order,
and one bound for all others.  When entries move, bounds give way by as
much.  Only entries that a bound no longer keeps out are compared again, in
whole numbers, so the result is the same as with all distances computed.  How many
entries a part remembers follows from how many were needed.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.config import scratch_dir
from logtide.sinks import fs

#: Largest size of a component as a whole number: sums of squares stay exact in 64 bits.
LARGEST = 1 << 26


class Compressed(NamedTuple):
    """``codes``: a row per vector with ``code`` (entry of each part) and ``error``; ``codebooks`` by part, entry, component."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components, in decimal and joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def whole_numbers(vectors: pa.Array, scale: int, length: int) -> np.ndarray:
    """floor(scale * x) for every component, one row per vector."""
    sizes = np.diff(vectors.offsets.to_numpy())
    if (sizes != length).any():
        raise ValueError(f"all vectors need {length} components, found {sorted(set(sizes.tolist()))}")
    x = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(x) and np.abs(x).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST / scale:g} cannot be compressed")
    return x.astype(np.int64).reshape(len(vectors), length)


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; ``entries`` are the same for all rows, or a choice for each."""
    return ((x[:, None, :] - entries) ** 2).sum(axis=2)


def _below(x: np.ndarray) -> np.ndarray:
    """As 32-bit numbers that are no larger."""
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def search_all(x: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry and the ``keep`` next ones, lower bounds of these and of the rest, and the squared distance.

    At equal distances the lower number is nearer.
    """
    far = _distances(x, entries)
    order = np.argsort(far, axis=1, kind="stable")
    by = np.sqrt(np.take_along_axis(far, order, axis=1).astype(np.float64))
    by = np.concatenate((by, np.full((len(x), 1), np.inf)), axis=1)
    return order[:, : keep + 1].astype(np.int16), _below(by[:, 1 : keep + 2]), np.take_along_axis(far, order[:, :1], axis=1)[:, 0]


def search_near(
    x: np.ndarray, near: np.ndarray, bounds: np.ndarray, old: np.ndarray, new: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`search_all` finds among the entries ``new``, given what it found among ``old``.

    Also returns how many remembered entries each row was compared with (one more
    than it remembers: with all entries).
    """
    keep = near.shape[1] - 1
    moved = np.sqrt(((new - old) ** 2).sum(axis=1).astype(np.float64)) * (1 + 1e-9)
    bounds = bounds.astype(np.float64)
    bounds[:, :keep] -= moved[near[:, 1:]]
    bounds[:, keep] -= moved.max(initial=0)
    bounds = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]  # a bound also holds for all entries behind it
    near, error = near.copy(), ((x - new[near[:, 0]]) ** 2).sum(axis=1)
    needed = (bounds <= np.sqrt(error.astype(np.float64))[:, None] * (1 + 1e-9)).sum(axis=1)
    bounds = _below(bounds)
    for n in range(1, keep + 1):
        rows = np.flatnonzero(needed == n)
        if len(rows):
            some = near[rows, : n + 1].astype(np.int64)
            far = _distances(x[rows], new[some])
            order = np.lexsort((some, far), axis=1)
            far = np.take_along_axis(far, order, axis=1)
            near[rows, : n + 1] = np.take_along_axis(some, order, axis=1)
            bounds[rows, :n] = _below(np.sqrt(far[:, 1:].astype(np.float64)))
            error[rows] = far[:, 0]
    rows = np.flatnonzero(needed > keep)
    if len(rows):
        near[rows], bounds[rows], error[rows] = search_all(x[rows], new, keep)
    # what was compared may lie beyond the bound of what was not
    return near, np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1], error, needed


def remembered(needed: np.ndarray, keep: int, least: int) -> int:
    """How many entries to remember from now on: enough for 99% of the searches that remembered ones settled."""
    settled = np.cumsum(needed[: keep + 1])
    return max(int(np.searchsorted(settled, 0.99 * settled[-1])), min(least, keep)) if settled[-1] else keep


def _lists(x: np.ndarray, kind: pa.DataType) -> pa.Array:
    x = x.reshape(len(x), int(np.prod(x.shape[1:])))
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel(), kind))


def compress_vectors(
    spark: SparkSession, vectors: DataFrame, column: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> Compressed:
    """Codes of all usable vectors, and the codebooks that they refer to.

    ``vectors`` has ``vec_id``, ``label`` and the vector; other columns are
    ignored and repeated rows are kept.  Vectors that are null or hold a null, NaN or
    infinite component are left out.  All others need the same length, a
    multiple of ``parts``.  Codebooks start as the ``entries`` vectors of smallest
    ``vec_id`` (fewer, if there are not as many); an entry without parts stays as it is.
    """
    rows = vectors.select("vec_id", "label", F.col(column).alias("vector")).where(usable(F.col("vector")))
    first = rows.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()
    first = first.column("vector").combine_chunks()
    first = first if isinstance(first, pa.Array) else first.chunk(0)
    length = len(first[0]) if len(first) else 0
    if length % parts:
        raise ValueError(f"{length} components cannot be cut into {parts} equal parts")
    width, count = length // parts, len(first)
    if not count:
        return Compressed(rows.select("vec_id", "label", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0), np.int64))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, vector array<int>, near array<smallint>, bounds array<float>, error long, totals array<long>"

    def assign(table: DataFrame, old: np.ndarray | None, new: np.ndarray, keep: int) -> DataFrame:
        """Nearest entries of every part.

        The first row of each batch also has its ``totals``: number and sum of the
        parts of each entry, then searches by the remembered entries they needed.
        """

        def run(batches):
            for batch in batches:
                n = len(batch)
                if not n:
                    continue
                x, known = batch.column("vector"), None
                if old is None:
                    x = whole_numbers(x, scale, length)
                else:
                    x = x.flatten().to_numpy().astype(np.int64)
                    known = [batch.column(c).flatten().to_numpy().reshape(n, parts, -1)[:, :, : keep + 1] for c in ("near", "bounds")]
                x = x.reshape(n, parts, width)
                found, sums, needed = [], np.zeros((parts, count, width + 1), np.int64), np.zeros(count + 1, np.int64)
                for p in range(parts):
                    if known is None:
                        near, bounds, error = search_all(x[:, p], new[p], keep)
                    else:
                        near, bounds, error, used = search_near(x[:, p], *(k[:, p] for k in known), old[p], new[p])
                        needed += np.bincount(used, minlength=count + 1)
                    found.append((near, bounds, error))
                    sums[p, :, 0] = np.bincount(near[:, 0], minlength=count)
                    np.add.at(sums[p, :, 1:], near[:, 0], x[:, p])
                near, bounds, error = (np.stack(a, axis=1) for a in zip(*found))
                totals = pa.array([np.concatenate((sums.ravel(), needed)), *[None] * (n - 1)], pa.list_(pa.int64()))
                columns = (_lists(x, pa.int32()), _lists(near, pa.int16()), _lists(bounds, pa.float32()), pa.array(error.sum(axis=1)), totals)
                names = ["vec_id", "label", "vector", "near", "bounds", "error", "totals"]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns], names=names)

        return table.mapInArrow(run, schema)

    old, new = None, whole_numbers(first, scale, length).reshape(count, parts, width).transpose(1, 0, 2)
    keep, table, before = min(max(count // 4, 1), count - 1), rows, None
    for turn in range(rounds + 1):
        path = scratch_dir(spark, "vector-codes")
        assign(table, old, new, keep).write.mode("overwrite").parquet(path)
        table = spark.read.schema(schema).parquet(path)
        if before:
            fs.delete(spark, before)
        before = path
        if turn == rounds:
            break
        # as many rows as the codebooks hold numbers
        totals = table.where("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("total"))
        totals = totals.orderBy("pos").toArrow().column("total").to_numpy()
        sums, needed = totals[: -count - 1].reshape(parts, count, width + 1), totals[-count - 1 :]
        held = sums[:, :, :1]
        old, new = new, np.where(held > 0, sums[:, :, 1:] // np.maximum(held, 1), new)
        keep = remembered(needed, keep, max(count // 8, 1))
    own = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.get("near", (p * (F.size("near") / parts)).cast("int")).cast("int"))
    return Compressed(table.select("vec_id", "label", own.alias("code"), "error"), new)
