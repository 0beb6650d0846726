"""Grouping of spelling variants: words that differ by one letter put in, left out or replaced.

Two words are so near if their common beginning and their common end together
reach the longer word's length less one.  Words are compared as rows of padded code
points, block by block, each pair of rows in a block at once.  Only words that
can be near share a block: cut into thirds, two near words have two thirds in
common, the first two, the last two, or the first and the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sinks.staging import stage

#: Rows of a block, and block pairs that are compared at once.
BLOCK, AT_ONCE = 64, 128
#: Words that share two thirds and are compared in one task; more of them are dealt over several.
TILE = 4096

#: Letters of western European languages, as a class of a regular expression.
LETTERS = r"[A-Za-zÀ-ÿ]"
HEAD, TAIL, ENDS = 0, 1, 2


def letter_runs(docs: DataFrame, least: int = 1) -> DataFrame:
    """Every whole run of at least ``least`` letters of each text, A-Z lower-cased: ``doc_id``, ``word``."""
    run = F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))).alias("word")
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", run).select("doc_id", lower.alias("word"))


def _matrix(words: pa.Array, length: int) -> np.ndarray:
    """Code points plus one, a column per word, padded with 0 at the end."""
    out = np.array(words.to_pylist(), dtype=f"U{length}").view(np.uint32).reshape(-1, length) + 1
    sizes = pa.compute.utf8_length(words).to_numpy()
    out[np.arange(length) >= sizes[:, None]] = 0
    return np.ascontiguousarray(out.T.astype(np.uint16) if out.max(initial=0) < 1 << 16 else out.T)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each word of a block with each word of its partner block."""
    alive = np.ones((a.shape[1], a.shape[2], b.shape[2]), bool)
    total = np.zeros(alive.shape, np.uint8 if len(a) < 256 else np.int32)
    for x, y in zip(a, b):
        alive &= x[:, :, None] == y[:, None, :]
        total += alive
        if not alive.any():
            break
    return total


def near_pairs(words: pa.Array, length: int, group: np.ndarray, side: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose longer word has ``length`` code points and that are one edit apart.

    Rows are in the order of ``group``.  ``side`` says which thirds a group
    shares; a pair comes from the first side that fits only.  Rows of equal ``apart`` (0 or more)
    are not compared with each other.
    """
    n = len(words)
    blocks = -(-n // BLOCK)
    fill = lambda x, by: np.concatenate((x, np.full((*x.shape[:-1], blocks * BLOCK - n), by, x.dtype)), axis=-1)
    left = _matrix(words, length)
    full = left[-1] > 0
    right = np.where(full, left, np.roll(left, 1, axis=0))[::-1]
    left, right = (fill(x, 0).reshape(length, blocks, BLOCK) for x in (left, right))
    full, group, side, apart = (fill(x, by).reshape(blocks, BLOCK) for x, by in ((full, False), (group, -1), (side, 0), (apart, 0)))
    third = (length - 1) // 3
    out: list[tuple[np.ndarray, np.ndarray]] = []
    ends = np.minimum(group.max(axis=1), group.max())
    for ahead in range(blocks):
        first = np.flatnonzero(ends[: blocks - ahead] == group[ahead:, 0])  # the group goes on in that block
        if ahead == 0:
            first = np.arange(blocks)
        elif not len(first):
            break
        for i in range(0, len(first), AT_ONCE):
            a = first[i : i + AT_ONCE]
            b = a + ahead
            same = (group[a][:, :, None] == group[b][:, None, :]) & (full[a][:, :, None] | full[b][:, None, :])
            same &= (apart[a][:, :, None] != apart[b][:, None, :]) | (apart[a] < 0)[:, :, None]
            if ahead == 0:
                same &= np.arange(BLOCK)[:, None] < np.arange(BLOCK)
            begin, end = _common(left[:, a], left[:, b]), _common(right[:, a], right[:, b])
            same &= begin.astype(np.int32) + end >= length - 1
            of = side[a][:, :, None]
            long_begin, long_end = begin >= length - 1 - third, end >= length - 1 - third
            same &= np.where(of == HEAD, long_begin, ~long_begin & np.where(of == TAIL, long_end, ~long_end))
            k, x, y = np.nonzero(same)
            out.append((a[k] * BLOCK + x, b[k] * BLOCK + y))
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out))


KEYS = ("length", "side", "shared", "low", "high")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables in which no group of equal ``KEYS`` is cut; rows of a group follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(k).to_numpy() for k in KEYS])
        if held:
            last = np.array([held[-1].column(k)[len(held[-1]) - 1].as_py() for k in KEYS])
            begin = int(np.append((keys != last[:, None]).any(axis=0), True).argmax())
            if begin < len(batch):
                yield pa.Table.from_batches([*held, batch.slice(0, begin)])
                held, batch, keys = [], batch.slice(begin), keys[:, begin:]
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group: how many near words it has there, and the most frequent of them."""
    for table in _whole_groups(batches):
        table = table.combine_chunks()
        keys = np.stack([table.column(k).to_numpy() for k in KEYS])
        new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        group = np.cumsum(new) - 1
        several = np.flatnonzero(np.bincount(group)[group] > 1)
        table, keys, group = table.take(pa.array(several)), keys[:, several], group[several]
        if not len(table):
            continue
        words, n = (table.column(c).combine_chunks() for c in ("word", "n"))
        words, n = (x if isinstance(x, pa.Array) else x.chunk(0) for x in (words, n))
        best = pa.compute.sort_indices(table, sort_keys=[("n", "descending"), ("word", "ascending")]).to_numpy().astype(np.int64)
        rank = np.empty(len(best), np.int64)
        rank[best] = np.arange(len(best))
        apart = np.where(keys[3] == keys[4], -1, table.column("block").to_numpy())
        found, least = np.zeros(len(table), np.int64), np.full(len(table), len(table))
        for length in np.unique(keys[0]):
            of = np.flatnonzero(keys[0] == length)
            pairs = near_pairs(words.take(pa.array(of)), int(length), group[of], keys[1][of], apart[of])
            for a, b in (pairs, pairs[::-1]):
                np.add.at(found, of[a], 1)
                np.minimum.at(least, of[a], rank[of[b]])
        some = np.flatnonzero(found)
        form = pa.array(best[least[some]])
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(some)), pa.array(found[some]), words.take(form), n.take(form)], names=["word", "n_near", "form", "form_n"]
        )


def _thirds(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` for each group of words that it may have a near word in: ``length`` of the longer word, ``side``, and ``shared``, a hash."""
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("length"))
    long = "length - 1 - (length - 1) div 3"
    short = "(length - 1) div 3 + 1"
    parts = [f"left(word, {long})", f"right(word, {long})", f"concat(left(word, {short}), ' ', right(word, {short}))"]
    sides = F.array(*[F.struct(F.lit(i).alias("side"), F.expr(f"xxhash64({part}, length, {i})").alias("shared")) for i, part in enumerate(parts)])
    return rows.select("word", "n", "length", F.inline(sides))


def spelling_variants(spark: SparkSession, words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Each word with the form it is probably a variant of.

    ``words`` has ``word``, a row for each time that it occurs; other columns and
    null words are ignored.  Words of ``least_length`` code points or more that
    occur ``least_count`` times or more come back: ``word``, ``form``, ``root``,
    ``n`` (times), ``n_near`` (words one edit apart) and ``form_n``.  The form is the most
    frequent near word (of equal ones the first in code-point order) if it
    occurs ``times`` times as often or more, else null.  The root is where forms
    lead to in the end, the word itself without a form.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counted = stage(spark, counted, "words")
    groups = _thirds(counted)
    # a row for each TILE words at most: Spark knows its size when it plans the join
    large = groups.groupBy("length", "side", "shared").agg(F.count("*").alias("rows")).where(F.col("rows") > TILE)
    large = stage(spark, large.withColumn("blocks", F.ceil(F.col("rows") / TILE).cast("int")).drop("rows"), "large-groups")
    groups = groups.join(large, ["length", "side", "shared"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    groups = groups.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    groups = groups.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = groups.select("word", "n", "length", "side", "shared", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")
    groups = groups.repartition(*KEYS).sortWithinPartitions(*KEYS)
    found = groups.mapInArrow(_neighbours, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form"))).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    enough = -F.col("best.less") >= times * F.col("n")
    forms = counted.join(found, "word", "left").select(
        "word", F.when(enough, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n"),
    )
    forms = stage(spark, forms, "forms")
    roots = _roots(spark, forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(spark: SparkSession, steps: DataFrame) -> DataFrame:
    """Follow ``root`` from word to word; each turn doubles the steps taken at once."""
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(ahead, "root", "left_semi").isEmpty():
            return steps
        steps = stage(spark, steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
