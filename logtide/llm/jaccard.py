"""Join of documents whose word shingles overlap, by vertical partitioning.

All shingles have one global order, that of their hashes.  It is cut into
fragments, and each document's set of shingles with it.  Two sets that
overlap enough differ in so few shingles that at least one filled fragment is
the same in both; documents meet on equal fragments.  The overlap of those that
meet is counted fragment by fragment and summed per pair.

Equal sets are one node.  Links are looked for between nodes only until they are
in one component: first from each node to the middle of its group, then between
the components that are left.  Nodes of one group that do not link with its middle
can hardly link by what they have from it, so these meet on what they have besides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.components import components
from logtide.llm.key_filter import KeyFilter
from logtide.llm.words import Words, chunks, mix, window_codes, window_starts
from logtide.sinks.staging import stage

#: Sets whose greatest size is this many times the least are cut alike.
SPAN = 1.6
#: Bytes of text whose sets are compared before fragments leave a task.
BATCH_BYTES = 1 << 24


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each text, and where each text's start.

    A text with fewer than ``size`` words has its whole sequence as one shingle.
    """
    words = Words(texts, fold=True)
    codes = words.codes()
    starts = window_starts(words.first, size)
    hashes, of = window_codes(codes, size)[starts] if len(starts) else np.empty(0, np.uint64), words.text_of[starts]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = [mix(np.uint64(len(c)) + window_codes(c, len(c))) for c in (codes[words.first[i] : words.first[i + 1]] for i in short)]
        hashes, of = np.concatenate((hashes, *whole)), np.concatenate((of, short))
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1]))[: len(of)]
    return hashes[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def set_names(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names (0: empty)."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
    return (mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))).view(np.int64)


def levels(least_pct: int, largest: int) -> np.ndarray:
    """Greatest set size of each level; a set meets those up to 100 / least_pct times its size."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] * 100 // least_pct + 1, int(tops[-1] * SPAN)))
    return np.array([0, *tops], np.int64)


def fragments(shingles: np.ndarray, first: np.ndarray, least_pct: int) -> tuple[np.ndarray, ...]:
    """Filled fragments of sets: key, number of the set, number of the cut, filled fragments of the cut, shingles held.

    A set of a level is cut like every set of that level; one that is small
    enough to link with a set of the level below is also cut like those.  There
    is one more filled fragment than two linked sets can differ in.  Where
    fragments stay empty and too few are filled, the set is also cut in
    another order of hashes, until one order fills enough.  Two sets both have
    the first order that does so for either.
    """
    sizes = np.diff(first)
    tops = levels(least_pct, int(sizes.max()) if len(sizes) else 1)
    own = np.searchsorted(tops, sizes)  # sizes up to tops[own]
    out = []
    for down in (0, 1):
        level = own - down
        chosen = (sizes > 0) & (level > 0)
        if down:
            chosen &= sizes * least_pct <= 100 * tops[np.maximum(level, 0)]
        top = tops[np.maximum(level, 0)]
        # |x| <= top and |y| <= 100 / least * |x|, and they differ in at most (100 - least) % of their union
        differ = (100 - least_pct) * (top + 100 * top // least_pct) // (100 + least_pct)
        empty = np.exp(-np.maximum(top, 1) / (SPAN * np.maximum(differ, 1)))  # share of empty fragments, at most
        cuts = np.ceil(1.3 * (differ + 1) / (1 - np.where(differ > 0, empty, 0))).astype(np.int64) + (differ > 0)
        turn, left = 0, np.flatnonzero(chosen)
        while len(left):
            count = sizes[left]
            of = np.repeat(np.arange(len(left)), count)
            begin = np.concatenate(([0], np.cumsum(count)))
            at = np.arange(begin[-1]) - begin[:-1][of] + first[left][of]
            hashes = shingles[at]
            if turn:
                hashes = mix(hashes ^ np.uint64(turn))
                order = np.lexsort((hashes, of))
                hashes = hashes[order]
            piece = ((hashes >> np.uint64(32)) * cuts[left][of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            new = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (of[1:] != of[:-1])))
            held = np.diff(np.append(new, len(of)))
            key = np.add.reduceat(mix(hashes), new)
            cut = level[left][of[new]] * 64 + turn
            filled = np.bincount(of[new], minlength=len(left))
            out.append((mix(key + mix(cut.astype(np.uint64)) * np.uint64(3)), left[of[new]], cut, filled[of[new]], held))
            left = left[filled <= differ[left]]
            turn += 1
    if not out:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 4
    return tuple(np.concatenate(x) for x in zip(*out))


def _meetings(batches):
    """Rows of keys that two or more nodes share; all rows of a key are in one partition."""
    found = list(batches)
    if not found:
        return
    table = pa.Table.from_batches(found)
    key, node = (table.column(c).to_numpy() for c in ("key", "node"))
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
    order, key = order[new], key[new]
    start = np.append(True, key[1:] != key[:-1])
    shared = np.bincount(np.cumsum(start) - 1)[np.cumsum(start) - 1] > 1
    order, node = order[shared], node[new][shared]
    if len(order):
        start = np.flatnonzero(start[shared])
        count = np.diff(np.append(start, len(node)))
        out = table.take(pa.array(order)).append_column("nodes", pa.array(np.repeat(count, count)))
        yield from out.to_batches()


def _rarest(met: DataFrame, least_pct: int) -> DataFrame:
    """The fragments that a set needs to meet every set it can link with.

    Each difference spoils one fragment at most, so linked sets share at least
    ``filled - differences`` fragments of a cut.  That many less one can be left
    out, the most frequent ones: passages that many documents share bring no
    pairs.  Fragments that no other set has come first in this order.
    """
    cut = Window.partitionBy("node", "cut")
    differ = f"(100 - {least_pct}) * (size + 100 * size div {least_pct}) div (100 + {least_pct})"
    ranked = met.withColumn("place", F.row_number().over(cut.orderBy("nodes", "key"))).withColumn("shared", F.count("*").over(cut))
    return ranked.where(f"place <= shared - (filled - {differ}) + 1")


def _stars(spark: SparkSession, met: DataFrame) -> DataFrame:
    """Up to two pairs for each set that meets others, with sets ``a`` that can be its middle.

    The first is the one among those it meets that has most company: in a
    group of near copies the text they were copied from, or another copy where
    a set does not meet that text.  The second is the most frequent
    middle of those it meets, so that such a set finds the text as well.
    """
    company = met.groupBy("node").agg(F.sum("nodes").alias("company"))
    met = met.join(company, "node")
    hubs = met.groupBy("key").agg(F.max(F.struct("company", "node", "size")).alias("hub"))
    pairs = met.join(hubs, "key").where("hub.node <> node")
    best = pairs.groupBy("node").agg(F.first("size").alias("size"), F.max("hub").alias("hub"))
    near = stage(spark, best.selectExpr("hub.node as a", "node as b", "hub.size as size_a", "size as size_b"), "near")
    far = near
    for _ in range(2):  # to the middle's middle, up to four steps
        up = far.selectExpr("b as a", "a as top", "size_a as size_top")
        far = far.join(up, "a", "left").selectExpr("coalesce(top, a) as a", "b", "coalesce(size_top, size_a) as size_a", "size_b")
    far = stage(spark, far, "far")
    sets = far.groupBy("a", "size_a").agg(F.count("*").alias("sets"))
    middles = far.select("a", F.col("b").alias("node")).union(sets.select("a", F.col("a").alias("node"))).distinct().join(sets, "a")
    middles = met.select("key", "node").join(middles, "node").groupBy("key").agg(F.max(F.struct("sets", "a", "size_a")).alias("middle"))
    often = met.join(middles, "key").groupBy("node").agg(F.first("size").alias("size_b"), F.max("middle").alias("middle"))
    often = often.selectExpr("middle.a as a", "node as b", "middle.size_a as size_a", "size_b").where("a <> b")
    return near.union(often).distinct()


def _linked(overlap: str, size_a: str, size_b: str, least_pct: int) -> str:
    return f"100 * {overlap} >= {least_pct} * ({size_a} + {size_b} - {overlap})"


def linked_documents(spark: SparkSession, docs: DataFrame, size: int = 5, least_pct: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Two documents link when their sets of distinct ``size``-word shingles (A-Z
    lower-cased) have at least ``least_pct`` percent of their union in common;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  ``docs`` has
    ``doc_id`` and ``text``; other columns are ignored and repeated rows are
    kept.  Null texts and texts without words link with nothing, nor do rows
    without a ``doc_id`` (their ``component_id`` is null).
    """

    def sets(batches):
        for part in chunks(batches):
            shingles, first = shingle_sets(part.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.array(set_names(shingles, first))],
                names=["doc_id", "n_shingles", "node"],
            )

    def pieces(batches):
        for part in chunks(batches, limit=BATCH_BYTES):
            seen: list[np.ndarray] = []
            for small in chunks([part]):
                shingles, first = shingle_sets(small.column("text"), size)
                names = set_names(shingles, first)
                fresh = np.zeros(len(names), bool)
                fresh[np.unique(names, return_index=True)[1]] = True
                fresh &= ~np.isin(names, np.concatenate(seen)) if seen else True
                seen.append(names[fresh])
                sizes = np.diff(first)
                keep = np.repeat(fresh, sizes)
                shingles, sizes = shingles[keep], np.where(fresh, sizes, 0)
                first = np.concatenate(([0], np.cumsum(sizes)))
                key, of, cut, filled, held = fragments(shingles, first, least_pct)
                counts = [pa.array(x.astype(np.int32)) for x in (sizes[of], cut, filled, held)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(names[of]), *counts], names=["key", "node", "size", "cut", "filled", "held"]
                )

    texts = docs.select("doc_id", "text")
    table = stage(spark, texts.mapInArrow(sets, "doc_id long, n_shingles long, node long"), "shingle-sets")
    schema = "key long, node long, size int, cut int, filled int, held int"
    met = texts.mapInArrow(pieces, schema).repartition("key").mapInArrow(_meetings, f"{schema}, nodes long")
    met = stage(spark, met, "meetings")

    rare = stage(spark, _rarest(met, least_pct), "rarest")
    held = stage(spark, _held(texts, rare.select("node").distinct(), size), "held")
    stars = stage(spark, _overlaps(held, stage(spark, _stars(spark, rare), "stars")), "overlaps")
    links = stars.where(_linked("overlap", "size_a", "size_b", least_pct)).select("a", "b")
    found = components(spark, links)
    sets = stars.groupBy("a").agg(F.count("*").alias("sets"))
    best = F.struct(F.expr("2 * overlap >= size_b").alias("half"), "sets", "overlap", "size_a", "a")
    middle = stars.join(sets, "a").groupBy(F.col("b").alias("node")).agg(F.max(best).alias("middle"))
    at = rare.join(found, "node", "left").join(middle, "node", "left").selectExpr(
        "key", "node", "size", "coalesce(component, node) as component", "coalesce(middle.a, node) as hub",
        "coalesce(middle.overlap, size) as inside", "coalesce(middle.size_a, size) as hub_size",
    )
    at = stage(spark, _mixed(at, "key"), "open")
    rest = stage(spark, _inside_pairs(at, least_pct).union(_outside_pairs(spark, held, at, least_pct)).distinct(), "candidates")
    if not rest.isEmpty():
        more = _overlaps(held, rest).where(_linked("overlap", "size_a", "size_b", least_pct))
        found = components(spark, links.union(more.select("a", "b")))
    groups = table.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    groups = groups.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    roots = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(roots, "component").select("node", "component_id")
    out = table.join(groups, "node", "left")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id"))


def _mixed(at: DataFrame, *keys: str) -> DataFrame:
    """Rows whose ``keys`` occur in more than one component."""
    ends = at.groupBy(*keys).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return at.join(ends.where("low <> high").select(*keys), list(keys))


def _may_link(least_pct: int) -> str:
    return f"l.component <> r.component and 100 * least(l.size, r.size) >= {least_pct} * greatest(l.size, r.size)"


PAIR = ("least(l.node, r.node) as a", "greatest(l.node, r.node) as b", "if(l.node < r.node, l.size, r.size) as size_a", "if(l.node < r.node, r.size, l.size) as size_b")


def _inside_pairs(at: DataFrame, least_pct: int) -> DataFrame:
    """Pairs that meet on a fragment and may link by shingles of their middle alone, or have different middles.

    What two sets x and y of one middle m share within m is at most ``|x & m|``.
    If x does not link with m, that is too little for any y as large as m.
    """
    hubs = at.groupBy("key").agg(F.min("hub").alias("low"), F.max("hub").alias("high")).where("low <> high").select("key")
    several = at.join(hubs, "key")
    apart = several.alias("l").join(several.alias("r"), F.expr(f"l.key = r.key and l.hub <> r.hub and l.node < r.node and {_may_link(least_pct)}"))
    small = at.where("size < hub_size")
    enough = _linked("least(l.inside, r.inside)", "l.size", "r.size", least_pct)
    within = small.alias("l").join(at.alias("r"), F.expr(f"l.key = r.key and l.hub = r.hub and {_may_link(least_pct)} and {enough}"))
    return apart.selectExpr(*PAIR).union(within.selectExpr(*PAIR))


def _outside_pairs(spark: SparkSession, held: DataFrame, at: DataFrame, least_pct: int) -> DataFrame:
    """Pairs of one middle that share a shingle which the middle lacks.

    A set needs ``least_pct`` percent of its own size in common with a partner;
    what the middle does not give must come from such shingles.  All but that
    many, and one, of the rarest are enough to meet on.
    """
    nodes = _mixed(at, "key", "hub").where("node <> hub").select("node", "hub", "size", "inside", "component").distinct()
    nodes = stage(spark, nodes, "beside")
    pairs = nodes.selectExpr("hub as a", "node as b")
    beside = _both_held(held, pairs).select(F.col("b").alias("node"), F.explode(F.array_except("held_b", "held_a")).alias("shingle"))
    beside = stage(spark, beside.join(nodes, "node"), "outside")
    often = beside.groupBy("hub", "shingle").agg(F.count("*").alias("nodes"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("nodes", "shingle"))
    needed = f"greatest(1, ({least_pct} * size + 99) div 100 - inside)"
    beside = beside.join(often, ["hub", "shingle"]).withColumn("place", place).where(f"nodes > 1 and place <= size - inside - {needed} + 1")
    beside = stage(spark, beside, "rare-outside")
    meet = beside.alias("l").join(beside.alias("r"), F.expr(f"l.hub = r.hub and l.shingle = r.shingle and l.node < r.node and {_may_link(least_pct)}"))
    return meet.selectExpr(*PAIR)


def _held(texts: DataFrame, nodes: DataFrame, size: int, parts: int = 8) -> DataFrame:
    """The shingles of each of ``nodes``, in up to ``parts`` fragments of the order: ``node``, ``part``, ``held``."""
    wanted = KeyFilter(nodes, "node")

    def split(batches):
        for part in chunks(batches):
            shingles, first = shingle_sets(part.column("text"), size)
            names = set_names(shingles, first)
            keep = np.zeros(len(names), bool)
            keep[np.unique(names, return_index=True)[1]] = True
            keep &= wanted.may_hold(names.view(np.uint64))
            shingles = shingles[np.repeat(keep, np.diff(first))]
            of = np.repeat(np.flatnonzero(keep), np.diff(first)[keep])
            piece = (shingles >> np.uint64(64 - parts.bit_length() + 1)).astype(np.int64)
            new = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (of[1:] != of[:-1]))[: len(of)])
            held = pa.ListArray.from_arrays(pa.array(np.append(new, len(of)).astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(names[of[new]]), pa.array(piece[new].astype(np.int32)), held], names=["node", "part", "held"])

    # copies bring equal rows: one is kept for each set and part, before the rows of a pair are put together
    held = texts.mapInArrow(split, "node long, part int, held array<long>").join(nodes, "node", "left_semi").groupBy("node", "part")
    return held.agg(F.first("held").alias("held"))


def _both_held(held: DataFrame, pairs: DataFrame) -> DataFrame:
    """The shingles of both sets of each pair ``a``, ``b``, by fragment; those where ``b`` has none are left out."""
    a = held.select(F.col("node").alias("a"), "part", F.col("held").alias("held_a"))
    b = held.select(F.col("node").alias("b"), "part", F.col("held").alias("held_b"))
    return pairs.join(b, "b").join(a, ["a", "part"], "left").withColumn("held_a", F.coalesce("held_a", F.array().cast("array<long>")))


def _overlaps(held: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with their ``overlap``: counted fragment by fragment, then summed."""
    each = _both_held(held, pairs).select("a", "b", "size_a", "size_b", F.size(F.array_intersect("held_a", "held_b")).alias("both"))
    return each.groupBy("a", "b", "size_a", "size_b").agg(F.sum("both").alias("overlap"))
