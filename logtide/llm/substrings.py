"""Removal of passages that an earlier document holds, by suffix trees.

The suffixes of all documents (one from every word on) would form one tree; a
repeated passage is the path to an inner node of it.  Spark builds that tree in
groups that fit in memory:

- A suffix belongs to the group of its anchor, the least short run (by hash) of the
  words it starts with.  Suffixes that start alike have one anchor, and
  neighbours mostly share theirs, so they travel as one stretch of words.
- Groups that only one document is in have no repeat and are left out.
- Where too many suffixes have one anchor, the whole passage they start with
  takes its place, which splits the group.

A task sorts the suffixes of a few groups at a time by their words.  Neighbours
in that order with a long enough common prefix are below one deep inner node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.key_filter import KeyFilter
from logtide.llm.words import Words, chunks, mix, window_codes, window_starts
from logtide.sinks.staging import stage

#: Words of an anchor.
ANCHOR = 5
#: Most suffixes in a stretch; the low bits of its number say which of them repeat.
SPAN = 9
#: Bytes of text whose equal stretches are merged before they leave a task.
BATCH_BYTES = 1 << 24


def window_anchors(codes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The least hash of the runs of ``ANCHOR`` words in each window."""
    runs = window_codes(codes, ANCHOR)
    width, have = window - ANCHOR + 1, 1
    least = runs
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return mix(least[starts]) if len(starts) else np.empty(0, np.uint64)


@dataclass
class Stretches:
    """Neighbouring suffixes of one group: ``size`` of them, from word ``start`` of text ``of`` on."""

    start: np.ndarray
    size: np.ndarray
    of: np.ndarray
    group: np.ndarray
    #: Hash of the words in the stretch, with ``SPAN`` zero bits at its end.
    number: np.ndarray


def stretches(words: Words, window: int, shared: KeyFilter | None = None, crowded: KeyFilter | None = None) -> Stretches:
    """Suffixes of at least ``window`` words (of ``shared`` groups only); those of ``crowded`` groups stand alone."""
    codes, starts = words.codes(), window_starts(words.first, window)
    group, paths = window_anchors(codes, starts, window), window_codes(codes, window)
    if shared and len(starts):
        near = shared.may_hold(group)
        starts, group = starts[near], group[near]
    n = len(starts)
    alone = crowded.may_hold(group) if crowded and n else np.zeros(n, bool)
    group = np.where(alone, paths[starts], group)
    new = np.append(True, (starts[1:] != starts[:-1] + 1) | (group[1:] != group[:-1]))[:n]
    place = np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))
    at = np.flatnonzero(alone | (place % min(SPAN, window) == 0))
    size, start = np.diff(np.append(at, n)), starts[at]
    number = mix(paths[start] + paths[start + size - 1] * np.uint64(3) + size.astype(np.uint64))
    return Stretches(start, size, words.text_of[start], group[at], number >> np.uint64(SPAN) << np.uint64(SPAN))


def gather(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (size[0] of them), then the same from start[1] on, and so forth."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(start - before, size)


def _first_of_equal(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of sorted ``keys`` differs from the row before."""
    n = len(keys[0])
    return np.append(True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))[:n]


def _least(values: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The least value of each run that starts where ``new`` is true, for all its rows."""
    return np.minimum.reduceat(values, np.flatnonzero(new))[np.cumsum(new) - 1] if len(values) else values


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def repeated_suffixes(words: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which suffixes share all their words with one of a smaller document.

    ``words`` has a row of word codes for each suffix, down to the depth that counts.
    """
    order = np.lexsort(words.T[::-1])
    sorted_words = words[order]
    common = np.logical_and.accumulate(sorted_words[1:] == sorted_words[:-1], axis=1).sum(axis=1)  # with the suffix before
    node = np.append(True, common < words.shape[1])[: len(order)]  # a deep inner node, or a leaf, starts here
    found = np.empty(len(order), bool)
    found[order] = docs[order] > _least(docs[order], node)
    return found


def subtrees(batches: Iterator[pa.RecordBatch], window: int, group_rows: int) -> Iterator[pa.RecordBatch]:
    """Stretches with the suffixes that repeat, from rows sorted by group; a few groups are in memory at once."""

    def search(table: pa.Table) -> pa.RecordBatch:
        doc, number, size = (table.column(c).to_numpy() for c in ("doc_id", "number", "size"))
        text = table.column("words").combine_chunks()
        text = text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)
        codes = np.frombuffer(b"".join(text.to_pylist()), np.uint32)
        length = np.where(size > 0, size + window - 1, 0)
        start = gather(np.cumsum(length) - length, size)
        of = np.repeat(np.arange(len(doc)), size)
        again = repeated_suffixes(codes[start[:, None] + np.arange(window)], doc[of])
        which = np.zeros(len(doc), np.int64)
        np.add.at(which, of[again], np.int64(1) << gather(np.zeros(len(doc), np.int64), size)[again])
        hit = which > 0
        return pa.RecordBatch.from_arrays([pa.array(doc[hit]), pa.array(number[hit] | which[hit])], names=["doc_id", "gone"])

    held, rows = [], 0
    for batch in batches:
        settled = batch.column("words").is_null()
        yield batch.filter(settled).select(["doc_id", "number"]).rename_columns(["doc_id", "gone"])
        batch = batch.filter(pc.invert(settled))
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += int(batch.column("size").to_numpy().sum())
        if rows >= group_rows:
            table = pa.Table.from_batches(held)
            group = table.column("group").to_numpy()
            whole = int(np.flatnonzero(group != group[-1])[-1]) + 1 if group[0] != group[-1] else 0
            if whole:
                yield search(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                rows = int(table.slice(whole).column("size").to_numpy().sum())
    if held:
        yield search(pa.Table.from_batches(held))


def shared_groups(spark: SparkSession, docs: DataFrame, window: int) -> DataFrame:
    """Groups with suffixes of more than one document, and how many suffixes they have."""

    def count(batches):
        for part in chunks(batches):
            found = stretches(Words(part.column("text")), window)
            doc = part.column("doc_id").to_numpy()[found.of]
            order = np.lexsort((doc, found.group))
            group, doc, size = found.group[order], doc[order], found.size[order]
            at = np.flatnonzero(_first_of_equal(group))
            last = np.append(at[1:], len(group))[: len(at)] - 1
            total = np.add.reduceat(size, at) if len(at) else size
            yield pa.RecordBatch.from_arrays(
                [_signed(group[at]), pa.array(doc[at]), pa.array(doc[last]), pa.array(total)], names=["group", "least", "most", "suffixes"]
            )

    counted = docs.mapInArrow(count, "group long, least long, most long, suffixes long").groupBy("group")
    counted = counted.agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum("suffixes").alias("suffixes"))
    return stage(spark, counted.where("least < most").select("group", "suffixes"), "suffix-groups")


def remove_repeats(docs: DataFrame, window: int = 13, group_rows: int = 200_000) -> DataFrame:
    """Words left of each document once passages of smaller ``doc_id`` are removed.

    A word goes when a run of ``window`` words (``ANCHOR`` at least) around it also
    starts in a document with a smaller ``doc_id``.  ``docs`` has ``doc_id`` and ``text``;
    other columns are ignored and each row comes back.  Rows of one ``doc_id``
    do not count against each other, null texts have no words, and rows without a
    ``doc_id`` are left whole.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept`` (UTF-8 of the kept words, joined by one space).  Groups of more than
    ``group_rows`` suffixes are split.
    """
    spark = docs.sparkSession
    named = docs.select("doc_id", "text").where("doc_id is not null")
    groups = shared_groups(spark, named, window)
    shared, crowded = KeyFilter(groups, "group"), KeyFilter(groups.where(F.col("suffixes") > group_rows), "group")

    def suffixes(batches):
        """Stretches of shared groups. One that a smaller document of the same batch holds is settled here (no words)."""
        for large in chunks(batches, limit=BATCH_BYTES):
            parts = [stretches_of(x) for x in chunks([large])]
            table = pa.Table.from_batches(parts)
            doc, number = table.column("doc_id").to_numpy(), table.column("number").to_numpy()
            order = np.lexsort((doc, number))
            by_doc, by_number = doc[order], number[order]
            settled = by_doc > _least(by_doc, _first_of_equal(by_number))
            once = _first_of_equal(by_number, by_doc)
            fresh, known = order[once & ~settled], order[once & settled]
            yield from table.take(pa.array(np.sort(fresh))).to_batches()
            size = table.column("size").to_numpy()[known]
            none = pa.nulls(len(known))
            yield pa.RecordBatch.from_arrays(
                [none.cast(pa.int64()), pa.array(doc[known]), pa.array(number[known] | ((1 << size) - 1)), pa.array(size), none.cast(pa.binary())],
                names=table.column_names,
            )

    def stretches_of(part):
        words = Words(part.column("text"))
        found = stretches(words, window, shared, crowded)
        length = found.size + window - 1
        codes = (words.codes() >> np.uint64(32)).astype(np.uint32)[gather(found.start, length)]
        ends = np.append(0, np.cumsum(length * 4)).astype(np.int32)
        text = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(codes)])
        doc = part.column("doc_id").take(pa.array(found.of))
        return pa.RecordBatch.from_arrays(
            [_signed(found.group), doc, _signed(found.number), pa.array(found.size), text], names=["group", "doc_id", "number", "size", "words"]
        )

    def cut(batches):
        for part in chunks(batches):
            words = Words(part.column("text"))
            lists = part.column("gone")
            gone_of = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
            gone = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            change = np.zeros(len(words) + 1, np.int64)
            if len(gone):
                found = stretches(words, window, None, crowded)
                # one number for text and stretch: stretches are looked up among those of their own text
                key = mix(gone >> np.uint64(SPAN)) + gone_of.astype(np.uint64)
                own = mix(found.number >> np.uint64(SPAN)) + found.of.astype(np.uint64)
                for i in range(SPAN):
                    start = found.start[np.isin(own, key[(gone >> np.uint64(i)) & np.uint64(1) == 1])] + i
                    np.add.at(change, start, 1)
                    np.subtract.at(change, start + window, 1)
            removed = np.cumsum(change[:-1]) > 0
            sums = np.concatenate(([0], np.cumsum(removed)))
            n_removed = np.diff(sums[words.first])
            kept = []
            for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                found = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes().split()
                kept.append(b" ".join(x for x, off in zip(found, removed[a:b]) if not off) if n_removed[i] else b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts), pa.array(n_removed), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    found = named.mapInArrow(suffixes, "group long, doc_id long, number long, size long, words binary")
    dealt = found.repartition(F.coalesce("group", "number")).sortWithinPartitions("group")
    gone = dealt.mapInArrow(lambda rows: subtrees(rows, window, group_rows), "doc_id long, gone long")
    gone = gone.groupBy("doc_id").agg(F.collect_list("gone").alias("gone"))
    nameless = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<bigint>").alias("gone"))
    rows = named.join(gone, "doc_id", "left").union(nameless)
    return rows.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")
