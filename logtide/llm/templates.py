"""Benchmark decontamination on templates.

A text is read in several ways, from its exact words to one in which numbers,
units and names are replaced by typed placeholders, so that a question still
matches when it was asked again with other values.  Windows of each reading are
joined by hash.  What stands in the slots must then agree: within one copy, a
value of the benchmark item is always replaced by the same value.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.key_filter import KeyFilter
from logtide.llm.words import SPACE, Words, chunks, mix, window_codes, window_starts

#: Units of measure, as they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal s sec min h hr hrs day days week weeks month months year years hour hours "
    "minute minutes second seconds meter meters metre metres kilometers kilometres miles feet inches grams kilograms pounds liters "
    "litres dollars euros cents percent kmh mph celsius fahrenheit watts volts joules"
).split()

MARKS = np.array([b < 128 and not SPACE[b] and not chr(b).isalnum() for b in range(256)])
NUMBER, UNIT, NAME = (np.uint64(x) for x in (1, 2, 3))


def readings(texts: pa.Array) -> tuple[Words, list[tuple[np.ndarray, np.ndarray]]]:
    """Words without punctuation; for each reading their codes with placeholders, and which of them are slots.

    The first reading has no slots.  In the second, words that start with a digit
    are numbers, and units of measure after a number units.  The third adds names:
    capitalised words between uncapitalised ones.  Names also start and end
    sentences, where they look like any first word; the last reading takes every
    capitalised word for a name.
    """
    words = Words(texts, fold=True, skip=MARKS)
    codes = words.codes()
    if not len(codes):
        return words, []
    head = words.data[words.start]
    digit = (head >= 48) & (head <= 57)
    capital = (head >= 65) & (head <= 90)
    after = np.zeros(len(codes), bool)
    after[1:] = True
    after[words.first[:-1][words.first[:-1] < len(codes)]] = False
    units = np.isin(codes, Words(pa.array(UNITS), fold=True).codes())
    before = lambda x: np.append(False, x[:-1]) & after
    unit = units & before(digit)
    lower = (head >= 97) & (head <= 122)
    inner = capital & before(lower) & np.append(lower[1:], False)
    valued = codes.copy()
    valued[digit], valued[unit] = NUMBER, UNIT
    out = [(mix(codes), np.zeros(len(codes), bool))]
    for name in (np.zeros(len(codes), bool), inner, capital):
        out.append((mix(np.where(name, NAME, valued)), digit | unit | name))
    return words, out


def _begins(texts: pa.Array, words: Words) -> np.ndarray:
    """Whether a line or sentence begins with each word; the last entry stands for the end of all texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    place = np.concatenate(([0], np.cumsum(~MARKS[raw])))[:-1]  # among the bytes that are left without punctuation
    ends = np.zeros(len(words.data) + 2, np.int64)
    ends[place[np.isin(raw, np.frombuffer(b".?!:;\n", np.uint8))] + 1] = 1
    ends = np.cumsum(ends)
    out = np.ones(len(words) + 1, bool)
    out[1:-1] = ends[words.start[1:] + 1] > ends[words.end[:-1]]
    out[words.first[:-1]] = True
    return out


def _windows(
    table: DataFrame, key: str, size: int, literals: int, least: int, shorter: list[int] | None = None, wanted: KeyFilter | None = None
) -> DataFrame:
    """Windows of every reading: key, reading, length, window hash, position and slot values.

    Windows with slots have at least ``literals`` other words.  Exact windows of
    the lengths ``shorter`` are added where they fill whole lines or sentences; without that list,
    a text of ``least`` words or more, but fewer than ``size``, is one window.
    """

    def cut(batches):
        for part in chunks(batches):
            words, read = readings(part.column("text"))
            raw = words.codes().view(np.int64)
            lengths = range(least, size) if shorter is None else shorter
            begins = _begins(part.column("text"), words) if shorter and len(words) else None
            for reading, length in [*((i, size) for i in range(len(read))), *((0, n) for n in lengths if read)]:
                codes, slot = read[reading]
                starts = window_starts(words.first, length)
                if length < size and shorter is None:
                    starts = starts[words.counts[words.text_of[starts]] == length]
                elif length < size:
                    starts = starts[begins[starts] & begins[starts + length]]
                if not len(starts):
                    continue
                hashes = mix(window_codes(codes, length)[starts] + np.uint64(reading))
                filled = np.concatenate(([0], np.cumsum(slot)))
                slots = filled[starts + length] - filled[starts]
                good = (slots == 0) | (slots <= length - literals)
                if wanted is not None:
                    good &= wanted.may_hold(hashes)
                starts, hashes = starts[good], hashes[good]
                of = words.text_of[starts]
                values = [raw[s : s + length][slot[s : s + length]] for s in starts]
                same = lambda x: pa.array(np.full(len(starts), x, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(key).take(pa.array(of)), same(reading), same(length), pa.array(hashes.view(np.int64)),
                        pa.array((starts - words.first[of]).astype(np.int32)), pa.array(values, pa.list_(pa.int64())),
                    ],
                    names=[key, "reading", "length", "window", "at", "slots"],
                )

    return table.select(key, "text").mapInArrow(cut, f"{key} long, reading int, length int, window long, at int, slots array<long>")


def too_short(benchmark: DataFrame, least_words: int = 4) -> DataFrame:
    """Benchmark items with too few words to tell whether a document holds them."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    return benchmark.where(words < least_words)


def _alike(found: list[dict]) -> float:
    """Share of the item's slot values that are always replaced by the same value (1 without slots)."""
    values = defaultdict(set)
    for x in found:
        for expected, value in zip(x["expected"], x["slots"]):
            values[expected].add(value)
    return sum(len(v) == 1 for v in values.values()) / len(values) if values else 1.0


def _longest(found: list[dict]) -> int:
    """Most words in a row that the windows of one copy cover."""
    most = begin = end = 0
    for at, length in sorted({(x["item_at"], x["length"]) for x in found}):
        begin = begin if at <= end else at
        end = at + length
        most = max(most, end - begin)
    return most


def _match(found: list[dict], excerpt: int, least_covered: float, least_consistent: float) -> tuple[float, int, float] | None:
    """Covered share, number of windows and consistency in the first reading by which a document holds an item."""
    by_reading = defaultdict(list)
    for x in found:
        by_reading[x["reading"]].append(x)
    for _, rows in sorted(by_reading.items()):
        copies = defaultdict(list)
        for x in rows:
            copies[x["doc_at"] - x["item_at"]].append(x)
        held, consistent, longest = set(), 0.0, 0
        # A copy with words put in or left out is several copies here, so the document as a whole counts, too.
        for i, copy in enumerate([rows, *copies.values()]):
            if (alike := _alike(copy)) >= least_consistent:
                held |= {x["window"] for x in copy}
                consistent = max(consistent, alike)
                longest = max(longest, _longest(copy) if i else 0)
        covered = len(held) / rows[0]["windows"]
        if held and (covered >= least_covered or longest >= excerpt):
            return covered, len(held), consistent
    return None


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, size: int = 8, literals: int = 5, least_covered: float = 0.5, least_consistent: float = 0.8,
    excerpt: int = 13, least_words: int = 4,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, perhaps with other values.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  A document holds an item if it has the
    share ``least_covered`` of the item's distinct windows, or ``excerpt`` words of
    it in a row.  ``covered`` is the share of windows found, ``consistent`` the
    share of slot values that are always replaced alike (1 without slots), both in
    the most exact reading that matches.  Items with fewer than ``size`` words match
    where they fill whole lines or sentences; those with fewer than ``least_words`` could be
    anyone's words and match nothing (:func:`too_short` lists them).  Null texts and rows without an id match
    nothing.  Repeated rows count once.
    """
    items = _windows(benchmark.where("item_id is not null"), "item_id", size, literals, least_words)
    items = items.groupBy("item_id", "reading", "length", "window", F.col("at").alias("item_at")).agg(F.min("slots").alias("expected"))
    of_item = Window.partitionBy("item_id", "reading")
    items = items.withColumn("windows", F.size(F.collect_set("window").over(of_item)))
    shorter = [r.length for r in items.where(F.col("length") < size).select("length").distinct().collect()]
    found = _windows(docs.where("doc_id is not null"), "doc_id", size, literals, least_words, shorter, KeyFilter(items, "window"))
    found = found.select("doc_id", "window", F.col("at").alias("doc_at"), "slots")
    row = F.struct("reading", "length", "window", "windows", "item_at", "doc_at", "expected", "slots")
    pairs = found.join(items, "window").groupBy("doc_id", "item_id").agg(F.collect_list(row).alias("found"))

    def judge(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                matches = [_match(x.as_py(), excerpt, least_covered, least_consistent) for x in part.column("found")]
                part = part.select(["doc_id", "item_id"]).filter(pa.array([m is not None for m in matches]))
                columns = list(zip(*filter(None, matches))) or [[], [], []]
                kinds = (pa.float64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    names=["doc_id", "item_id", "covered", "n_windows", "consistent"],
                )

    return pairs.mapInArrow(judge, "doc_id long, item_id long, covered double, n_windows long, consistent double")
