"""Quality rules on repetition inside a document.

The words of each document are put into a suffix array (prefix doubling).
Neighbours in it share a longest common prefix; the intervals of these
prefixes are the maximal repeated runs of words.  Their spans are united, and
a document fails when they cover too much of it or when one is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logtide.llm.words import SPACE, Words, chunks, mix, powers

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, base_failed boolean, kept boolean"
)


def suffix_order(codes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Word positions in the order of their suffixes, text by text.

    Suffixes end with their text.  Ranks double in depth each round, and only
    positions whose rank is still shared are sorted again.
    """
    n = len(codes)
    bits = np.uint64(max(1, int(text_of[-1]).bit_length()) if n else 1)
    key = (text_of.astype(np.uint64) << (np.uint64(64) - bits)) | (codes >> bits)
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    where = np.arange(n)
    new = np.append(True, key[order][1:] != key[order][:-1])[:n]
    depth = 1
    while True:
        heads = where[new] if len(where) == len(new) else where
        group = np.cumsum(new) - 1
        rank[order] = heads[group]
        shared = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        if not shared.any():
            break
        order, where = order[shared], where[shared]
        after = order + depth
        inside = after < n
        inside[inside] = text_of[after[inside]] == text_of[order[inside]]
        second = np.where(inside, rank[np.minimum(after, n - 1)], -1)
        # a group stays in the places it holds, so sorting by both ranks keeps it there
        by = np.lexsort((second, rank[order]))
        order, second = order[by], second[by]
        head = rank[order]
        new = np.append(True, (head[1:] != head[:-1]) | (second[1:] != second[:-1]))
        depth *= 2
    out = np.empty(n, np.int64)
    out[rank] = np.arange(n)
    return out


def repeat_lengths(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word: how many words from it on occur elsewhere in its text."""
    n = len(codes)
    reach = np.zeros(n, np.int64)
    if n < 2:
        return reach
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = suffix_order(codes, text_of)
    a, b = order[:-1], order[1:]
    same = text_of[a] == text_of[b]
    a, b = a[same], b[same]
    end = first[1:][text_of[a]]
    base = 0xDA942042E4DD58B5
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers(base, n), dtype=np.uint64)))
    back = powers(pow(base, -1, 1 << 64), n + 1)
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(int(np.diff(first).max()).bit_length())):
        i, j = a + shared, b + shared
        fits = np.maximum(i, j) + (1 << k) <= end
        i, j = i[fits], j[fits]
        equal = mix((sums[i + (1 << k)] - sums[i]) * back[i]) == mix((sums[j + (1 << k)] - sums[j]) * back[j])
        fits[fits] = equal
        shared[fits] += 1 << k
    np.maximum.at(reach, a, shared)
    np.maximum.at(reach, b, shared)
    return reach


def covered(reach: np.ndarray, least: int) -> np.ndarray:
    """Words inside a repeated run of at least ``least`` words."""
    starts = np.flatnonzero(reach >= least)
    change = np.zeros(len(reach) + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + reach[starts], 1)
    return np.cumsum(change[:-1]) > 0


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def repetition_rules(
    docs: DataFrame, min_words: int = 10, window: int = 5, max_covered_pct: int = 20, max_repeat_words: int = 100,
    max_repeat_pct: int = 10,
) -> DataFrame:
    """Word, symbol and repetition counts of every document, and the verdict.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  One row
    comes back for each input row, repeated rows included.  A null text is an
    empty one and fails for its length.  ``base_failed``: fewer than
    ``min_words`` words, or more than ``max_covered_pct`` percent of them in
    repeated runs of ``window`` words or more.  ``kept`` also asks that no single
    repeated run is longer than ``max_repeat_words`` words and, at once, than
    ``max_repeat_pct`` percent of the document.
    """
    symbol = np.zeros(256, dtype=bool)
    symbol[[ord(c) for c in SYMBOLS]] = True
    lead = ~SPACE & ~((np.arange(256) & 0xC0) == 0x80)

    def judge(batches):
        for part in chunks(batches):
            words = Words(part.column("text"))
            counts = words.counts
            reach = repeat_lengths(words.codes(), words.first)
            sums = np.concatenate(([0], np.cumsum(covered(reach, window))))
            n_repeat = np.diff(sums[words.first])
            longest = np.zeros(len(counts), np.int64)
            np.maximum.at(longest, words.text_of, np.where(reach >= window, reach, 0))
            failed = (counts < min_words) | (100 * n_repeat > max_covered_pct * counts)
            long_run = (longest > max_repeat_words) & (100 * longest > max_repeat_pct * counts)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(counts), pa.array(words.per_text(lead[words.data])),
                    pa.array(words.per_text(symbol[words.data])),
                    pa.array([repeated_lines(x) for x in part.column("text").to_pylist()], pa.int64()),
                    pa.array(n_repeat), pa.array(longest), pa.array(failed), pa.array(~failed & ~long_run),
                ],
                names=[x.split()[0] for x in SCHEMA.split(", ")],
            )

    return docs.select("doc_id", "text").mapInArrow(judge, SCHEMA)
