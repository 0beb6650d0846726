"""Quality classifier: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and flattened into arrays
(split feature, threshold, leaf value), which numpy walks for a whole chunk of
documents and all trees at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.labels import labelled_sample
from logtide.llm.words import Words, chunks

#: Byte classes whose share of the text is a statistic.
CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": "abcdefghijklmnopqrstuvwxyz", "digit": "0123456789", "stop": ".?", "comma": ",;:",
    "shout": "!", "bar": "|", "symbol": "#$%&*", "markup": "<>{}[]=/\\_", "line": "\n", "quote": "\"'()-",
}
#: Statistics of a document, in the order of the columns.
STATISTICS = (
    "words", "bytes_per_word", "word_bytes_spread", "long_words", "short_words", "distinct_words", "words_per_line", "capital_words",
    "commonest_word", *CLASSES,
)


class Trees(NamedTuple):
    """``feature`` and ``threshold`` of inner nodes and ``leaf`` values, one row per tree; the base score."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all zero for an empty or null one."""
    words = Words(texts)
    of, n = words.text_of, len(texts)
    count, size = np.maximum(words.counts, 1), np.maximum(np.diff(words.offsets), 1)
    length = (words.end - words.start).astype(np.float64)
    mean = lambda x: np.bincount(of, weights=x, minlength=n) / count
    average = mean(length)
    codes = words.codes()
    order = np.lexsort((codes, of))
    codes, by = codes[order], of[order]
    new = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (by[1:] != by[:-1]))[: len(codes)])
    commonest = np.zeros(n)
    np.maximum.at(commonest, by[new], np.diff(np.append(new, len(codes))))
    upper = np.zeros(256, bool)
    upper[65:91] = True
    columns = [
        words.counts, average, np.sqrt(np.maximum(mean(length**2) - average**2, 0)), mean(length > 12), mean(length < 4),
        np.bincount(by[new], minlength=n) / count, words.counts / (1 + words.per_text(words.data == 10)),
        mean(upper[words.data[words.start]]), commonest / count,
    ]
    for members in CLASSES.values():
        held = np.zeros(256, bool)
        held[[ord(c) for c in members]] = True
        columns.append(words.per_text(held[words.data]) / size)
    return np.stack(columns, axis=1).astype(np.float32)


def grow_trees(x: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2) -> Trees:
    """Boost complete trees of ``depth`` levels on the log loss."""
    n, width = x.shape
    share = float(np.clip(label.mean() if n else 0.5, 1e-3, 1 - 1e-3))
    base = float(np.log(share / (1 - share)))
    inner = (1 << depth) - 1
    feature, threshold = np.zeros((trees, inner), np.int32), np.full((trees, inner), np.inf, np.float32)
    leaf = np.zeros((trees, 1 << depth), np.float32)
    if n == 0 or label.min() == label.max():
        return Trees(feature[:0], threshold[:0], leaf[:0], base)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(width)], axis=1) + np.arange(width) * bins
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = label - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes = 1 << level
            at = (node[:, None] * (width * bins) + binned).ravel()
            sums = [np.bincount(at, weights=np.repeat(v, width), minlength=nodes * width * bins).reshape(nodes, width, bins) for v in (slope, bend)]
            left = [s.cumsum(axis=2)[:, :, :-1] for s in sums]
            right = [s.sum(axis=2, keepdims=True) - h for s, h in zip(sums, left)]
            gain = left[0] ** 2 / (left[1] + 1) + right[0] ** 2 / (right[1] + 1)
            gain[(left[1] < 1) | (right[1] < 1)] = -1
            best = gain.reshape(nodes, -1).argmax(axis=1)
            f, cut = best // (bins - 1), best % (bins - 1)
            usable = gain.reshape(nodes, -1)[np.arange(nodes), best] >= 0
            feature[t, nodes - 1 : 2 * nodes - 1] = f
            threshold[t, nodes - 1 : 2 * nodes - 1] = np.where(usable, edges[cut, f], np.inf)
            node = 2 * node + (x[np.arange(n), f[node]] > threshold[t, nodes - 1 + node])
        leaf[t] = rate * np.bincount(node, weights=slope, minlength=1 << depth) / (np.bincount(node, weights=bend, minlength=1 << depth) + 1)
        total += leaf[t][node]
    return Trees(feature, threshold, leaf, base)


def tree_scores(x: np.ndarray, model: Trees) -> np.ndarray:
    """Scores from 0 to 1: all rows go down all trees level by level."""
    count, inner = model.feature.shape
    if not count:
        return np.full(len(x), 1 / (1 + np.exp(-model.base)))
    node = np.zeros((len(x), count), np.int64)
    tree, row = np.arange(count), np.arange(len(x))[:, None]
    for _ in range(inner.bit_length()):
        node = 2 * node + 1 + (x[row, model.feature[tree, node]] > model.threshold[tree, node])
    return 1 / (1 + np.exp(-(model.base + model.leaf[tree, node - inner].sum(axis=1, dtype=np.float64))))


def train_quality(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, rows: int = 20_000) -> Trees:
    """Fit on the statistics of at most ``rows`` documents with a ``quality`` label of 0 or 1."""
    sample = labelled_sample(docs, labels, "quality", F.lit(True) if allowed is None else allowed, rows)

    def extract(batches):
        for part in chunks(batches):
            values = pa.array(list(statistics(part.column("text"))), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([part.column("label"), values], names=["label", "values"])

    table = sample.mapInArrow(extract, "label int, values array<float>").toArrow()
    values = table.column("values").to_pylist()
    x = np.array(values, np.float32).reshape(len(values), len(STATISTICS))
    return grow_trees(x, table.column("label").to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, model: Trees, good_from: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and
    repeated rows are kept.  A null text is scored like an empty one.
    """

    def judge(batches):
        for part in chunks(batches):
            score = tree_scores(statistics(part.column("text")), model)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.array((score >= good_from).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double, predicted int")
