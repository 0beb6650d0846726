"""Toxicity classifier that does not react to which group a text mentions.

A logistic regression on words and word beginnings.  Each labelled text that
names a group of people is also read with the name swapped for another one;
training penalises the squared change of the score, so that a name by itself
cannot make a text toxic.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.labels import fold, labelled_sample
from logtide.llm.words import SPACE, Words, chunks, mix
from logtide.sinks.staging import stage

#: Names of groups; each is swapped for the next one of its line.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist"),
    ("black", "white", "asian", "latino", "african", "european"), ("immigrants", "refugees", "locals", "natives"),
    ("disabled", "deaf", "blind", "elderly", "young"), ("mexican", "chinese", "indian", "german", "french", "american"),
)

#: Bytes of a word's beginning that count as a feature.
BEGINNING = 5
#: ASCII characters other than letters and digits are no part of a word here.
MARKS = np.array([b < 128 and not SPACE[b] and not chr(b).isalnum() for b in range(256)])


class ToxicityModel(NamedTuple):
    """Feature codes in ascending order, their weights, and the intercept."""

    codes: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(texts: pa.Array, swaps: dict[str, str] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and feature code, once per text; and the same with names swapped, for texts that hold some."""
    words = Words(texts, fold=True, skip=MARKS)
    whole, start, of = words.codes(), mix(words.codes(BEGINNING) + np.uint64(1)), words.text_of
    plain = _distinct(np.concatenate((of, of)), np.concatenate((whole, start)))
    if not swaps:
        return *plain, np.empty(0, np.int64), np.empty(0, np.uint64)
    names = Words(pa.array(list(swaps)), fold=True)
    others = Words(pa.array(list(swaps.values())), fold=True)
    order = np.argsort(names.codes())
    known = names.codes()[order]
    at = np.minimum(np.searchsorted(known, whole), len(known) - 1)
    named = known[at] == whole
    put = order[at[named]]
    whole, start = whole.copy(), start.copy()
    whole[named] = others.codes()[put]
    start[named] = mix(others.codes(BEGINNING) + np.uint64(1))[put]
    holds = np.zeros(len(texts), bool)
    holds[of[named]] = True
    keep = holds[of]
    return *plain, *_distinct(np.concatenate((of[keep], of[keep])), np.concatenate((whole[keep], start[keep])))


def _distinct(of: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((codes, of))
    of, codes = of[order], codes[order]
    new = np.append(True, (of[1:] != of[:-1]) | (codes[1:] != codes[:-1]))[: len(of)]
    return of[new], codes[new]


def _chosen_features(texts: DataFrame, features: int, least: int, named: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Numbers of texts and of toxic ones, and the ``features`` codes that set toxic texts apart best, in ascending order.

    Codes are counted by Spark.  Those of ``named`` come first.
    """
    n, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if toxic in (0, n):
        return n, toxic, np.empty(0, np.uint64)
    counts = texts.select("label", F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("found"), F.sum("label").alias("bad"))
    counts = counts.where(F.col("found") >= min(least, n // 4 + 1))
    gap = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("found") - F.col("bad") + 0.5) / (n - toxic + 1))
    worth = F.abs(gap) * F.sqrt(F.least(F.col("found"), n - F.col("found")))
    worth = F.when((worth > 0) & F.col("code").isin(named.view(np.int64).tolist()), float("inf")).otherwise(worth)
    best = counts.withColumn("worth", worth).where("worth > 0").orderBy(F.col("worth").desc(), "code").limit(features)
    return n, toxic, np.sort(best.select("code").toArrow().column("code").to_numpy().view(np.uint64))


def _table(lists: pa.ChunkedArray, features: int) -> np.ndarray:
    """0/1 table of texts by features, from the numbers of the features each text has."""
    lists = lists.combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else lists.chunk(0)
    out = np.zeros((len(lists), features), np.float32)
    out[np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy(zero_copy_only=False)] = 1
    return out


def train_toxicity(
    docs: DataFrame, labels: DataFrame, allowed: Column | None = None, groups: Sequence[Sequence[str]] = GROUPS, rows: int = 8_000,
    features: int = 1500, fairness: float = 5.0, least: int = 3, steps: int = 300,
) -> ToxicityModel:
    """Fit on at most ``rows`` documents with a ``toxic`` label of 0 or 1.

    The ``features`` codes that set toxic texts apart best, each found in
    ``least`` texts or more, get a weight.  ``fairness`` scales the penalty on
    swapped names.  Without rows of both labels the model is the share of toxic
    rows (0 without rows).
    """
    swaps = {a: g[(i + 1) % len(g)] for g in groups for i, a in enumerate(g)}
    sample = labelled_sample(docs, labels, "toxic", F.lit(True) if allowed is None else allowed, rows)

    def extract(batches):
        for part in chunks(batches):
            of, codes, of2, codes2 = _features(part.column("text"), swaps)
            split = lambda o, c: [x.view(np.int64) for x in np.split(c, np.searchsorted(o, np.arange(1, len(part))))]
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(split(of, codes), pa.list_(pa.int64())), pa.array(split(of2, codes2), pa.list_(pa.int64()))],
                names=["label", "codes", "swapped"],
            )

    texts = stage(docs.sparkSession, sample.mapInArrow(extract, "label int, codes array<long>, swapped array<long>"), "labelled-codes")
    named = Words(pa.array(list(swaps)), fold=True)
    named = np.append(named.codes(), mix(named.codes(BEGINNING) + np.uint64(1))) if swaps else np.empty(0, np.uint64)
    n, toxic, chosen = _chosen_features(texts, features, least, named)
    if toxic in (0, n):
        share = min(max(toxic / max(n, 1), 1e-3), 1 - 1e-3)
        return ToxicityModel(chosen, np.empty(0, np.float32), float(np.log(share / (1 - share))))

    def held(batches):
        """Numbers of the chosen features that a text has, and that it has with names swapped."""
        for batch in batches:
            columns = []
            for name in ("codes", "swapped"):
                lists = batch.column(name)
                codes, sizes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.diff(lists.offsets.to_numpy())
                at = np.minimum(np.searchsorted(chosen, codes), max(len(chosen) - 1, 0))
                hit = chosen[at] == codes if len(chosen) else np.zeros(len(codes), bool)
                kept = np.concatenate(([0], np.cumsum(hit)))[np.concatenate(([0], np.cumsum(sizes)))]
                columns.append(pa.ListArray.from_arrays(kept.astype(np.int32), pa.array(at[hit].astype(np.int32))))
            swapped = pa.array(np.diff(batch.column("swapped").offsets.to_numpy()) > 0)
            yield pa.RecordBatch.from_arrays([batch.column("label"), *columns, swapped], names=["label", "codes", "swapped", "names"])

    table = texts.mapInArrow(held, "label int, codes array<int>, swapped array<int>, names boolean").toArrow()
    x = _table(table.column("codes"), len(chosen))
    names = table.column("names").to_numpy()
    change = x[names]
    change -= _table(table.filter(table.column("names")).column("swapped"), len(chosen))
    weights, intercept = _fit(x, table.column("label").to_numpy().astype(np.float32), change, fairness, steps)
    return ToxicityModel(chosen, weights, intercept)


def _fit(x: np.ndarray, label: np.ndarray, change: np.ndarray, fairness: float, steps: int, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on log loss, weight decay and squared score changes."""
    n = len(label)
    power = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # largest curvature of the loss
        power = x.T @ (x @ power) / (4 * n) + (2 * fairness / max(len(change), 1)) * (change.T @ (change @ power))
        top = float(np.linalg.norm(power)) or 1.0
        power /= top
    rate = 1 / (1.1 * top + 0.25 + ridge)
    w = last = np.zeros(x.shape[1], np.float32)
    b = last_b = float(np.log(label.mean() / (1 - label.mean())))
    for step in range(steps):
        push = step / (step + 3)
        v, c = w + push * (w - last), b + push * (b - last_b)
        error = 1 / (1 + np.exp(-(x @ v + c))) - label
        slope = x.T @ error / n + ridge * v
        if len(change):
            slope += (2 * fairness / len(change)) * (change.T @ (change @ v))
        last, last_b = w, b
        w, b = (v - rate * slope).astype(np.float32), c - rate * float(error.mean())
    return w, float(b)


def score_toxicity(docs: DataFrame, model: ToxicityModel, toxic_from: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and
    repeated rows are kept.  An empty or null text has the score of a text
    without any known word.
    """

    def judge(batches):
        for part in chunks(batches):
            words = Words(part.column("text"), fold=True, skip=MARKS)
            total = np.full(len(part), model.intercept)
            if len(model.codes) and len(words):
                of = words.text_of
                seen_of, seen = [], []
                for codes in (words.codes(), mix(words.codes(BEGINNING) + np.uint64(1))):
                    at = np.minimum(np.searchsorted(model.codes, codes), len(model.codes) - 1)
                    hit = model.codes[at] == codes
                    seen_of.append(of[hit])
                    seen.append(at[hit])
                pairs = np.unique(np.concatenate(seen_of) * len(model.codes) + np.concatenate(seen))
                np.add.at(total, pairs // len(model.codes), model.weights[pairs % len(model.codes)])
            score = 1 / (1 + np.exp(-total))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.array((score >= toxic_from).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double, predicted int")


def held_out_fold(folds: int, held: int) -> Column:
    """Whether ``doc_id`` belongs to the fold kept for testing (a null id does not)."""
    return F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False))
