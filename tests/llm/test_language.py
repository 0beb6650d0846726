"""The language network: derivatives, accuracy on texts it never saw, and odd texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtide.llm import language

#: Syllables of three made-up languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ñe", "que", "ción", "lo"]}


def sentence(rnd, name, words):
    return " ".join("".join(rnd.choice(SYLLABLES[name]) for _ in range(rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(3)
    rows = [(i, sentence(rnd, n := rnd.choice(list(SYLLABLES)), rnd.randint(5, 60)), n, "x") for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string").repartition(3).cache()


@pytest.fixture(scope="module")
def model(docs):
    return language.train_languages(docs, F.col("doc_id") % 4 != 2, rows=200)


def test_derivatives():
    rnd = np.random.default_rng(1)
    rows, label = rnd.integers(0, 28, (3, 6)).astype(np.uint8), np.array([0, 1, 2])
    rows[0, 4:] = 0
    shapes = ((2, 3, language.SYMBOLS, 4), (2, 3, 4, 4), (2, 4, 3), (3,))
    net = language.Network(*(rnd.standard_normal(s) / 2 for s in shapes))
    _, found = language.slopes(rows, label, net)
    for weights, slope in zip(net, found):
        for at in zip(*np.nonzero(slope)):
            if rnd.random() < 30 / np.count_nonzero(slope):
                kept, losses = weights[at], []
                for by in (1e-5, -1e-5):
                    weights[at] = kept + by
                    losses.append(language.slopes(rows, label, net)[0])
                weights[at] = kept
                assert abs((losses[0] - losses[1]) / 2e-5 - slope[at]) < 1e-6


def test_texts_never_seen(docs, model):
    assert model.languages == sorted(SYLLABLES)
    found = language.identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 4 = 2").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found) > 90
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, docs, model):
    rnd = random.Random(5)
    long = sentence(rnd, "bb", 400_000)  # more than is read at once
    texts = [None, "", " \n", "12 34!", "ver", "ver", "ни", long, "ka" * 30 + " verung" * 9_000]
    odd = spark.createDataFrame([(None if i == 4 else i // 2, t, "z", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, score int")
    rows = language.identify_languages(odd, model).collect()
    assert len(long.encode()) > 1 << 21 and len(rows) == len(texts)
    by_id = sorted((-1 if r.doc_id is None else r.doc_id, r.lang_pred) for r in rows)
    assert [p for i, p in by_id if i in (0, 1)] == ["und"] * 4
    assert by_id[0] == (-1, "bb") and by_id[-1] == (4, "bb")
    assert [p for i, p in by_id if i == 3].count("bb") >= 1
    whole = language.text_probabilities(pa.array([long]), model.network)
    assert whole[0].argmax() == 1 and abs(whole.sum() - 1) < 1e-3


def test_no_rows(spark, docs, model):
    none = docs.limit(0)
    assert language.identify_languages(none, model).count() == 0
    ignorant = language.train_languages(none)
    assert {(r.lang_pred, r.score) for r in language.identify_languages(docs, ignorant).collect()} == {("und", 0.0)}
