"""Spelling variants against a comparison of all words in plain Python."""

import random
from collections import Counter

import pytest

from logtide.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute(words, least_length, least_count, times):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= least_length).items() if c >= least_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(x, key=lambda y: (-n[y], y)) if x else None for w, x in near.items()}
    form = {w: f if f and n[f] >= times * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n)


@pytest.fixture(scope="module")
def words():
    rnd, out = random.Random(11), [None, "", "a", "ab", "short"]
    bases = ["".join(rnd.choice("abcö") for _ in range(rnd.randint(5, 12))) for _ in range(60)] + ["aaaaaaa", "éabcdefg", "x" * 300, "\U0001f600" * 8]
    for i, base in enumerate(bases):
        out += [base] * (400 if i % 9 == 0 else 30)
        for _ in range(12):
            w = base
            for _ in range(rnd.randint(1, 3)):
                at = rnd.randrange(len(w))
                w = w[:at] + rnd.choice(["", "b", "cö", w[at], "ß"]) + w[at + rnd.randint(0, 1) :]
                out += [w] * rnd.choice([1, 2, 3, 30])
    return out


@pytest.mark.parametrize("least_length, tile", [(7, spelling.TILE), (5, 3), (1, 20)])
def test_variants(spark, words, monkeypatch, least_length, tile):
    # small tiles: groups of words are dealt over many tasks
    monkeypatch.setattr(spelling, "TILE", tile)
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string").repartition(3)
    found = spelling.spelling_variants(spark, table, least_length, 2, 10).collect()
    expected = brute(words, least_length, 2, 10)
    assert sorted(map(tuple, found), key=lambda r: r[0]) == expected
    assert any(r[1] and r[1] != r[2] for r in expected)  # some forms have a form themselves


def test_runs_of_letters(spark):
    texts = [None, "", "12", "Ab-cÉ ÄB×x\nzz", "abc" * 800_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.doc_id, r.word) for r in spelling.letter_runs(docs).collect()]
    assert found == [(3, "ab"), (3, "cÉ"), (3, "Äb×x"), (3, "zz"), (4, texts[4])]
    assert [r.word for r in spelling.letter_runs(docs, 3).collect()] == ["Äb×x", texts[4]]


def test_no_words(spark):
    assert spelling.spelling_variants(spark, spark.createDataFrame([], "word string")).count() == 0
