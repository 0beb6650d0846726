"""Vector codes against a search of all entries in every round."""

import hashlib

import numpy as np
import pytest

from logtide.llm import queries, vector_codes


def brute(vectors, ids, parts, entries, rounds):
    x = np.floor(np.array(vectors) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[np.argsort(ids, kind="stable")[:entries]].transpose(1, 0, 2).copy()
    search = lambda: ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        own = search().argmin(axis=2)
        for p, book in enumerate(books):
            for k in set(own[:, p]):
                book[k] = x[own[:, p] == k, p].sum(axis=0) // (own[:, p] == k).sum()
    far = search()
    return far.argmin(axis=2), far.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("count, entries, rounds", [(700, 16, 6), (300, 40, 5), (5, 16, 3), (60, 1, 2)])
def test_codes(spark, count, entries, rounds):
    rnd = np.random.default_rng(count)
    centres = rnd.normal(0, 0.3, (9, 8))
    vectors = centres[rnd.integers(0, 9, count)] + rnd.normal(0, 0.05, (count, 8))
    vectors[::3] = np.round(vectors[::3] * 4) / 4  # equal parts, and equal distances
    rows = [(i * 2, v.tolist(), i % 3 or None, 1, i) for i, v in enumerate(vectors)]
    bad = [[0.1] * 7 + [x] for x in (None, float("nan"), float("inf"), -float("inf"))] + [None]
    rows += [(-1, v, 9, 1, None) for v in bad]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code int, near long").repartition(5)
    made = vector_codes.compress_vectors(spark, table, parts=4, entries=entries, rounds=rounds)
    own, error, books = brute(vectors, np.arange(count), 4, entries, rounds)
    assert (made.codebooks == books).all()
    found = sorted(made.codes.collect(), key=lambda r: r.vec_id)
    assert [(r.vec_id, r.label, list(r.code), r.error) for r in found] == [(i * 2, i % 3 or None, own[i].tolist(), error[i]) for i in range(count)]


def test_repeated_rows_and_none(spark):
    schema = "vec_id long, embedding array<float>, label string"
    same = spark.createDataFrame([(1, [0.5] * 8, "a")] * 40 + [(None, [0.25] * 8, None)], schema)
    made = vector_codes.compress_vectors(spark, same)
    assert made.codes.count() == 41 and made.codes.where("vec_id is null").count() == 1
    empty = vector_codes.compress_vectors(spark, same.limit(0))
    assert empty.codes.count() == 0 and empty.codes.columns == made.codes.columns
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark, same, parts=3)


def test_digest(spark, workdir):
    vectors = [[0.5, -0.5, 0.1, 0.0, 0.0, 0.0, 1.0, 1.0], [-0.001] * 8]
    spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int").write.parquet(f"{workdir}/embeddings.parquet")
    rows = queries.embedding_codes(spark, workdir).orderBy("vec_id").collect()
    assert [(r.code, r.error, r.label_error) for r in rows] == [("00" * 8, 0, 0), ("01" * 8, 0, 0)]
    books = [x for p in zip(*vectors) for x in p]
    text = ",".join(str(int(np.floor(x * 4096))) for x in books)
    assert {r.codebooks_sha256 for r in rows} == {hashlib.sha256(text.encode()).hexdigest()}
