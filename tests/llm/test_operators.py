"""Operators for training text against plain Python, on small made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtide.llm import (
    jaccard, mixing, quality, queries, repetition, secret_scan, sharding, substrings, templates, toxicity, url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, score double"
EMPTY = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, repeats, and odd ones."""
    rnd = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "the", "The"]
    make = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    passage, out = make(30), [None, "", "  \n\t", "one", "ONE", "a b", "A  b\n", "x " * 3000]
    for _ in range(60):
        words = make(rnd.randint(1, 150))
        out.append(" ".join(words))
        if rnd.random() < 0.4:
            for _ in range(rnd.randint(1, 4)):
                words[rnd.randrange(len(words))] = "changed"
                out.append(" ".join(words))
        if rnd.random() < 0.3:
            out.append(" ".join(make(5) + passage + make(20)))
    return out + out[8:20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, ("a", "b", None)[i % 3], 0.5) for i, t in enumerate(texts)], DOCS).repartition(3).cache()


@pytest.mark.parametrize("size, least", [(4, 85), (5, 80)])
def test_linked_documents(spark, docs, texts, size, least):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate(low))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    for _ in range(len(sets)):
        before = list(root)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and root[i] != root[j] and 100 * len(a & sets[j]) >= least * len(a | sets[j]):
                    root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
        if before == root:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.linked_documents(spark, docs, size, least).collect()}
    assert got == {i * 3: (len(s), root[i] * 3) for i, s in enumerate(sets)}


def test_remove_repeats(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    want = {}
    for i, w in enumerate(words):
        gone = {k + d for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for d in range(13)}
        want[i * 3] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone).encode())
    for group_rows in (200_000, 5):
        got = substrings.remove_repeats(docs, group_rows=group_rows).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 100


def test_repeated_suffixes():
    """Only suffixes alike to their full depth are below one inner node."""
    words = np.array([[1, 2, 3], [1, 2, 4], [1, 2, 3], [0, 2, 3], [1, 2, 3]], np.uint32)
    assert substrings.repeated_suffixes(words, np.array([5, 1, 4, 1, 4])).tolist() == [True, False, False, False, False]
    assert substrings.repeated_suffixes(words[:0], np.empty(0, np.int64)).tolist() == []


def test_passage_in_every_document(spark):
    """One passage in all texts, in a long one many times, and a text above the size worked on at once."""
    passage = " ".join(f"p{i}" for i in range(20))
    texts = [f"a{i} b{i} {passage} c{i}" for i in range(300)] + [" ".join([passage] * 400), " ".join(f"n{i}" for i in range(400_000)) + " " + passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for group_rows in (200_000, 50):
        removed = {r.doc_id: r.n_removed for r in substrings.remove_repeats(docs, group_rows=group_rows).select("doc_id", "n_removed").collect()}
        # also where the passage follows itself, each word is in a window of the first text
        assert removed == {i: 20 * (i > 0) for i in range(300)} | {300: 400 * 20, 301: 20}


def test_repetition_rules(docs, texts):
    rows = {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}
    for i, t in enumerate(texts):
        w, r = WORD.findall(t or ""), rows[i * 3]
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + d for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for d in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and (not r.kept or not r.base_failed)
    codes = np.array([1, 2, 3, 1, 2, 3, 1, 9], np.uint64)
    assert repetition.repeat_lengths(codes, np.array([0, 8])).tolist() == [4, 3, 2, 4, 3, 2, 1, 0]


def test_secrets(spark):
    # made-up credentials
    texts = ["password = 'hunter2hunter2' and TOKEN:abc", "AKIA" + "Q" * 16, "é " + "0123456789abcdef" * 3, "ghp_" + "a1" * 20, None, "", "token=token=abcdefgh"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: list(zip(r.kind, r.start, r.end)) for r in found}
    assert spans[0] == [("assign", 0, 26)] and spans[1] == [("access", 0, 20)] and spans[2] == [("hex", 2, 50)]
    assert ("github", 0, 44) in spans[3] and spans[4] == spans[5] == [] and spans[6] == [("assign", 0, 20)]
    assert secret_scan.trigram_query("[0-9a-f]+") is None
    assert secret_scan.trigram_query("(?:abcd|xyz)1?") == ("and", [("or", [("and", ["abc", "bcd"]), ("and", ["xyz"])])])
    own = [secret_scan.Rule("own", "contraseña=[a-z]+")]
    text = spark.createDataFrame([(1, "la contraseña=abcdef")], "doc_id long, text string")  # made up, too
    assert secret_scan.find_secrets(text, own).first().start == [3]


def test_benchmark_leaks(spark):
    item = "Tom has 12 red apples and he gives 5 of them to his friend Anna before he walks home alone"
    docs = [(1, "Well then. " + item + " so it ends"), (2, item.replace("12", "40").replace("5", "9")), (3, "nothing of that kind " * 9), (4, None), (5, "")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = templates.benchmark_leaks(spark.createDataFrame(docs * 2, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (2, 7)}
    # 5 stands for two values in the first text: its slots do not agree
    twice = "we buy 5 large boxes of tea and then sell 5 small boxes of tea to them"
    bench = spark.createDataFrame([(1, twice)], "item_id long, text string")
    docs = [(1, twice.replace("5", "6")), (2, twice.replace("5 large", "6 large").replace("5 small", "8 small"))]
    got = templates.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench, least_consistent=1.0).collect()
    assert [r.doc_id for r in got] == [1]


def leaks(spark, docs, items):
    make = lambda key, texts: spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string")
    return {(r.doc_id, r.item_id) for r in templates.benchmark_leaks(make("doc_id", docs), make("item_id", items)).collect()}


def test_leaks_of_excerpts(spark):
    """Thirteen words in a row are enough, however long the item is."""
    words = [f"w{i}" for i in range(90)]
    assert leaks(spark, ["before " + " ".join(words[40 : 40 + n]) + " after" for n in (12, 13, 25)], [" ".join(words)]) == {(1, 0), (2, 0)}


def test_leaks_beside_a_variant(spark):
    """Each copy in a document has slot values of its own."""
    item = "Tom has 12 red apples and he gives 5 of them to his friend Anna before he walks home alone"
    assert leaks(spark, [item + ". " + item.replace("12", "40").replace("5", "9")], [item]) == {(0, 0)}


def test_leaks_with_other_names(spark):
    """Names may start and end sentences, and copies may be in lower case."""
    item = "Tom has 5 apples and gives 2 to Anna. How many apples does Tom have left?"
    other = "Ben has 7 apples and gives 3 to Lucy. How many apples does Ben have left?"
    assert leaks(spark, [other, item.lower()], [item]) == {(0, 0), (1, 0)}


def test_leaks_of_short_and_dense_items(spark):
    """Items without a template are found by their exact words."""
    items = ["What is the capital of France?", "1 2 3 5 8 13 21 34 55 89", "?!"]
    docs = ["Well: what is the capital of France? Paris", "Go on: 1 2 3 5 8 13 21 34 55 89 ...", "what is the capital of Spain?", "2 4 6 8 10 12 14 16 18 20"]
    assert leaks(spark, docs, items) == {(0, 0), (1, 1)}


def test_toxicity_ignores_group_names(spark):
    rnd = random.Random(3)
    plain = [f"word{i}" for i in range(50)]
    rows = []
    for i in range(400):  # made-up texts in which one group is named more often beside insults
        toxic = i % 4 == 0
        words = rnd.choices(plain, k=12) + ["idiot"] * toxic + (["women"] if rnd.random() < (0.9 if toxic else 0.1) else ["men"])
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    ask = spark.createDataFrame([(1, "word1 women word2"), (2, "word1 men word2"), (3, "you idiot"), (4, None), (5, "")], "doc_id long, text string")
    gaps = []
    for fairness in (0.0, 20.0):
        model = toxicity.train_toxicity(table, table, fairness=fairness)
        score = {r.doc_id: r.score for r in toxicity.score_toxicity(ask, model).collect()}
        gaps.append(abs(score[1] - score[2]))
        assert score[3] > 0.5 > score[1] and score[4] == score[5]
    assert gaps[1] < gaps[0] / 3
    nothing = toxicity.train_toxicity(table, table.where("false"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(ask, nothing).collect())


def test_quality_trees():
    rnd = np.random.default_rng(1)
    x = rnd.random((3000, 4)).astype(np.float32)
    label = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = quality.grow_trees(x[:2000], label[:2000])
    assert ((quality.tree_scores(x[2000:], model) > 0.5) == label[2000:]).mean() > 0.97
    assert quality.statistics(pa.array([None, "", "Ab c\n"])).shape == (3, len(quality.STATISTICS))
    assert quality.tree_scores(x[:2], quality.grow_trees(x[:0], label[:0])).tolist() == [0.5, 0.5]


def test_shards(docs, texts):
    rows = sharding.shard_documents(docs.union(docs.limit(1)), sharding.tree(2, 3, 4), buckets=4).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    for s in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    text = {i * 3: (t or "").encode() for i, t in enumerate(texts)}
    assert all((r.size, r.text_crc32) == (len(text[r.doc_id]) + 8, zlib.crc32(text[r.doc_id])) for r in rows)


def test_mix(spark, docs):
    rows = mixing.mix_sources(spark, docs).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and all(0 <= r.taken <= 2 * r.size for r in own)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r.size for r in rows)) < 1e-6


def test_short_items(spark):
    items = ["Yes", "What is the capital of France?"]
    docs = ["yes we went home", "Yes.", "He asked: what is the capital of France? Nobody knew.", "tell me what is the capital of France", "x\nwhat is the capital of france\ny"]
    assert leaks(spark, docs, items) == {(2, 1), (4, 1)}
    bench = spark.createDataFrame([*enumerate(items), (2, None)], "item_id long, text string")
    assert {r.item_id for r in templates.too_short(bench).collect()} == {0, 2}


def test_urls(spark):
    pages = [(1, "https://Www.Example.ORG/en/1?x"), (2, "http://a.example.org/es/"), (3, "http://casino-bets.example.net"), (4, None), (5, "no url"), (6, "http://x.com")]
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("block", "example.org", "/en/1")]
    model = url_filter.train_url_model(url_filter.example_urls(spark))
    rows = {r.page_id: r for r in url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), rules, model).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("www.example.org", "/en/1", "example.org/en/1", "block")
    assert (rows[2].rule, rows[2].verdict) == ("example.org/es/", "block") and rows[3].rule is None and rows[3].verdict == "block"
    assert (rows[4].host, rows[4].path) == (rows[5].host, rows[5].path) == ("", "") and (rows[6].host, rows[6].path) == ("x.com", "")
    pages = [(1, "https://www.example.org/en/177.html"), (2, "https://www.example.org/en/277.html")]
    rows = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), queries.SITE_RULES, model).collect()
    assert {r.page_id: r.verdict for r in rows} == {1: "block", 2: "allow"}


def test_hosts_never_seen(spark):
    keep_out = "mega-jackpot.com royal-poker24.net viagra-for-less.com adserver7.net hot-porn-tube.com fast-payday.com xxxcams.com online-bets.io casinoroyal.eu spam4you.net".split()
    let_in = "city-library.org the-mountain-blog.com oldbridge.org bookstories.com greenbakery.de weatherdaily.net artschool.edu sailing-club.fr qwzk.net ourglobe.com vexalto.io zimbrado.org".split()
    known = " ".join(url for url, _ in url_filter.examples())
    assert not any(host in known for host in keep_out + let_in)
    pages = spark.createDataFrame([(i, f"https://{h}/en/{i}") for i, h in enumerate(keep_out + let_in)], "page_id long, url string")
    model = url_filter.train_url_model(url_filter.example_urls(spark))
    blocked = {r.page_id for r in url_filter.filter_urls(pages, [], model).where("verdict = 'block'").collect()}
    assert len(blocked & set(range(len(keep_out)))) >= 0.7 * len(keep_out) and not blocked - set(range(len(keep_out)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], EMPTY)
    model = toxicity.ToxicityModel(np.empty(0, np.uint64), np.empty(0, np.float32), 0.0)
    assert jaccard.linked_documents(spark, none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert repetition.repetition_rules(none).count() == secret_scan.find_secrets(none).count() == 0
    assert mixing.mix_sources(spark, none).count() == 0 and sharding.shard_documents(none, sharding.tree(1, 1, 2)).count() == 0
    assert toxicity.score_toxicity(none, model).count() == 0
    assert templates.benchmark_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_rows_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(40))
    df = spark.createDataFrame([(None, text), (1, text), (None, None), (2, text)], "doc_id long, text string")
    linked = {(r.doc_id, r.component_id) for r in jaccard.linked_documents(spark, df).collect()}
    assert linked == {(None, None), (1, 1), (2, 1)}
    removed = sorted((r.doc_id or 0, r.n_removed) for r in substrings.remove_repeats(df).collect())
    assert removed == [(0, 0), (0, 0), (1, 0), (2, 40)]
    assert hashlib.sha256(b"").hexdigest() == df.limit(1).select(F.sha2(F.lit(""), 256)).first()[0]


def test_links_beside_the_middle(spark):
    """Near copies too far from the middle of their group still find each other."""
    middle = [f"w{i}" for i in range(100)]
    put = lambda words, *at: [f"new{i}" if i in at else w for i, w in enumerate(words)]
    far = put(middle, 10, 25, 40, 55, 70)
    rows = [middle, *(put(middle, i) for i in (15, 30, 45, 60, 75, 90)), far, put(far, 85)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.linked_documents(spark, docs, 4, 85).collect()}
    assert got == {i: 7 if i >= 7 else 0 for i in range(9)}
