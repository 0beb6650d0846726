"""URL filter: host rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.  Scoring is a SQL
expression over the URL column.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A decision for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: Words by which hosts to keep out call themselves: gambling, drugs, sex, advertising and fraud.
UNWANTED = (
    "casino poker slots jackpot bets betting roulette bingo lottery gamble wager pills viagra cialis pharmacy meds steroids diet porn xxx sexy nude "
    "adult escort cams dating hookup ads adserver adclick banner popup tracker tracking clicks spam linkfarm replica payday loans keygen crack warez "
    "torrent phishing malware hack cash prize winner"
).split()
#: Words of other hosts.
WELCOME = (
    "library news garden project university weather museum city recipes history wiki forum science school hospital travel books data theatre harbour "
    "trains kitchen tennis gallery forest teacher parish observatory orchestra songs choir lighthouse township botany river mountain letters music "
    "health physics maths poetry archive journal language painting cycling sailing farming village council market bakery coffee birds horses chess "
    "climate energy bridge railway ceramics knitting camping cinema radio stories blog notes guide docs learn open world local daily green north "
    "shop store home family photo video games sports football tech code software cloud design"
).split()


def nameless(i: int) -> str:
    """A name that means nothing: letters by a rule."""
    return "".join(chr(97 + (7 * i + 3 * j * j + i * j) % 26) for j in range(4 + i % 6))


def examples(strangers: int = 800) -> list[tuple[str, int]]:
    """Made-up URLs to keep out (1) and to let in (0).

    Each word names several hosts, alone and beside others.  The names of ``strangers`` mean
    nothing, as brands do: letters never seen are no reason to keep a host out.  Both
    sides have the same few beginnings, domains and paths, so that these say nothing.
    """
    paths, tops, fronts = ("", "/en/{n}", "/de/{n}.html", "/index.html?id={n}", "/{n}/"), ("example", "net", "com", "org"), ("", "www.", "m.", "blog.")
    hosts = [(nameless(i), 0) for i in range(strangers)]
    for label, words in ((1, UNWANTED), (0, WELCOME)):
        for i, word in enumerate(words):
            for k in range(8 if label else 4):
                beside = WELCOME[(5 * i + 17 * k) % len(WELCOME)] if k % 2 else nameless(9 * i + k)
                hosts.append(((word, f"{beside}-{word}", f"{word}{beside}", f"{word}-{beside}")[k % 4], label))
    turn = lambda items, i, by: items[i * by // 7 % len(items)]
    path = lambda i: turn(paths, i, 9).format(n=100 + 137 * (i % 6))
    return [(f"https://{turn(fronts, i, 11)}{host}.{turn(tops, i, 13)}{path(i)}", label) for i, (host, label) in enumerate(hosts)]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to the path, query, fragment or end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to the query, fragment or end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _buckets(host: Column, path: Column, size: int, buckets: int) -> Column:
    """Hash buckets of the distinct character n-grams of host and path; all digits are alike."""

    def grams(text: Column, mark: str) -> Column:
        padded = F.concat(F.lit("^"), F.translate(text, "123456789", "000000000"), F.lit("$"))
        at = F.sequence(F.lit(1), F.greatest(F.length(padded) - (size - 1), F.lit(1)))
        return F.transform(at, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(size))))

    return F.transform(
        F.array_distinct(F.concat(grams(host, "h"), grams(path, "p"))),
        lambda g: F.pmod(F.xxhash64(g), F.lit(buckets)).cast("int"),
    )


def train_url_model(labelled: DataFrame, size: int = 4, buckets: int = 8192, penalty: float = 0.0003) -> tuple[float, list[float]]:
    """Intercept and one weight per hash bucket.

    ``labelled`` has ``url`` and ``label`` (1: keep out) and is meant to be a
    small table.  Rows with a null are left out; with fewer than two
    different labels every URL scores as that label says (0 when there is none).
    """
    rows = labelled.where("url is not null and label is not null")
    least, most = rows.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return (4.0 if least == 1 else -4.0), [0.0] * buckets
    held = _buckets(host_of(F.col("url")), path_of(F.col("url")), size, buckets)
    features = F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), lambda b: F.array_contains(F.col("held"), b).cast("double"))
    # exploding a one-element array keeps the optimizer from hashing the n-grams anew for every bucket
    table = rows.select(F.explode(F.array(held)).alias("held"), F.col("label").cast("double").alias("label"))
    table = table.select("label", array_to_vector(features).alias("features"))
    model = LogisticRegression(regParam=penalty, standardization=False, maxIter=15).fit(table)
    return float(model.intercept), [float(x) for x in model.coefficients.toArray()]


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], model: tuple[float, list[float]], size: int = 4, block_from: float = 0.7
) -> DataFrame:
    """Host, path, deciding rule, score and verdict of every URL.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored and
    repeated rows are kept.  A null URL, or one without ``://``, has an empty
    host and path and is judged by the classifier.  Of several fitting rules
    the longest decides, of equally long ones the first in order of text.
    """
    intercept, weights = model
    weight = F.lit(weights)
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    fitting = None
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(fits, found) if fitting is None else fitting.when(fits, found)
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>") if fitting is None else fitting
    total = F.aggregate(
        _buckets(host, path, size, len(weights)), F.lit(intercept), lambda sum_, b: sum_ + F.get(F.col("weight"), b)
    )
    judged = parts.select("page_id", "host", "path", fitting.alias("fit"), weight.alias("weight"))
    judged = judged.select("page_id", "host", "path", "fit", (1 / (1 + F.exp(-total))).alias("score"))
    own = F.when(F.col("score") >= block_from, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), "score"
    )


def example_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled URLs."""
    return spark.createDataFrame(examples(), "url string, label int")
