"""Language of a text, by a bidirectional gated recurrent network over bytes.

One network reads the bytes forwards, another backwards.  At every byte both
states together give a probability for each language, and a document has the mean
of the probabilities of its bytes.  Training is backpropagation through time
in numpy.  Texts are read in pieces of fixed length, many side by side, so
that a long text costs no more steps than a short one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.words import chunks

#: Bytes of a piece, and pieces that are read side by side.
PIECE, ABREAST = 48, 2048
#: Input symbol of each byte: letters in either case, bytes of other alphabets, and 1 for what separates words.
SYMBOL = np.ones(256, np.uint8)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(2, 28)
SYMBOL[128:] = np.arange(28, 156)
#: All symbols, with 0 for what fills up a piece.
SYMBOLS = 156


class Network(NamedTuple):
    """Weights for reading forwards and backwards: symbols and state for both gates and the new state; languages and their offsets."""

    symbols: np.ndarray
    state: np.ndarray
    out: np.ndarray
    offset: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    network: Network


def pieces(texts: pa.Array, length: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Symbols in rows of ``length``, and the number of the text that each row is from.

    Neighbouring separators are one symbol.  Null texts and empty ones have no row.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    symbols, offsets = SYMBOL[data], offsets - offsets[0]
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] != 1) | (symbols[:-1] != 1)
    kept[offsets[:-1][offsets[:-1] < len(symbols)]] = True
    offsets = np.concatenate(([0], np.cumsum(kept)))[offsets]
    symbols, sizes = symbols[kept], np.diff(offsets)
    rows = -(-sizes // length)
    of = np.repeat(np.arange(len(sizes)), rows)
    first = np.cumsum(rows) - rows
    text = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros(len(of) * length, np.uint8)
    out[np.arange(len(symbols)) - offsets[text] + first[text] * length] = symbols
    return out.reshape(-1, length), of


def _soft(x: np.ndarray) -> np.ndarray:
    """Squash in place to -1 .. 1: x / (1 + |x|), which costs far less than a hyperbolic tangent."""
    below = np.abs(x)
    below += 1
    x /= below
    return x


def _read(steps: np.ndarray, symbols: np.ndarray, state: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States after each of ``steps`` (time by piece), all pieces at once; ``kept`` gets what the way back needs."""
    out = np.empty((*steps.shape, state.shape[2]), symbols.dtype)
    h = np.zeros_like(out[0])
    for t, step in enumerate(steps):
        given, own = np.take(symbols, step, axis=1), h @ state  # of both gates and the new state
        given[:2] += own[:2]
        gates = _soft(given[:2])
        gates += 1
        gates *= 0.5
        reset, keep = gates
        new = given[2]
        new += reset * own[2]
        _soft(new)
        if kept is not None:
            kept.append((h, reset, keep, new, own[2]))
        h = np.subtract(h, new, out=out[t])
        h *= keep
        h += new
    return out


def _chances(forwards: np.ndarray, backwards: np.ndarray, net: Network) -> np.ndarray:
    """Probability of each language at each position: language by time by piece."""
    shape, width = forwards.shape[:2], forwards.shape[2]
    total = net.out[0].T @ forwards.reshape(-1, width).T
    total += (net.out[1].T @ backwards.reshape(-1, width).T).reshape(-1, *shape)[:, ::-1].reshape(total.shape)
    total += net.offset[:, None]
    total -= total.max(axis=0, initial=0)
    np.exp(total, out=total)
    total /= total.sum(axis=0)
    return total.reshape(-1, *shape)


def slopes(rows: np.ndarray, label: np.ndarray, net: Network) -> tuple[float, Network]:
    """Mean log loss over all positions, and its derivatives by every weight."""
    steps = np.ascontiguousarray(rows.T, np.intp)
    memory: tuple[list, list] = ([], [])
    states = [_read(steps[::way], net.symbols[i], net.state[i], memory[i]) for i, way in enumerate((1, -1))]
    error = _chances(*states, net)
    filled = (steps > 0) / max((steps > 0).sum(), 1)
    piece = np.arange(len(label))
    loss = float(-(np.log(error[label, :, piece].T + 1e-9) * filled).sum())
    error[label, :, piece] -= 1
    error *= filled.astype(error.dtype)
    found = Network(np.zeros_like(net.symbols), np.zeros_like(net.state), np.zeros_like(net.out), error.sum(axis=(1, 2)))
    width, bend = net.state.shape[3], lambda x: (1 - np.abs(x)) ** 2  # derivative of the squashing, by its result
    for i, way in enumerate((1, -1)):
        flat = error[:, ::way].reshape(len(error), -1)
        found.out[i] = (flat @ states[i].reshape(-1, width)).T
        from_out, ahead = (flat.T @ net.out[i].T).reshape(*steps.shape, width), np.zeros_like(states[i][0])
        given = np.empty((3, *steps.shape, width), ahead.dtype)
        for t in range(len(steps) - 1, -1, -1):
            before, reset, keep, new, own = memory[i][t]
            back = from_out[t] + ahead
            given[2, t] = back * (1 - keep) * bend(new)
            given[0, t] = given[2, t] * own * bend(2 * reset - 1) / 2
            given[1, t] = back * (before - new) * bend(2 * keep - 1) / 2
            inner = np.stack((given[0, t], given[1, t], given[2, t] * reset))
            found.state[i] += before.T @ inner
            ahead = back * keep + (inner @ net.state[i].transpose(0, 2, 1)).sum(axis=0)
        order = np.argsort(steps[::way], axis=None, kind="stable")
        seen, first = np.unique(steps[::way].ravel()[order], return_index=True)
        found.symbols[i][:, seen] = np.add.reduceat(given.reshape(3, -1, width)[:, order], first, axis=1)
    return loss, found


def fit_network(
    rows: np.ndarray, label: np.ndarray, languages: int, width: int = 8, steps: int = 250, batch: int = 192, rate: float = 0.03, seed: int = 7
) -> Network:
    """Train on pieces and the number of their language, by adaptive moment estimation."""
    chance = np.random.default_rng(seed)
    draw = lambda *shape, by: (chance.standard_normal(shape) * by).astype(np.float32)
    net = Network(
        draw(2, 3, SYMBOLS, width, by=0.3), draw(2, 3, width, width, by=width**-0.5), draw(2, width, languages, by=width**-0.5),
        np.zeros(languages, np.float32),
    )
    if not len(rows):
        return net
    mean, spread = ([np.zeros_like(w) for w in net] for _ in range(2))
    for step in range(1, steps + 1):
        some = chance.integers(0, len(rows), batch)
        _, found = slopes(rows[some], label[some], net)
        size = max(np.sqrt(sum(float((g * g).sum()) for g in found)), 1.0)
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(net, found, mean, spread):
            m += 0.1 * (g / size - m)
            v += 0.01 * ((g / size) ** 2 - v)
            w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def train_languages(docs: DataFrame, allowed: Column | None = None, rows: int = 6_000, each: int = 4) -> LanguageModel:
    """Fit on at most ``rows`` documents with a ``lang``, ``each`` pieces of a document at most.

    ``allowed`` is a condition on ``doc_id``.  The documents are taken in the order
    of a hash, the pieces evenly from the whole text.  Without rows, the
    model knows no language.
    """
    chosen = docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & (F.lit(True) if allowed is None else allowed))
    chosen = chosen.select("doc_id", "lang").orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id", "lang").limit(rows)
    chosen = chosen.groupBy("doc_id").agg(F.max("lang").alias("language"))
    # at most ``rows`` rows of an id and a language
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "language")

    def cut(batches):
        for part in chunks(batches):
            symbols, of = pieces(part.column("text"))
            count = np.bincount(of, minlength=len(part))
            place = np.arange(len(of)) - (np.cumsum(count) - count)[of]
            taken = (place * each) // count[of] != ((place - 1) * each) // count[of]
            symbols = [x.tobytes() for x in symbols[taken]]
            yield pa.RecordBatch.from_arrays([part.column("language").take(pa.array(of[taken])), pa.array(symbols, pa.binary())], names=["language", "piece"])

    table = sample.mapInArrow(cut, "language string, piece binary").toPandas().sort_values(["language", "piece"])
    languages = sorted(table["language"].unique())
    symbols = np.frombuffer(b"".join(table["piece"]), np.uint8).reshape(-1, PIECE)
    label = np.searchsorted(np.array(languages, object), table["language"].to_numpy(object)) if languages else np.empty(0, np.int64)
    return LanguageModel(languages, fit_network(symbols, label, len(languages)))


def text_probabilities(texts: pa.Array, net: Network) -> np.ndarray:
    """Mean probability of each language over the positions of each text (0 without any)."""
    rows, of = pieces(texts)
    total = np.zeros((len(texts), len(net.offset)))
    for i in range(0, len(rows) if len(net.offset) else 0, ABREAST):
        steps = np.ascontiguousarray(rows[i : i + ABREAST].T, np.intp)
        states = [_read(steps[::way], net.symbols[k], net.state[k]) for k, way in enumerate((1, -1))]
        chance = _chances(*states, net)
        chance[:, steps == 0] = 0
        np.add.at(total, of[i : i + ABREAST], chance.sum(axis=1).T)
    return total / np.maximum(np.bincount(of, weights=(rows > 0).sum(axis=1), minlength=len(texts)), 1)[:, None]


def identify_languages(docs: DataFrame, model: LanguageModel, unknown: str = "und") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, its probability, for every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and
    repeated rows are kept.  A text that is null or has no letter is
    ``unknown`` with score 0, as is every text if the model knows no language.
    """
    names = np.array([*model.languages, unknown], object)

    def judge(batches):
        for part in chunks(batches):
            chance = text_probabilities(part.column("text"), model.network)
            known = part.column("lettered").to_numpy(zero_copy_only=False) & bool(model.languages)
            best = chance.argmax(axis=1) if model.languages else np.zeros(len(part), np.int64)
            score = np.where(known, chance.max(axis=1, initial=0), 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names[np.where(known, best, len(names) - 1)], pa.string()), pa.array(np.clip(score, 0, 1))],
                names=["doc_id", "lang_pred", "score"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(judge, "doc_id long, lang_pred string, score double")
