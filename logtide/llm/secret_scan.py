"""Secret scan with a trigram index.

From every rule's pattern a Boolean query over letter triples is derived: a
text can only match if it holds them.  The texts of a chunk are indexed once
(triple -> texts that hold it), the postings are intersected as the query
says, and only the remaining texts are searched with the pattern.  A pattern
that no triple is sure to occur in searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logtide.llm.words import Words, chunks


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of a group of the match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)

#: Published formats of further credentials.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

SCHEMA = "doc_id long, kind array<string>, start array<int>, end array<int>"


def trigram_query(pattern: str):
    """What a match must hold: a trigram, ('and', parts), ('or', parts), or None for anything."""
    return _query(list(re._parser.parse(pattern)))


def _query(items: list):
    parts, run = [], ""
    for name, value in [*items, (None, None)]:
        name = str(name)
        if name == "LITERAL" and value < 128:
            run += chr(value).lower()
            continue
        parts += [run[i : i + 3] for i in range(len(run) - 2)]
        run = ""
        if name == "SUBPATTERN":
            parts.append(_query(list(value[-1])))
        elif name == "MAX_REPEAT" and value[0] > 0:
            parts.append(_query(list(value[2])))
        elif name == "BRANCH":
            choices = [_query(list(x)) for x in value[1]]
            parts.append(None if None in choices else ("or", choices))
    parts = [x for x in parts if x is not None]
    return ("and", parts) if parts else None


def _trigrams(query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = (*BASE_RULES, *MORE_RULES)) -> DataFrame:
    """Every secret of every text, ordered by start and then by rule.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  One row
    comes back for each input row, with empty lists where nothing is found or
    the text is null.  Matches of one rule do not overlap (leftmost first);
    those of different rules may.  Positions are code points, the end excluded.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    known = sorted(set().union(*map(_trigrams, queries)))
    finders = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules]

    def scan(batches):
        lower = np.arange(256, dtype=np.int32)
        lower[65:91] += 32
        slot = np.zeros(1 << 24, np.int16)
        for i, gram in enumerate(known):
            a, b, c = gram.encode("ascii")
            slot[a << 16 | b << 8 | c] = i + 1
        for part in chunks(batches):
            texts = part.column("text")
            words = Words(texts)
            n = len(texts)
            postings = np.zeros((len(known) + 1, n), bool)
            if len(words.data) > 2:
                letters = lower[words.data]
                found = slot[letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]]
                at = np.flatnonzero(found)
                postings[found[at], np.searchsorted(words.offsets, at, side="right") - 1] = True

            def holds(query):
                if query is None:
                    return np.ones(n, bool)
                if isinstance(query, str):
                    return postings[known.index(query) + 1]
                return (np.logical_and if query[0] == "and" else np.logical_or).reduce([holds(q) for q in query[1]])

            spans = [[] for _ in range(n)]
            for k, (rule, finder, query) in enumerate(zip(rules, finders, queries)):
                for i in np.flatnonzero(holds(query)):
                    for m in finder.finditer(texts[i].as_py() or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            spans[i].append((m.start(), k, m.end()))
            for x in spans:
                x.sort()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array([[rules[k].kind for _, k, _ in x] for x in spans], pa.list_(pa.string())),
                    pa.array([[s for s, _, _ in x] for x in spans], pa.list_(pa.int32())),
                    pa.array([[e for _, _, e in x] for x in spans], pa.list_(pa.int32())),
                ],
                names=["doc_id", "kind", "start", "end"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
