"""Shards by a hierarchical weighted hash tree.

A document goes down a tree of regions, racks and shards.  At every level
each child draws an exponential variable from a hash of the document and the
child's name, divided by the child's weight, and the least draw wins.  A
child that gains weight only draws documents to itself, so a change moves
nothing between subtrees whose weights stay as they are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.numbering import numbered


class Node(NamedTuple):
    """A region or rack with its children, or a shard with its number."""

    name: str
    weight: float
    children: tuple["Node", ...] = ()
    shard: int = -1


def tree(regions: int, racks: int, shards: int) -> Node:
    """Regions of equal racks of equal shards, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return Node("", regions * racks * shards, tuple(
        Node(f"{r}", racks * shards, tuple(
            Node(f"{r}/{k}", shards, tuple(Node(f"{r}/{k}/{s}", 1, shard=next(number)) for s in range(shards)))
            for k in range(racks)
        )) for r in range(regions)
    ))


def grown(root: Node, weight: float = 1) -> Node:
    """The tree with one more shard, in a region of its own.

    All other subtrees keep their weights, so the new shard takes documents
    and no document moves between the others.
    """
    def count(node: Node) -> int:
        return sum(map(count, node.children)) if node.children else 1

    name = f"{len(root.children)}"
    shard = Node(f"{name}/0/0", weight, shard=count(root))
    region = Node(name, weight, (Node(f"{name}/0", weight, (shard,)),))
    return root._replace(weight=root.weight + weight, children=(*root.children, region))


def shard_of(key: Column, root: Node) -> Column:
    """Number of the shard that ``key`` falls to in the tree."""
    if not root.children:
        return F.lit(root.shard)
    draws = []
    for i, child in enumerate(root.children):
        hashed = F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11)
        draws.append(F.struct((-F.log((hashed + 0.5) / float(1 << 53)) / child.weight).alias("draw"), F.lit(i).alias("child")))
    if len(draws) == 1:
        return shard_of(key, root.children[0])
    won = F.array_min(F.array(*draws))["child"]
    if not any(child.children for child in root.children):
        return F.get(F.array(*[F.lit(child.shard) for child in root.children]), won)
    # the draw is evaluated once, as the value of a one-element array
    below = [shard_of(key, child) for child in root.children]
    return F.get(F.transform(F.array(won), lambda which: _choose(which, below)), F.lit(0))


def _choose(which: Column, options: list[Column]) -> Column:
    out = F.when(which == 0, options[0])
    for i, option in enumerate(options[1:], 1):
        out = out.when(which == i, option)
    return out


def shard_documents(docs: DataFrame, root: Node, buckets: int = 1024) -> DataFrame:
    """Shard and slot of every document, and its shard in the tree with one more shard.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Repeated
    rows share a shard and get slots of their own.  A null ``doc_id`` is a key
    like any other.  ``size`` is the UTF-8 length of the text plus 8; a null text
    counts as empty, also in ``text_crc32``.  Slots of a shard run from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), root).alias("shard"),
        shard_of(F.col("doc_id"), grown(root)).alias("grown_shard"),
    )
    placed = numbered(placed, ["shard"], "doc_id", "slot", buckets)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
