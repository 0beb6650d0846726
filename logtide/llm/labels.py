"""Training rows for classifiers: a bounded, repeatable sample of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds`` (null id: null)."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, taken in the order of a hash.

    ``allowed`` is a condition on ``doc_id``.  Null labels are left out; of
    several labels of one document the greatest counts.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & allowed)
    chosen = chosen.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(rows)
    # at most ``rows`` rows of two numbers
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
