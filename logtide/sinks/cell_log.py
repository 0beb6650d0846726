"""Append-only logs of versioned rows, committed one batch folder at a time.

A log is a folder of ``batch=<n>`` sub-folders.  A batch counts once its
``_SUCCESS`` marker exists (Spark writes it when the write job commits), so
readers see whole batches only; rewriting a batch replaces it, which makes a
replayed micro-batch idempotent.  Appending costs the size of the batch, not
of the table: the current value of a key is the newest version among all
batches, resolved by one aggregation at read time.  Compaction writes the current
rows as a new batch, a base, that lists the batches it replaces; readers leave
those out, so the cost of a read stays bounded by the table, not its history.

Several writers can append to one log: each numbers its own batches, and a
batch is named by both (``batch=<writer>-<n>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logtide.sinks import fs

PREFIX = "batch="


def committed(spark: SparkSession, path: str) -> list[str]:
    """Names of all committed batches."""
    names = [n for n in fs.child_dirs(spark, path) if n.startswith(PREFIX)]
    return [n for n in names if fs.exists(spark, f"{path}/{n}/_SUCCESS")]


def batches(spark: SparkSession, path: str, writer: str = "") -> list[int]:
    """Committed batch numbers of one writer, oldest first."""
    start = f"{PREFIX}{writer}-" if writer else PREFIX
    numbers = [n[len(start):] for n in committed(spark, path) if n.startswith(start)]
    return sorted(int(n) for n in numbers if n.isdigit())


def batch_name(batch: int, writer: str = "") -> str:
    return f"{PREFIX}{writer}-{batch:09d}" if writer else f"{PREFIX}{batch:09d}"


def batch_path(path: str, batch: int, writer: str = "") -> str:
    return f"{path}/{batch_name(batch, writer)}"


def append(df: DataFrame, path: str, batch: int, writer: str = "") -> None:
    """Write (or rewrite) one batch of a writer."""
    df.write.mode("overwrite").parquet(batch_path(path, batch, writer))


BASE_MARKER = "_BASE"


def live_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed batches that no base replaces."""
    done = committed(spark, path)
    replaced: set[str] = set()
    for name in done:
        replaced.update((fs.read_text(spark, f"{path}/{name}/{BASE_MARKER}") or "").split())
    return [name for name in done if name not in replaced]


def mark_base(spark: SparkSession, path: str, batch: int, writer: str, replaced: list[str]) -> None:
    """Declare a committed batch a base for the batches whose rows it holds."""
    fs.write_text(spark, f"{batch_path(path, batch, writer)}/{BASE_MARKER}", "\n".join(replaced))


def read(spark: SparkSession, path: str, schema: StructType, names: list[str] | None = None) -> DataFrame:
    """The named batches, or all live ones (empty when the log does not exist)."""
    names = live_batches(spark, path) if names is None else names
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{name}" for name in names])
