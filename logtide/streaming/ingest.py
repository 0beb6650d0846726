"""Forward rotated log files, line by line and unchanged, to the access topic.

Each rotated file is immutable and arrives as one file of ``host, file,
line_no, line`` rows.  The file stream source records which files it has
read in the checkpoint, so after a stop the job resumes after the last fully
sent file; the Parquet stand-in sink commits each micro-batch once.  With
Kafka the sink is at-least-once, and the messages carry their file as key, so that
the lines of a file stay in one topic partition, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.schemas import LOG_LINES


def log_messages(lines: DataFrame) -> DataFrame:
    """One message per line: the line's UTF-8 bytes, unchanged."""
    return lines.select("host", "file", "line_no", F.encode(F.col("line"), "UTF-8").alias("value"))


def in_file_order(messages: DataFrame) -> DataFrame:
    """Keyed messages; one task sends all lines of a file, one after the other."""
    key = F.concat_ws(":", "host", "file").cast("binary").alias("key")
    return messages.repartition("host", "file").sortWithinPartitions("host", "file", "line_no").select(key, "value")


def _to_kafka(messages: DataFrame, kafka: dict[str, str], topic: str):
    def send(batch: DataFrame, _: int) -> None:
        in_file_order(batch).write.format("kafka").options(**kafka).option("topic", topic).save()

    return messages.writeStream.foreachBatch(send)


def start_ingest(
    spark: SparkSession,
    *,
    source_path: str,
    checkpoint: str,
    sink_path: str | None = None,
    kafka: dict[str, str] | None = None,
    topic: str = "web-access",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
):
    """Start forwarding the log files under ``source_path``."""
    reader = spark.readStream.schema(LOG_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    msgs = log_messages(reader.parquet(source_path))
    if kafka is not None:
        writer = _to_kafka(msgs, kafka, topic)
    else:
        writer = msgs.writeStream.format("parquet").option("path", sink_path)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_forwarded(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select("host", "file", "line_no", "value")


def lines_of_text_files(files: DataFrame, root: str) -> DataFrame:
    """Rotated text log files -> ``host, file, line_no, line``.

    ``files`` comes from the text source with ``wholetext`` (one row per
    file, ``value`` = its whole text).  Files live at
    ``<root>/<host>/<file path>``.  Lines are split on ``\\n`` and numbered
    from 1; a final newline ends the last line, and a last line without one
    (a cut-off line) is kept as it is.  Rotated files are immutable and
    bounded in size, so one file is one row.
    """
    path = F.col("_metadata.file_path")
    rel = F.regexp_replace(path, r"^(file:)?/*" + root.lstrip("/").replace(".", r"\.") + "/?", "")
    host = F.split(rel, "/").getItem(0)
    file_path = F.concat(F.lit("/"), F.regexp_replace(rel, r"^[^/]*/", ""))
    parts = F.split(F.col("value"), "\n", -1)
    # drop only the empty piece after a final newline
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    staged = files.select(host.alias("host"), file_path.alias("file"), trimmed.alias("_lines"))
    return staged.select("host", "file", F.posexplode("_lines").alias("_pos", "line")).select(
        "host", "file", (F.col("_pos") + 1).cast("long").alias("line_no"), "line"
    )


def start_text_ingest(
    spark: SparkSession,
    *,
    root: str,
    checkpoint: str,
    sink_path: str | None = None,
    kafka: dict[str, str] | None = None,
    topic: str = "web-access",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
):
    """Forward raw rotated text log files under ``root`` (``<root>/<host>/...``)."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    msgs = log_messages(lines_of_text_files(reader.load(root).select("value", "_metadata"), root))
    if kafka is not None:
        writer = _to_kafka(msgs, kafka, topic)
    else:
        writer = msgs.writeStream.format("parquet").option("path", sink_path)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
