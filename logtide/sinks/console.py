"""Console output for people to read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def show(df: DataFrame, n: int = 20) -> DataFrame:
    """Print up to ``n`` rows of a batch result untruncated; returns the frame."""
    df.show(n, truncate=False)
    return df


def start_console(stream: DataFrame, checkpoint: str, output_mode: str = "append", **trigger):
    """Print a streaming result to the console each micro-batch."""
    writer = stream.writeStream.format("console").option("truncate", "false").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.outputMode(output_mode).start()
