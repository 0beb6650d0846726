"""logtide: Spark-native analytics for web access logs.

One set of DataFrame operators serves batch jobs and Structured Streaming:
parse and clean JSON access events from a Kafka-shaped topic, enrich them with
an endpoint dimension, compute per-endpoint traffic, latency and error metrics,
count sliding event-time windows under a per-record watermark with late-event
routing, summarise recent trend records, and publish to Parquet snapshots,
catalog tables, a keyed serving table and message topics.
"""

__version__ = "0.1.0"
