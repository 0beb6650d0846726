"""Readers: topics (Kafka or their Parquet stand-in), the endpoint dimension,
the keyed serving table, rotated log files and saved CSV results."""
