"""Writers: Parquet snapshots, catalog tables, the keyed serving table,
topics (Kafka or Parquet stand-in), the console and staging tables."""
