"""Declared schemas.  Every record type has one fixed schema; nothing is inferred."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: Kafka-source shape of a topic (also the file stand-in of a topic).
TOPIC = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

#: Wire field names of an access event, in the order producers write them.
ACCESS_WIRE_FIELDS = ("timestamp", "metodo", "endpoint", "status", "tempo_resposta_ms", "ip_origem")

#: The fixed six-field access payload schema used by the permissive parser.
ACCESS_WIRE = "timestamp STRING, metodo STRING, endpoint STRING, status INT, tempo_resposta_ms INT, ip_origem STRING"

#: Trend-result payload written by the trend stream.
TREND_WIRE = "window_start STRING, window_end STRING, endpoint STRING, count BIGINT"

#: Endpoint dimension.
DIMENSION = StructType(
    [StructField("endpoint", StringType()), StructField("category", StringType())]
)

#: Lines of rotated access-log files.
LOG_LINES = StructType(
    [
        StructField("host", StringType()),
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

#: One row per cell version of the keyed serving table (column family ``cf``).
SERVING_CELLS = StructType(
    [
        StructField("row_key", StringType()),
        StructField("column", StringType()),
        StructField("value", BinaryType()),
        StructField("version", TimestampType()),
    ]
)

#: Saved trend results as CSV (header window_start,window_end,endpoint,count).
TREND_CSV = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("endpoint", StringType()),
        StructField("count", LongType()),
    ]
)

#: Column names of the serving table cells, in the order they are written.
SERVING_COLUMNS = (
    "categoria",
    "total_requisicoes",
    "tempo_resposta_medio_ms",
    "erros_5xx",
    "taxa_erro_pct",
    "ultimo_evento",
)
