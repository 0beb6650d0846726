"""Command-line entry points.

    python -m logtide insights --topic T --dimension D --snapshot S --database DB --table TB --serving SV
    python -m logtide trends   --topic T --out O --checkpoint C [--starting-offsets earliest] [--max-messages N] [--once]
    python -m logtide ingest   --logs L --out O --checkpoint C [--once]
    python -m logtide run NAME --tables DIR [--rows N]

Topic options accept ``--kafka-bootstrap`` and ``--kafka-topic`` instead of a
Parquet stand-in path.  The session comes from ``spark-submit`` settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _kafka(args) -> dict | None:
    if getattr(args, "kafka_bootstrap", None):
        return {"kafka.bootstrap.servers": args.kafka_bootstrap}
    return None


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"logtide-{name}").getOrCreate()


def cmd_insights(args) -> int:
    from logtide.plans.publish import run_endpoint_insights

    spark = _session("insights")
    rows = run_endpoint_insights(
        spark, topic_path=args.topic, dimension_path=args.dimension, snapshot_path=args.snapshot,
        database=args.database, table=args.table, serving_path=args.serving, kafka=_kafka(args), topic=args.kafka_topic,
    )
    print(f"endpoint insights: {rows} rows published")
    return 0


def cmd_trends(args) -> int:
    from logtide.streaming.trends import TrendOutputs, start_trend_stream

    spark = _session("trends")
    out = TrendOutputs(base=args.out, result_topic=args.result_topic, late_topic=args.late_topic, kafka=_kafka(args))
    q = start_trend_stream(
        spark, out, checkpoint=args.checkpoint, source_path=args.topic, kafka=_kafka(args), topic=args.kafka_topic,
        starting_offsets=args.starting_offsets, available_now=args.once, max_messages=args.max_messages,
        partitions=range(args.partitions) if args.partitions else None, idle_ms=args.idle_seconds * 1000,
    )
    q.awaitTermination()
    return 0


def cmd_ingest(args) -> int:
    from logtide.streaming.ingest import start_ingest, start_text_ingest

    spark = _session("ingest")
    common = dict(checkpoint=args.checkpoint, sink_path=args.out, kafka=_kafka(args),
                  topic=args.kafka_topic or "web-access", available_now=args.once)
    if args.text:
        q = start_text_ingest(spark, root=args.logs, **common)
    else:
        q = start_ingest(spark, source_path=args.logs, **common)
    q.awaitTermination()
    return 0


def cmd_run(args) -> int:
    from logtide import catalog

    spark = _session(args.name)
    catalog.JOBS[args.name](spark, args.tables).show(args.rows, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="logtide")
    sub = p.add_subparsers(dest="command", required=True)

    def topic_opts(sp, required=True):
        sp.add_argument("--topic", required=False)
        sp.add_argument("--kafka-bootstrap")
        sp.add_argument("--kafka-topic")

    s = sub.add_parser("insights", help="batch endpoint insights with snapshot, catalog and serving outputs")
    topic_opts(s)
    for opt in ("--dimension", "--snapshot", "--database", "--table", "--serving"):
        s.add_argument(opt, required=True)
    s.set_defaults(fn=cmd_insights)

    s = sub.add_parser("trends", help="the trend stream with its late-event side topic")
    topic_opts(s)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--starting-offsets", default="latest")
    s.add_argument("--result-topic", default="trend-topics-result")
    s.add_argument("--late-topic", default="trend-topics-late-events")
    s.add_argument("--once", action="store_true", help="process what is available, then stop")
    s.add_argument("--max-messages", type=int, help="most messages that a micro-batch reads")
    s.add_argument("--partitions", type=int, help="number of partitions of the Kafka topic")
    s.add_argument("--idle-seconds", type=int, default=600, help="silence after which a partition no longer holds others back")
    s.set_defaults(fn=cmd_trends)

    s = sub.add_parser("ingest", help="forward rotated log files to the access topic")
    s.add_argument("--logs", required=True)
    s.add_argument("--text", action="store_true", help="raw text files under <logs>/<host>/... instead of line files")
    s.add_argument("--out")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--kafka-bootstrap")
    s.add_argument("--kafka-topic")
    s.add_argument("--once", action="store_true")
    s.set_defaults(fn=cmd_ingest)

    s = sub.add_parser("run", help="run one named job over a folder of tables and show its rows")
    s.add_argument("name")
    s.add_argument("--tables", required=True)
    s.add_argument("--rows", type=int, default=20)
    s.set_defaults(fn=cmd_run)

    args = p.parse_args(argv)
    return args.fn(args)


if __name__ == "__main__":
    sys.exit(main())
