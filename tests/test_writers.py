"""Several writers of one table, repeated publishing, and day partitions."""

import glob

from pyspark.sql import functions as F

from logtide.plans.incremental import IncrementalInsights
from logtide.sinks.files import write_day_partitions
from logtide.schemas import TOPIC
from tests.conftest import make_topic, ts


def insight(spark, endpoint, requests):
    values = (endpoint, None, requests, 1.5, 0, 0, ts("2024-01-01 00:00:00"), 0.0)
    return spark.createDataFrame([values], "endpoint string, category string, total_requests long, avg_response_ms double, "
                                 "errors_5xx long, errors_4xx_5xx long, last_event timestamp, error_rate_pct double")


def requests(table):
    return {r.row_key: r.value for r in table.current().where("column = 'cf:total_requisicoes'").collect()}


def test_a_day_is_written_by_several_tasks_and_others_survive(spark, workdir):
    hour = lambda day: F.lit(ts(f"2024-01-{day} 05:00:00"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would put so few rows in one task
    write_day_partitions(spark.range(50).withColumn("hour", hour("01")), f"{workdir}/days")
    write_day_partitions(spark.range(100, 200).withColumn("hour", hour("02")), f"{workdir}/days")
    write_day_partitions(spark.range(300, 400).withColumn("hour", hour("02")), f"{workdir}/days")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ids = {r.id for r in spark.read.parquet(f"{workdir}/days").collect()}
    assert ids == {*range(50), *range(300, 400)}
    assert len(glob.glob(f"{workdir}/days/day=2024-01-02/*.parquet")) > 1


def test_incremental_run_reads_new_offsets_only(spark, workdir):
    message = '{"timestamp":"2024-01-01T00:00:00Z","metodo":"GET","endpoint":"/x","status":200,"tempo_resposta_ms":1,"ip_origem":"10.0.0.1"}'
    rows = [(message, p, o, ts("2024-01-01 00:00:00")) for p in (0, 1) for o in range(10)]
    make_topic(spark, rows).write.parquet(f"{workdir}/topic")
    topic = spark.read.schema(TOPIC).parquet(f"{workdir}/topic")
    state = IncrementalInsights(spark, f"{workdir}/state")
    state.run(topic.where("offset < 4"))
    state.run(topic)
    make_topic(spark, [(message, 2, 0, ts("2024-01-01 00:00:01"))]).write.mode("append").parquet(f"{workdir}/topic")
    state.run(spark.read.schema(TOPIC).parquet(f"{workdir}/topic"))
    dim = spark.createDataFrame([("/x", "shop")], "endpoint string, category string")
    assert [r.total_requests for r in state.insights(dim).collect()] == [21]
