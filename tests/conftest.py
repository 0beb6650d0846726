import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from logtide.schemas import TOPIC

UTC = dt.timezone.utc


def data_dir(sf: str) -> str:
    """A table folder of the test data (TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("logtide-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="logtide-test-warehouse-"))
    )
    s = builder.getOrCreate()
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logtide-test-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="logtide-test-")


def ts(s: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def make_topic(spark, messages, topic="web-access"):
    """A topic frame from (value, partition, offset, broker_time) tuples;
    value may be text, bytes or None."""
    rows = []
    for value, partition, offset, broker in messages:
        if isinstance(value, str):
            value = value.encode("utf-8")
        rows.append((None, bytearray(value) if value is not None else None, topic, partition, offset, broker, 0))
    return spark.createDataFrame(rows, TOPIC)
