"""Live dashboard and suggested categories against sequential Python."""

import datetime as dt

import pytest
from logtide.operators.dashboard import live_dashboard

from .conftest import ts


def test_unreadable_cells(spark):
    """Made-up rows: a window of another length, one between the whole steps, and cells that hold no number."""
    t = lambda minute: ts("2031-01-01 10:00:00") + dt.timedelta(minutes=minute)
    windows = [(t(50), t(60), "/a", 5), (t(49), t(59), "/a", 7), (t(0), t(10), "/a", 1), (t(-10), t(0), "/a", 100), (t(60), t(61), "/a", 9), (t(50), t(60), "/b", None)]
    latest = spark.createDataFrame(windows, "window_start timestamp, window_end timestamp, endpoint string, count long")
    names = "row_key string, categoria string, total_requisicoes string, tempo_resposta_medio_ms string, taxa_erro_pct string, ultimo_evento string"
    served = spark.createDataFrame([("/x", "None", "many", "1.5", None, "2031-01-01 09:00:00"), ("/y", "shop", "7", "None", "x", "yesterday")], names)
    got = {r[0]: tuple(r)[2:] for r in live_dashboard(latest, served).collect()}
    nine = ts("2031-01-01 09:00:00").astimezone().replace(tzinfo=None)
    assert got == {"/a": (6, None, None, None, None, None), "/x": (0, None, None, 1.5, None, nine), "/y": (0, "shop", 7, None, None, None)}
