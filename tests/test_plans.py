"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from logtide.plans import lateness, windows

from .conftest import data_dir


def plan_of(df, mode="simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_strict_parse_once(spark, base):
    from logtide.operators import events as ev
    from logtide.plans import tables

    p = plan_of(ev.strict_events(tables.access_topic(spark, base)))
    assert p.count("parseJson") == 1
    # filters use the fields that were read, and do not read them again
    assert not [line for line in p.splitlines() if "Filter" in line and "variant" in line.lower()]


def test_top_k_per_window_limits_before_shuffle(spark, base):
    p = plan_of(windows.top_endpoints_per_window(spark, base))
    assert "WindowGroupLimit" in p


def test_sliding_windows_expand_panes_not_events(spark, base):
    p = plan_of(windows.sliding_count(spark, base))
    lines = p.splitlines()
    gen = next(i for i, line in enumerate(lines) if "Generate" in line)
    # below the expansion there is already an aggregation (the panes)
    assert any("HashAggregate" in line for line in lines[gen + 1:gen + 3])


def test_watermark_has_no_window_over_all_events(spark, base):
    from logtide.operators import events as ev
    from logtide.operators import lateness as lt
    from logtide.plans import tables

    p = plan_of(lt.with_watermark(ev.strict_events(tables.access_topic(spark, base))))
    windows_ = [line for line in p.splitlines() if "Window [" in line]
    over_rows = [line for line in windows_ if "max(t#" in line]
    assert over_rows and all("_fine" in line.split("windowspecdefinition(")[1] for line in over_rows)
    # every other window runs over a bucket table (fine or coarse maxima)
    assert all("_fmax" in line or "_cmax" in line for line in windows_ if line not in over_rows)
