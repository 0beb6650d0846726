"""Client, latency, incident and forecast jobs over access events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logtide.config import scratch_dir
from logtide.operators import anomalies as an
from logtide.operators import clients as cl
from logtide.operators import clusters as cu
from logtide.operators import comparisons, concurrency
from logtide.operators import events as ev
from logtide.operators import journeys
from logtide.operators import latency as la
from logtide.operators import routes as ro
from logtide.plans import tables
from logtide.sinks.staging import stage


#: The release that is compared with the day before it.
RELEASE = dt.datetime(2026, 5, 5, tzinfo=dt.timezone.utc)


def _events(spark: SparkSession, base: str) -> DataFrame:
    return ev.access_events(tables.access_topic(spark, base))


def top_clients(spark: SparkSession, base: str) -> DataFrame:
    """The ten addresses sending the most requests, with breadth and error counts."""
    return cl.top_clients(_events(spark, base), 10)


def client_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per address: volume, first and last request, breadth and error share."""
    return cl.client_activity(_events(spark, base))


def unique_clients_per_endpoint(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct client addresses per endpoint."""
    return cl.unique_clients_per_endpoint(_events(spark, base))


def approx_unique_clients(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct client addresses per endpoint and hour (HLL sketches)."""
    return cl.approx_unique_clients(_events(spark, base))


def heavy_hitter_clients(spark: SparkSession, base: str) -> DataFrame:
    """Addresses sending at least 1% of all requests, from bounded summaries."""
    return cl.heavy_hitters(_events(spark, base), 0.01, 0.001)


def client_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Browsing sessions per address, split by more than 30 minutes of silence."""
    return cl.client_sessions(_events(spark, base))


def client_behaviour_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Addresses grouped into clusters of similar request behaviour."""
    return cu.behaviour_clusters(_events(spark, base))


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How many visitors a day got from browsing to the cart and on to payment."""
    events = _events(spark, base).select("endpoint", "ts", "source_ip", "status")
    return journeys.purchase_funnel(stage(spark, events, "visits"), tables.dimension(spark, base))


def error_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Per endpoint, how often clients got through within 30 minutes of a server error."""
    return journeys.error_recovery(_events(spark, base))


def peak_concurrency(spark: SparkSession, base: str) -> DataFrame:
    """Greatest number of requests in flight at one moment, per hour."""
    return concurrency.peak_concurrency(spark, _events(spark, base))


def slowest_requests(spark: SparkSession, base: str) -> DataFrame:
    """The hundred slowest requests over the whole topic."""
    return la.slowest_requests(_events(spark, base), 100)


def latency_percentiles_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 latency per endpoint."""
    return la.percentiles_exact(_events(spark, base))


def latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per endpoint with bounded rank error."""
    return la.percentiles_approx(_events(spark, base))


def latency_slo(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of requests per endpoint served within 300 ms."""
    return la.latency_slo(_events(spark, base), 300)


def error_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of consecutive failing minutes per endpoint."""
    return an.error_incidents(_events(spark, base))


def traffic_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Minutes far above the endpoint's hour-of-day baseline."""
    return an.traffic_anomalies(spark, _events(spark, base), tables.dimension(spark, base))


def request_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each endpoint's forecast request count for the next event-time hour.

    Events dated over an hour after their arrival are left out: one wrong clock
    would else move the forecast of every endpoint to its hour.
    """
    events = ev.access_events(tables.access_topic(spark, base), with_arrival=True)
    return an.request_forecast(spark, events.where("ts <= arrival + interval 1 hour"))


def endpoint_latency_trend(spark: SparkSession, base: str) -> DataFrame:
    """Exact p95 latency per endpoint and event-time hour, with its change
    from the previous hour, to spot slowdowns."""
    return la.hourly_p95_trend(_events(spark, base))


def client_endpoint_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of (from endpoint, to endpoint) over consecutive requests of a
    client within a session."""
    return cl.endpoint_transitions(_events(spark, base))


def retry_storms(spark: SparkSession, base: str) -> DataFrame:
    """Runs of at least 5 requests from one client to one endpoint, each at
    most a minute after the previous one, with their 5xx share."""
    return cl.retry_storms(_events(spark, base))


def scanner_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per client that requested probe paths (dotfiles, script extensions,
    admin areas): its requests, probe requests and their share."""
    return cl.scanner_activity(_events(spark, base))


def client_networks(spark: SparkSession, base: str) -> DataFrame:
    """Requests, distinct clients and error share per client network
    (IPv4 /24, IPv6 /64)."""
    return cl.client_networks(_events(spark, base))


def endpoint_availability(spark: SparkSession, base: str) -> DataFrame:
    """Share of minutes with traffic in which an endpoint was available, per day."""
    return ro.endpoint_availability(_events(spark, base))


def slow_clients(spark: SparkSession, base: str) -> DataFrame:
    """Share of each client's requests slower than the endpoint's daily 95th percentile."""
    return ro.slow_clients(_events(spark, base))


def route_normalisation(spark: SparkSession, base: str, variants: str | None = None) -> DataFrame:
    """Traffic per canonical route.

    The table of all endpoint texts with their routes is written to ``variants``, a folder that
    does not exist yet (by default one under the checkpoint folder).
    """
    variants = variants or scratch_dir(spark, "routes") + "/variants"
    ro.route_variants(_events(spark, base)).write.parquet(variants)
    return ro.routes(spark.read.parquet(variants))


def host_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Web hosts that fail more or answer slower than the others do on the same endpoints."""
    return comparisons.host_comparison(comparisons.host_events(tables.log_lines(spark, base)))


def release_comparison(spark: SparkSession, base: str, release: dt.datetime = RELEASE, hours: int = 24) -> DataFrame:
    """Routes before and after a release: error shares, median latencies and how sure the change is."""
    return comparisons.release_comparison(_events(spark, base), release, hours)
