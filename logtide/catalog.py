"""Every job of the library by name, each a function of (spark, table folder)."""

from __future__ import annotations

from logtide.plans import insights, lateness, serving, steps, streams, topic, traffic, trends, windows

JOBS = {
    "endpoint_insights": insights.endpoint_insights,
    "category_insights": insights.category_insights,
    "hourly_endpoint_insights": insights.hourly_endpoint_insights,
    "status_class_breakdown": insights.status_class_breakdown,
    "method_mix": insights.method_mix,
    "endpoint_method_errors": insights.endpoint_method_errors,
    "unknown_endpoints": insights.unknown_endpoints,
    "suggest_categories": insights.suggest_categories,
    "console_sink": insights.console_sink,
    "minute_panes": windows.minute_panes,
    "sliding_count": windows.sliding_count,
    "sliding_count_direct": windows.sliding_count_direct,
    "top_endpoints_per_window": windows.top_endpoints_per_window,
    "error_rate_alerts": windows.error_rate_alerts,
    "latency_alerts": windows.latency_alerts,
    "parse_count_events": windows.parse_count_events,
    "reduce_counts": windows.reduce_counts,
    "count_event_trends": windows.count_event_trends,
    "parse_events_strict": lateness.parse_events_strict,
    "closed_windows": lateness.closed_windows,
    "late_window_events": lateness.late_window_events,
    "late_element_split": lateness.late_element_split,
    "watermark": lateness.watermark,
    "trend_correction": lateness.trend_correction,
    "late_rate_per_partition": lateness.late_rate_per_partition,
    "count_events_behind_watermark": lateness.count_events_behind_watermark,
    "top_clients": traffic.top_clients,
    "client_activity": traffic.client_activity,
    "unique_clients_per_endpoint": traffic.unique_clients_per_endpoint,
    "approx_unique_clients": traffic.approx_unique_clients,
    "heavy_hitter_clients": traffic.heavy_hitter_clients,
    "client_sessions": traffic.client_sessions,
    "client_endpoint_transitions": traffic.client_endpoint_transitions,
    "retry_storms": traffic.retry_storms,
    "scanner_activity": traffic.scanner_activity,
    "client_networks": traffic.client_networks,
    "client_behaviour_clusters": traffic.client_behaviour_clusters,
    "slowest_requests": traffic.slowest_requests,
    "purchase_funnel": traffic.purchase_funnel,
    "error_recovery": traffic.error_recovery,
    "peak_concurrency": traffic.peak_concurrency,
    "latency_percentiles_exact": traffic.latency_percentiles_exact,
    "latency_percentiles": traffic.latency_percentiles,
    "latency_slo": traffic.latency_slo,
    "error_incidents": traffic.error_incidents,
    "traffic_anomalies": traffic.traffic_anomalies,
    "request_forecast": traffic.request_forecast,
    "endpoint_latency_trend": traffic.endpoint_latency_trend,
    "scan_topic_batch": topic.scan_topic_batch,
    "first_n": topic.first_n,
    "schema_drift": topic.schema_drift,
    "remove_resent_lines": topic.remove_resent_lines,
    "repair_rejected_messages": topic.repair_rejected_messages,
    "layer_parity": topic.layer_parity,
    "host_comparison": traffic.host_comparison,
    "release_comparison": traffic.release_comparison,
    "raw_history": topic.raw_history,
    "partition_offsets": topic.partition_offsets,
    "duplicate_payloads": topic.duplicate_payloads,
    "quarantine_bad_messages": topic.quarantine_bad_messages,
    "parse_events_permissive": topic.parse_events_permissive,
    "parse_events_failfast": topic.parse_events_failfast,
    "lateness_histogram": topic.lateness_histogram,
    "log_line_quality": topic.log_line_quality,
    "inline_dimension": topic.inline_dimension,
    "replay_results": trends.replay_results,
    "parse_trend_records": trends.parse_trend_records,
    "trend_summary": trends.trend_summary,
    "endpoints_by_count": trends.endpoints_by_count,
    "recent_windows": trends.recent_windows,
    "trend_latest_values": trends.trend_latest_values,
    "window_revisions": trends.window_revisions,
    "serving_lookup": serving.serving_lookup,
    "serving_scan": serving.serving_scan,
    "serving_audit": serving.serving_audit,
    "live_dashboard": serving.live_dashboard,
    "upsert_serving_table": serving.upsert_serving_table,
    "decode_payload": steps.decode_payload,
    "require_fields": steps.require_fields,
    "require_endpoint": steps.require_endpoint,
    "enrich_category": steps.enrich_category,
    "error_rate": steps.error_rate,
    "request_count": steps.request_count,
    "avg_response": steps.avg_response,
    "server_errors": steps.server_errors,
    "all_errors": steps.all_errors,
    "last_event": steps.last_event,
    "insight_count": steps.insight_count,
    "sum_by_endpoint": steps.sum_by_endpoint,
    "distinct_endpoints": steps.distinct_endpoints,
    "total_count": steps.total_count,
    "latest_window": steps.latest_window,
    "latest_n": steps.latest_n,
    "parse_iso_timestamp": steps.parse_iso_timestamp_step,
    "event_time_millis": steps.event_time_millis,
    "millis_to_timestamp": steps.millis_to_timestamp_step,
    "format_window_label": steps.format_window_label,
    "round_metric": steps.round_metric,
    "status_flags": steps.status_flags,
    "trend_to_json": steps.trend_to_json,
    "event_to_json": steps.event_to_json,
    "encode_cells": steps.encode_cells,
    "sliding_windows": steps.sliding_windows,
    "sliding_sum": steps.sliding_sum,
    "mergeable_count": steps.mergeable_count,
    "window_result": steps.window_result,
    "route_events": steps.route_events,
    "write_parquet_snapshot": steps.write_parquet_snapshot,
    "write_catalog_table": steps.write_catalog_table,
    "publish_json": steps.publish_json,
    "publish_late_events": steps.publish_late_events,
    "fan_out": steps.fan_out,
    "trend_stream": streams.trend_stream,
    "trend_freshness": streams.trend_freshness,
    "hop_count_sql": streams.hop_count_sql,
    "scan_topic_stream": streams.scan_topic_stream,
    "streaming_endpoint_insights": streams.streaming_endpoint_insights,
}
