"""Queries against the DuckDB statements that state what they return."""

import math
import os

import duckdb
import pytest

from surgewatch.plans import alerts, batch, bursts, logs, replay, streams

TABLES = ("event_lines", "metrics_log", "topic_records", "access_log", "presets", "burst_drills")

CASES = {
    "event_count": (batch.event_count, batch.EVENT_COUNT_SQL),
    "backtest_burst_drills": (batch.backtest_burst_drills, batch.BACKTEST_BURST_DRILLS_SQL),
    "read_topic_events": (streams.read_topic_events, streams.READ_TOPIC_EVENTS_SQL),
    "read_access_log": (logs.read_access_log, logs.READ_ACCESS_LOG_SQL),
    "write_event_store": (logs.write_event_store, logs.WRITE_EVENT_STORE_SQL),
    "write_event_lines": (replay.write_event_lines, batch.WRITE_EVENT_LINES_SQL),
    "inject_burst": (batch.inject_burst, batch.INJECT_BURST_SQL),
    "rebase_timeline": (replay.rebase_timeline, replay.REBASE_TIMELINE_SQL),
    "replayed_window_counts": (replay.replayed_window_counts, replay.REPLAYED_WINDOW_COUNTS_SQL),
    "ingest_stats": (logs.ingest_stats, logs.INGEST_STATS_SQL),
    "ingest_stats_by_file": (logs.ingest_stats_by_file, logs.INGEST_STATS_BY_FILE_SQL),
    "parse_access_lines": (logs.parse_access_lines, logs.PARSE_ACCESS_LINES_SQL),
    "parse_log_times": (logs.parse_log_times, logs.PARSE_LOG_TIMES_SQL),
    "preprocess_access_log": (logs.preprocess_access_log, logs.PREPROCESS_ACCESS_LOG_SQL),
    "inter_arrival_times": (logs.inter_arrival_times, logs.INTER_ARRIVAL_TIMES_SQL),
    "rejected_lines": (logs.rejected_lines, logs.REJECTED_LINES_SQL),
    "detect_bursts_from_raw_logs": (logs.detect_bursts_from_raw_logs, logs.DETECT_BURSTS_FROM_RAW_LOGS_SQL),
    "read_event_lines": (batch.read_event_lines, batch.READ_EVENT_LINES_SQL),
    "decode_event_payloads": (batch.decode_event_payloads, batch.DECODE_EVENT_PAYLOADS_SQL),
    "union_event_sources": (batch.union_event_sources, batch.UNION_EVENT_SOURCES_SQL),
    "event_times": (batch.event_times, batch.EVENT_TIMES_SQL),
    "filter_static_assets": (batch.filter_static_assets, batch.FILTER_STATIC_ASSETS_SQL),
    "alert_status_by_preset": (alerts.alert_status_by_preset, alerts.ALERT_STATUS_BY_PRESET_SQL),
    "alert_history": (alerts.alert_history, alerts.ALERT_HISTORY_SQL),
    "alert_history_by_preset": (alerts.alert_history_by_preset, alerts.ALERT_HISTORY_BY_PRESET_SQL),
    "missed_burst_audit": (alerts.missed_burst_audit, alerts.MISSED_BURST_AUDIT_SQL),
    "detect_bursts_by_preset": (batch.detect_bursts_by_preset, batch.DETECT_BURSTS_BY_PRESET_SQL),
    "flatten_window_counts": (batch.flatten_window_counts, batch.FLATTEN_WINDOW_COUNTS_SQL),
    "detect_bursts_batch": (batch.detect_bursts_batch, batch.DETECT_BURSTS_BATCH_SQL),
    "first_windows": (batch.first_windows, batch.FIRST_WINDOWS_SQL),
    "threshold_sweep": (batch.threshold_sweep, batch.THRESHOLD_SWEEP_SQL),
    "backtest_burst_batch": (batch.backtest_burst_batch, batch.BACKTEST_BURST_BATCH_SQL),
    "anomaly_episodes": (batch.anomaly_episodes, batch.ANOMALY_EPISODES_SQL),
    "sliding_window_counts": (batch.sliding_window_counts, batch.SLIDING_WINDOW_COUNTS_SQL),
    "tumbling_window_counts": (batch.tumbling_window_counts, batch.TUMBLING_WINDOW_COUNTS_SQL),
    "clean_window_metrics": (alerts.clean_window_metrics, alerts.CLEAN_WINDOW_METRICS_SQL),
    "compact_window_metrics": (alerts.compact_window_metrics, alerts.COMPACT_WINDOW_METRICS_SQL),
    "threshold_anomalies": (alerts.threshold_anomalies, alerts.THRESHOLD_ANOMALIES_SQL),
    "window_deltas": (alerts.window_deltas, alerts.WINDOW_DELTAS_SQL),
    "recent_peaks": (alerts.recent_peaks, alerts.RECENT_PEAKS_SQL),
    "latest_windows": (alerts.latest_windows, alerts.LATEST_WINDOWS_SQL),
    "traffic_summary": (alerts.traffic_summary, alerts.TRAFFIC_SUMMARY_SQL),
    "alert_status": (alerts.alert_status, alerts.ALERT_STATUS_SQL),
    "dashboard_series": (alerts.dashboard_series, alerts.DASHBOARD_SERIES_SQL),
    "merge_compacted_metrics": (alerts.merge_compacted_metrics, alerts.MERGE_COMPACTED_METRICS_SQL),
    "burst_sources": (bursts.burst_sources, bursts.BURST_SOURCES_SQL),
    "earliest_burst_alerts": (bursts.earliest_burst_alerts, bursts.EARLIEST_BURST_ALERTS_SQL),
    "late_arrival_profile": (bursts.late_arrival_profile, bursts.LATE_ARRIVAL_PROFILE_SQL),
    "distributed_bursts": (logs.distributed_bursts, logs.DISTRIBUTED_BURSTS_SQL),
    "daily_server_report": (logs.daily_server_report, logs.DAILY_SERVER_REPORT_SQL),
    "client_visits": (bursts.client_visits, bursts.CLIENT_VISITS_SQL),
    "read_window_metrics": (alerts.read_window_metrics, alerts.READ_WINDOW_METRICS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


# Only the largest tables hold traffic above the threshold.
BURST_JOBS = ("anomaly_episodes", "burst_sources", "detect_bursts_batch", "detect_bursts_by_preset", "detect_bursts_from_raw_logs",
              "distributed_bursts",
              "earliest_burst_alerts")


def compared(spark, data_root, sf, name):
    """Run a job and its statement over the same tables; return the rows both gave."""
    sf_dir = os.path.join(data_root, sf)
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    res = con.execute(sql)
    expected = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    got_df = job(spark, sf_dir)
    assert got_df.columns == [d[0] for d in res.description]
    got = sorted((tuple(_norm(x) for x in r) for r in got_df.collect()), key=repr)
    assert got == expected
    return got


@pytest.mark.parametrize("name", BURST_JOBS)
def test_bursts_equal_reference_sql(spark, data_root, name):
    assert compared(spark, data_root, "sf0.1", name)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, data_root, sf, name):
    compared(spark, data_root, sf, name)
