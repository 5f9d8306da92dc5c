"""Metrics changelog: cleaning, compaction, the alert rule and its history."""

import os
from urllib.parse import urlparse

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from surgewatch.config import INITIAL, TUNED
from surgewatch.operators import metrics as M
from surgewatch.plans import alerts
from surgewatch.sources import metrics_store as store
from surgewatch.sources import runs

SCHEMA = "stream string, window_start string, window_end string, count string, batch_id bigint"


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _f4(spark, with_last=True):
    ends = [("03:56:52", ["4", "504", "504"]), ("03:56:54", ["300"]), ("03:56:58", ["12"]), ("03:57:00", ["7"])]
    if not with_last:
        ends = ends[:-1]
    rows, b = [], 0
    for end, counts in ends:
        for c in counts:
            rows.append(("s", "x", f"2019-01-22 {end}", c, b))
            b += 1
    return _log(spark, rows)


def test_golden_series(spark):
    compacted = M.compact_metrics(_f4(spark))
    deltas = {r.window_end[-8:]: (r["count"], r.delta) for r in M.window_deltas(compacted).collect()}
    assert deltas == {"03:56:52": (504, 504), "03:56:54": (300, -204), "03:56:58": (12, -288), "03:57:00": (7, -5)}
    peaks = {r.window_end[-8:]: r.recent_peak for r in M.recent_peaks(compacted).collect()}
    assert peaks == {"03:56:52": 504, "03:56:54": 504, "03:56:58": 504, "03:57:00": 300}


def test_alert_rule_under_both_presets(spark):
    full = M.alert_status(M.compact_metrics(_f4(spark)), TUNED).collect()[0]
    assert (full.latest_count, full.recent_peak, full.is_alert) == (7, 300, False)
    cut = M.compact_metrics(_f4(spark, with_last=False))
    assert M.alert_status(cut, TUNED).collect()[0].is_alert
    initial = M.alert_status(cut, INITIAL).collect()[0]
    assert (initial.recent_peak, initial.is_alert) == (12, False)


def test_cleaning_rules(spark):
    rows = [
        ("s", "a", "2019-01-22 03:56:52", "x", 0),
        ("s", "a", "2019-01-22 03:56:54", " 7.9", 0),
        ("s", "a", "2019-01-22 03:56:56", "12.0", 0),
        ("s", "a", "2019-01-22 03:56:58", None, 0),
        ("s", "a", "2019-01-22 03:57:00", "", 0),
        ("s", "a", "bad", "5", 0),
        ("s", "a", None, "5", 0),
        ("s", "a", "2019-01-22 03:57:02", " 14", 0),
    ]
    got = [r["count"] for r in M.clean_metrics(_log(spark, rows)).orderBy("window_end").collect()]
    assert got == [0, 7, 12, 0, 0, 14]


def test_compaction_ignores_repeats_and_retries(spark):
    base = _f4(spark)
    doubled = base.unionByName(base)
    a = sorted(map(tuple, M.compact_metrics(base).collect()))
    assert a == sorted(map(tuple, M.compact_metrics(doubled).collect()))


def test_latest_windows_rank_oldest_first(spark):
    rows = [("s", "x", f"2019-01-22 00:00:{i:02d}", str(i), 0) for i in range(50)]
    out = M.latest_windows(M.compact_metrics(_log(spark, rows)), 40).orderBy("rank").collect()
    assert len(out) == 40 and out[0].window_end.endswith(":10") and out[-1].rank == 40


def _alert_history_brute_force(log: pd.DataFrame, raw: pd.DataFrame, keep=40, lookback=3, threshold=300):
    def count_value(x):
        if x is None:
            return 0
        try:
            return int(str(x).strip())
        except ValueError:
            try:
                return int(float(str(x).strip()))
            except ValueError:
                return 0

    log = log[pd.to_datetime(log.window_end, format="%Y-%m-%d %H:%M:%S", errors="coerce").notna()].copy()
    log["c"] = log["count"].map(count_value)
    out = {}
    for stream, batches in raw.groupby("stream"):
        g = log[log.stream == stream]
        for b in sorted(batches.batch_id.unique()):
            sub = g[g.batch_id <= b]
            if sub.empty:
                continue
            comp = sub.groupby("window_end").c.max().sort_index().tail(keep)
            latest, prev = comp.iloc[-1], (comp.iloc[-2] if len(comp) > 1 else 0)
            peak = comp.tail(lookback).max()
            out[(stream, int(b))] = (comp.index[-1], int(latest), int(latest - prev), int(peak), bool(peak > threshold))
    return out


def test_alert_history_matches_replaying_the_rule(spark, data_root):
    for sf in ("sf0.01", "odd"):
        sf_dir = os.path.join(data_root, sf)
        raw = duckdb.connect().execute(f"SELECT * FROM '{sf_dir}/metrics_log.parquet'").df()
        expected = _alert_history_brute_force(raw.copy(), raw[["stream", "batch_id"]].drop_duplicates())
        got = {(r.stream, r.batch_id): tuple(r[2:]) for r in alerts.alert_history(spark, sf_dir).collect()}
        assert got == expected


def test_missed_burst(spark):
    # One event per second with a burst of 500 at 1012, as the stream would log
    # its windows in order: the live rule sees only unfinished windows.
    rows = [("s", "x", "1970-01-01 00:16:58", "2", 1), ("s", "x", "1970-01-01 00:17:00", "4", 1),
            ("s", "x", "1970-01-01 00:17:02", "6", 1), ("s", "x", "1970-01-01 00:17:04", "508", 0)]
    log = _log(spark, rows)
    audit = M.missed_bursts(log, TUNED).collect()[0]
    assert audit.burst_windows == 1


def test_missing_store_is_empty(spark, scratch):
    df = store.read_window_metrics(spark, os.path.join(scratch, "absent"))
    assert df.count() == 0 and [f.name for f in df.schema] == ["stream", "window_start", "window_end", "count", "batch_id"]


def test_merge_is_idempotent_and_order_free(spark, scratch):
    log = _f4(spark)
    table = os.path.join(scratch, "compacted")
    first = sorted(map(tuple, store.merge_compacted(spark, log, table).collect()))
    again = sorted(map(tuple, store.merge_compacted(spark, log, table).collect()))
    assert first == again == sorted(map(tuple, M.compact_metrics(log).collect()))
    table2 = os.path.join(scratch, "compacted2")
    store.merge_compacted(spark, log.where("batch_id >= 2"), table2)
    split = sorted(map(tuple, store.merge_compacted(spark, log.where("batch_id < 2"), table2).collect()))
    assert split == first


def test_retried_batch_replaces_its_rows(spark, scratch):
    path = os.path.join(scratch, "metrics")
    rows = spark.createDataFrame([("2019-01-22 03:56:42", "2019-01-22 03:56:52", 4)], "window_start string, window_end string, count bigint")
    store.append_batch(rows, path, 3, "s")
    store.append_batch(rows.withColumn("count", F.lit(5).cast("bigint")), path, 3, "s")
    store.append_batch(rows, path, 4, "s")
    got = sorted((r.batch_id, r["count"]) for r in store.read_window_metrics(spark, path).collect())
    assert got == [(3, "5"), (4, "4")]


def test_empty_batch_leaves_nothing(spark, scratch):
    path = os.path.join(scratch, "metrics")
    empty = spark.createDataFrame([], "window_start string, window_end string, count bigint")
    assert store.append_batch(empty, path, 7, "s") == 0
    assert not runs.live_runs(spark, path) and not os.listdir(path)
    assert store.read_window_metrics(spark, path).count() == 0


def test_fine_chunks_give_the_same_history(spark, data_root):
    sf_dir = os.path.join(data_root, "odd")
    log = alerts.metrics_log(spark, sf_dir)
    hourly = sorted(map(tuple, M.alert_history(log, TUNED).collect()))
    fine = sorted(map(tuple, M.alert_history(log, TUNED, bucket_chars=18).collect()))
    assert fine == hourly
    compacted = M.compact_metrics(log)
    by_hour = sorted(map(tuple, M.recent_peaks(M.window_deltas(compacted)).collect()))
    by_10s = M.recent_peaks(M.window_deltas(compacted, M.end_bucket(18)), 3, M.end_bucket(18))
    assert sorted(map(tuple, by_10s.collect())) == by_hour
    one_chunk = M.recent_peaks(M.window_deltas(compacted, F.lit(0)), 3, F.lit(0))
    assert sorted(map(tuple, one_chunk.collect())) == by_hour


def test_alert_history_under_the_initial_preset(spark, data_root):
    sf_dir = os.path.join(data_root, "odd")
    raw = duckdb.connect().execute(f"SELECT * FROM '{sf_dir}/metrics_log.parquet'").df()
    expected = _alert_history_brute_force(
        raw.copy(), raw[["stream", "batch_id"]].drop_duplicates(), keep=60, lookback=1, threshold=500
    )
    got = {
        (r.stream, r.batch_id): tuple(r[3:])
        for r in alerts.alert_history_by_preset(spark, sf_dir).where("preset = 'initial'").collect()
    }
    assert got == expected


def test_merge_rewrites_only_touched_streams(spark, scratch):
    table = os.path.join(scratch, "compacted")
    both = _log(spark, [("a", "x", "2019-01-22 03:56:52", "4", 0), ("b", "x", "2019-01-22 03:56:52", "9", 0)])
    store.merge_compacted(spark, both, table)
    held = spark.read.parquet(table).where("stream = 'b'").select("_metadata.file_path").first()[0]
    b_dir = os.path.dirname(urlparse(held).path)
    before = {f: os.path.getmtime(os.path.join(b_dir, f)) for f in os.listdir(b_dir)}
    later = _log(spark, [("a", "x", "2019-01-22 03:56:52", "7", 1), ("a", "x", "2019-01-22 03:56:54", "2", 1)])
    merged = sorted(map(tuple, store.merge_compacted(spark, later, table).collect()))
    assert merged == [("a", "2019-01-22 03:56:52", 7), ("a", "2019-01-22 03:56:54", 2), ("b", "2019-01-22 03:56:52", 9)]
    assert {f: os.path.getmtime(os.path.join(b_dir, f)) for f in os.listdir(b_dir)} == before
