"""Sliding-window counts, thresholds and the reports built on them."""

import os
import random

from pyspark.sql import functions as F

from surgewatch.operators import events as ev
from surgewatch.operators import windows as win
from surgewatch.plans import batch


def _times(spark, seconds):
    return spark.createDataFrame([(float(s),) for s in seconds], "s double").select(
        F.timestamp_micros((F.col("s") * 1_000_000).cast("bigint")).alias("event_time")
    )


def _reference(df, size, slide):
    counts = df.groupBy(F.window("event_time", size, slide)).count()
    return sorted((r.window.start, r.window.end, r["count"]) for r in counts.collect())


def test_pane_counts_equal_window_expansion(spark):
    rng = random.Random(7)
    seconds = [rng.uniform(0, 500) for _ in range(2000)] + [250.0] * 700 + [-3.5, 0.0, 1.999999]
    df = _times(spark, seconds)
    for size, slide in [("10 seconds", "2 seconds"), ("1 minute", "1 minute"), ("1 hour", "12 minutes")]:
        got = win.sliding_window_counts(df, size, slide).collect()
        assert sorted((r.window_start, r.window_end, r["count"]) for r in got) == _reference(df, size, slide)


def test_slide_not_dividing_size(spark):
    df = _times(spark, [1, 2, 3, 7, 11, 19])
    got = win.sliding_window_counts(df, "10 seconds", "3 seconds").collect()
    assert sorted((r.window_start, r.window_end, r["count"]) for r in got) == _reference(df, "10 seconds", "3 seconds")


def test_counts_sum_to_five_times_rows(spark):
    df = _times(spark, list(range(0, 100, 3)))
    total = win.sliding_window_counts(df).agg(F.sum("count")).collect()[0][0]
    assert total == 5 * df.count()


def test_planted_burst_threshold_is_strict(spark):
    for n, expected in [(300, 0), (301, 5)]:
        base = spark.createDataFrame([("2019-01-22T03:56:10", "/home")], "timestamp_iso string, url string")
        planted = ev.with_event_time(ev.inject_burst(base, "2019-01-22 03:56:50.000", n))
        hot = batch.detect_bursts(planted).collect()
        assert len(hot) == expected
    starts = sorted(r.window_start for r in hot)
    assert starts == [f"2019-01-22 03:56:{s}" for s in ("42", "44", "46", "48", "50")]


def test_missed_burst_series(spark):
    df = _times(spark, list(range(1000, 1020)) + [1012] * 500)
    got = {r.window_start: r["count"] for r in win.flatten_windows(win.sliding_window_counts(df)).collect()}
    assert [got["1970-01-01 00:16:58"], got["1970-01-01 00:16:56"], got["1970-01-01 00:16:54"]] == [2, 4, 6]
    assert got["1970-01-01 00:16:52"] == 508


def test_first_windows_and_sweep(spark):
    df = _times(spark, [0, 1, 2, 30, 31, 40])
    series = win.sliding_window_counts(df)
    first = win.first_windows(series, 3).collect()
    assert [(r.window_start.timestamp(), r["count"]) for r in first] == [(-8.0, 2), (-6.0, 3), (-4.0, 3)]
    counts = [r["count"] for r in series.collect()]
    sweep = {r.threshold: (r.windows_above, r.peak) for r in win.threshold_sweep(series, (0, 2, 3)).collect()}
    assert sweep == {t: (sum(c > t for c in counts), max(counts)) for t in (0, 2, 3)}
    empty = win.threshold_sweep(series.where("false"), (5,)).collect()[0]
    assert (empty.windows_above, empty.peak) == (0, 0)


def test_episodes_group_touching_windows(spark):
    df = _times(spark, [100] * 400 + [140] * 400 + [145] * 400)
    eps = win.anomaly_episodes(win.sliding_window_counts(df), 300).orderBy("episode_start").collect()
    assert [(e.windows, e.peak) for e in eps] == [(5, 400), (7, 800)]
    assert eps[0].episode_start == "1970-01-01 00:01:32" and eps[0].episode_end == "1970-01-01 00:01:50"


def test_quantiles_lie_within_rank_bounds(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    series = batch.event_series(batch.timed_event_lines(spark, sf_dir))
    counts = sorted(r["count"] for r in series.collect())
    n = len(counts)
    for r in win.window_count_quantiles(series).collect():
        lo, hi = max(0, int((r.q - 0.01) * n) - 1), min(n - 1, int((r.q + 0.01) * n) + 1)
        assert counts[lo] <= r.value <= counts[hi]


def test_backtest_drills_match_recount(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    got = {r.drill_id: (r.peak, r.detected) for r in batch.backtest_burst_drills(spark, sf_dir).collect()}
    base = batch.timed_event_lines(spark, sf_dir)
    drills = spark.read.parquet(f"{sf_dir}/burst_drills.parquet").collect()
    for d in drills[:4]:
        extra = ev.drill_rows(spark.createDataFrame([d], spark.read.parquet(f"{sf_dir}/burst_drills.parquet").schema))
        both = base.select("url", "event_time").unionByName(extra.select("url", "event_time"))
        series = batch.event_series(both)
        at = d.at
        peak = series.where((F.col("window_start") <= F.lit(at)) & (F.col("window_end") > F.lit(at))).agg(
            F.max("count")
        ).collect()[0][0] or 0
        assert got[d.drill_id] == (peak, peak > 300)


def test_episodes_across_chunks_match_a_single_pass(spark):
    rng = random.Random(3)
    seconds = []
    for _ in range(40):
        at = rng.uniform(0, 3 * 3600)
        seconds += [at] * rng.choice([301, 500])
        if rng.random() < 0.4:
            seconds += [at + rng.choice([4, 9, 10, 11, 30])] * 320
    series = win.sliding_window_counts(_times(spark, seconds))
    hot = sorted((r.window_start, r.window_end, r["count"]) for r in series.where("count > 300").collect())
    expected, cur = [], None
    for s, e, c in hot:
        if cur is None or s > cur[1]:
            cur = [s, e, 0, 0]
            expected.append(cur)
        cur[1], cur[2], cur[3] = max(cur[1], e), cur[2] + 1, max(cur[3], c)
    expected = sorted((s.strftime("%Y-%m-%d %H:%M:%S"), e.strftime("%Y-%m-%d %H:%M:%S"), n, p) for s, e, n, p in expected)
    for chunk in ("hour", "minute"):
        got = sorted(map(tuple, win.anomaly_episodes(series, 300, chunk).collect()))
        assert got == expected
