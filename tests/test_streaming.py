"""The streaming detector: late data, bounds against batch, recovery."""

import json
import os
from datetime import datetime, timezone

import duckdb
from pyspark.sql import functions as F

from surgewatch.config import TUNED
from surgewatch.plans import streams
from surgewatch.sources import metrics_store as store
from surgewatch.streaming import detector as D
from surgewatch.streaming.replay import Feed
from surgewatch.streaming.sources import read_feed


def _payload(second):
    ts = datetime.fromtimestamp(second, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    return json.dumps({"timestamp_iso": ts, "url": "/x"})


def _run_batches(spark, scratch, batches, name="t"):
    feed = Feed(os.path.join(scratch, "feed"), "text")
    for seconds in batches:
        spark.createDataFrame([(_payload(s),) for s in seconds], "value string").coalesce(1).write.mode(
            "append"
        ).text(feed.path)
    metrics = os.path.join(scratch, "metrics")
    query = D.detect_bursts_stream(read_feed(spark, feed, 1), metrics, os.path.join(scratch, "ckpt"), TUNED, name, trigger=None)
    query.awaitTermination()
    progress = [json.loads(p.json) for p in query.recentProgress]
    log = store.read_window_metrics(spark, metrics)
    return log, progress


def test_late_rows_use_previous_batch_watermark(spark, scratch):
    log, progress = _run_batches(spark, scratch, [[100], [200], [201], [165, 100, 175]])
    last = sorted(
        (r.window_start[-5:], int(r["count"]))
        for r in log.where(F.col("batch_id") == 3).collect()
    )
    assert last == [("02:42", 1), ("02:44", 1), ("02:46", 1), ("02:48", 1), ("02:50", 1), ("02:52", 1), ("02:54", 1)]
    by_batch = {p["batchId"]: p for p in progress}
    assert by_batch[3]["stateOperators"][0]["numRowsDroppedByWatermark"] == 8
    running = sorted((r.window_start[-5:], int(r["count"])) for r in log.where(F.col("batch_id") == 2).collect())
    assert ("03:12", 2) in running


def test_first_very_late_row_after_a_jump_is_accepted(spark, scratch):
    log, _ = _run_batches(spark, scratch, [[200], [100], [100]])
    per_batch = {b: n for b, n in log.groupBy("batch_id").count().collect()}
    assert per_batch.get(1) == 5 and 2 not in per_batch


def _bounds(sf_dir, delay=30):
    """U(w) and L(w) per window start (epoch seconds), computed row by row."""
    rows = duckdb.connect().execute(
        f"SELECT epoch_us(timestamp), value FROM '{sf_dir}/topic_records.parquet' WHERE topic = 'access-events'"
    ).fetchall()
    kept = []
    for ts, value in rows:
        try:
            obj = json.loads(bytes(value).decode("utf-8"))
        except (TypeError, ValueError, UnicodeDecodeError, AttributeError):
            continue
        if not isinstance(obj, dict):
            continue
        url, text = obj.get("url"), obj.get("timestamp_iso")
        if not isinstance(url, str) or url.endswith(".png") or url.endswith(".jpg") or not isinstance(text, str):
            continue
        try:
            t = datetime.fromisoformat(text.strip())
        except ValueError:
            continue
        if t.tzinfo is None:
            t = t.replace(tzinfo=timezone.utc)
        kept.append((ts, t.timestamp()))
    kept.sort()
    upper, lower, best, i = {}, {}, float("-inf"), 0
    while i < len(kept):
        j = i
        while j < len(kept) and kept[j][0] == kept[i][0]:
            best = max(best, kept[j][1])
            j += 1
        for _, et in kept[i:j]:
            first = int(et // 2) * 2
            for k in range(5):
                start = first - 2 * k
                upper[start] = upper.get(start, 0) + 1
                if start + 10 > best - delay:
                    lower[start] = lower.get(start, 0) + 1
        i = j
    return upper, lower


def test_stream_counts_lie_within_bounds_and_recovery(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    upper, lower = _bounds(sf_dir)
    whole = {int(r.window_start.timestamp()): r.stream_count for r in streams.stream_batch_agreement(spark, sf_dir).collect()}
    assert set(whole) == set(upper)
    for w, u in upper.items():
        assert lower.get(w, 0) <= whole[w] <= u
    resumed = streams.restart_stream_metrics(spark, sf_dir).collect()
    got = {int(datetime.strptime(r.window_start, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp()): r["count"] for r in resumed}
    for w, c in got.items():
        assert lower.get(w, 0) <= c <= upper[w]
    for w, low in lower.items():
        assert w in got
        if low == upper[w]:
            assert got[w] == whole[w]


def test_reset_starts_a_new_lineage(spark, scratch):
    root = os.path.join(scratch, "ckpt")
    first = D.checkpoint_lineage(spark, root)
    os.makedirs(first)
    assert D.checkpoint_lineage(spark, root) == first
    second = D.checkpoint_lineage(spark, root, reset=True)
    assert second != first and os.path.exists(first)


def test_closed_windows_are_final_and_complete(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    upper, lower = _bounds(sf_dir)
    closed = {int(r.window_start.timestamp()): r["count"] for r in streams.stream_closed_window_counts(spark, sf_dir).collect()}
    bound = streams.late_data_bound(spark, sf_dir).collect()[0]
    final_watermark = bound.watermark.replace(tzinfo=timezone.utc).timestamp()
    for w, c in closed.items():
        assert w + 10 <= final_watermark
        assert lower.get(w, 0) <= c <= upper[w]
    for w, low in lower.items():
        if low > 0 and w + 10 <= final_watermark:
            assert w in closed


def test_initial_preset_counts_lie_within_its_bounds(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    upper, lower = _bounds(sf_dir, delay=5)
    out = streams.stream_counts_by_preset(spark, sf_dir).where("preset = 'initial'").collect()
    got = {int(r.window_start.timestamp()): r["count"] for r in out}
    for w, c in got.items():
        assert lower.get(w, 0) <= c <= upper[w]
    assert all(w in got for w, low in lower.items() if low > 0)


def test_progress_accounts_for_every_record(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    prog = streams.watermark_progress(spark, sf_dir).collect()
    total = duckdb.connect().execute(f"SELECT count(*) FROM '{sf_dir}/topic_records.parquet'").fetchone()[0]
    assert sum(r.records_read for r in prog) == total
    marks = [r.watermark for r in sorted(prog, key=lambda r: r.batch_id) if r.watermark is not None]
    assert marks == sorted(marks)


def test_live_status_equals_history_of_what_it_wrote(spark, data_root):
    from surgewatch.operators import metrics as M
    from surgewatch.streaming.alerts import read_alert_status

    sf_dir = os.path.join(data_root, "sf0.001")
    metrics, alerts_path = streams.run_live_alerts(spark, sf_dir)
    live = read_alert_status(spark, alerts_path).select(
        "stream", "batch_id", "latest_window_end", "latest_count", "delta", "recent_peak", "is_alert"
    )
    history = M.alert_history(store.read_window_metrics(spark, metrics), TUNED)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, history.collect()))


def test_spread_only_splits_narrow_scans(spark):
    from surgewatch.config import spread

    one = spark.range(1000).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(1000).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(many).rdd.getNumPartitions() == many.rdd.getNumPartitions()


def test_spread_splits_a_file_whose_rows_are_in_one_row_group(spark, scratch):
    from surgewatch.config import spread

    tasks = spark.sparkContext.defaultParallelism
    spark.range(0, 1000 * tasks, 1, 1).write.parquet(f"{scratch}/ids")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = spark.read.parquet(f"{scratch}/ids")
        assert rows.rdd.getNumPartitions() >= tasks
        parts = spread(rows).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(parts) == 1000 * tasks and max(parts) < 1500
