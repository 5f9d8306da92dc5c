"""Streaming jobs run over archived data replayed in arrival order.

Each job stages its input as a replay feed, runs the streaming detector with
an ``availableNow`` trigger (every slice, one micro-batch each, then stop) and
returns what the stream wrote. Checkpoints, feeds and metrics tables live in a
new folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import TUNED, Preset, duration_micros, new_work_dir, presets_from_table, table_path, use_utc
from surgewatch.operators import metrics as M
from surgewatch.operators.events import union_events
from surgewatch.operators.windows import flatten_windows
from surgewatch.plans.batch import event_series, timed_topic_events
from surgewatch.sources import files, topic
from surgewatch.sources import metrics_store as store
from surgewatch.streaming import detector as D
from surgewatch.streaming.journal import JournalSink, read_journal, with_entries
from surgewatch.streaming.replay import Archive, Feed, file_archive, play, play_live, topic_archive
from surgewatch.streaming.sources import read_feed

REPLAY_SLICE = "2 hours"
# A journaled run takes this much arrival time per micro-batch.
JOURNAL_SLICE = "10 minutes"
# The batch after whose write the recovery drill stops the detector.
INTERRUPTED_BATCH = 3


@dataclass
class StreamRun:
    metrics_path: str
    progress: list = field(default_factory=list)


def _finish(query) -> list | None:
    """Wait for a query and return its progress reports; None after a drill's interruption."""
    try:
        query.awaitTermination()
    except Exception as err:
        if "stopped after writing batch" in str(err):
            return None
        raise
    return [json.loads(p.json) for p in query.recentProgress]


def topic_archive_for(spark: SparkSession, data_dir: str, slice_width: str = REPLAY_SLICE) -> Archive:
    use_utc(spark)
    return topic_archive(topic.read_topic_archive(spark, table_path(data_dir, "topic_records")), slice_width)


def run_detector(
    spark: SparkSession, archive: Archive, preset: Preset = TUNED, name: str = "detector", interrupt_at: int | None = None
) -> StreamRun:
    """Play an archive through the detector, which stops after every slice and
    resumes from its checkpoint. With ``interrupt_at`` it fails right after
    writing that batch (before the commit), and the resumed run repeats it."""
    work = new_work_dir(spark, "stream")
    metrics, drills = f"{work}/metrics", [interrupt_at]

    def start(feed: Feed):
        return D.detect_bursts_stream(
            read_feed(spark, feed), metrics, f"{work}/checkpoints", preset, name, trigger=None, interrupt_at=drills[-1])

    def finish(query) -> list | None:
        done = _finish(query)
        if done is None:
            drills.append(None)
        return done

    return StreamRun(metrics, play(spark, archive, start, finish))


def run_topic_detector(spark: SparkSession, data_dir: str, preset: Preset = TUNED, interrupt_at: int | None = None) -> StreamRun:
    """Replay the topic archive through the detector."""
    return run_detector(spark, topic_archive_for(spark, data_dir), preset, interrupt_at=interrupt_at)


def compacted_windows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Largest logged count per window of a run, with window times."""
    log = store.read_window_metrics(spark, run.metrics_path)
    compact = M.compact_metrics(log, keys=("window_start", "window_end"))
    return compact.select(
        F.to_timestamp("window_start").alias("window_start"), F.to_timestamp("window_end").alias("window_end"), "count"
    )


def detect_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the metrics changelog; the compacted metrics."""
    return flatten_windows(compacted_windows(spark, run_topic_detector(spark, data_dir)))


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last running total the stream emitted for each window."""
    return compacted_windows(spark, run_topic_detector(spark, data_dir))


def append_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics changelog as the stream wrote it."""
    run = run_topic_detector(spark, data_dir)
    log = store.read_window_metrics(spark, run.metrics_path)
    return log.select("window_start", "window_end", F.col("count").cast("bigint").alias("count"), "batch_id")


def restart_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector stopped part-way (right after writing a batch it had not
    yet committed) and resumed from its checkpoint until all input is read."""
    run = run_topic_detector(spark, data_dir, interrupt_at=INTERRUPTED_BATCH)
    return flatten_windows(compacted_windows(spark, run))


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose streamed running total exceeds the threshold."""
    counts = compacted_windows(spark, run_topic_detector(spark, data_dir))
    return flatten_windows(counts.where(F.col("count") > F.lit(TUNED.threshold)))


def _batch_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = event_series(timed_topic_events(spark, data_dir)).withColumnRenamed("count", "batch_count")
    streamed = compacted_windows(spark, run_topic_detector(spark, data_dir)).withColumnRenamed("count", "stream_count")
    joined = batch.join(streamed, ["window_start", "window_end"], "left")
    return joined.withColumn("stream_count", F.coalesce(F.col("stream_count"), F.lit(0).cast("bigint")))


def stream_batch_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed and batch counts of the same topic, window by window."""
    both = _batch_and_stream(spark, data_dir)
    return both.select(
        "window_start", "window_end", "batch_count", "stream_count",
        (F.col("batch_count") - F.col("stream_count")).alias("difference"),
    )


def late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, contributions the stream kept and dropped as too late."""
    both = _batch_and_stream(spark, data_dir)
    return both.select(
        "window_start", "window_end", F.col("stream_count").alias("kept"),
        (F.col("batch_count") - F.col("stream_count")).alias("dropped"),
    )


class _ClosedSink:
    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A folder per batch: a repeated batch replaces its windows.
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")


def stream_closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final window counts emitted once the watermark closes each window."""
    archive = topic_archive_for(spark, data_dir)
    work = new_work_dir(spark, "closed")
    out, schema = f"{work}/closed", "window_start timestamp, window_end timestamp, count bigint"
    spark.createDataFrame([], schema).write.parquet(f"{out}/batch_id=-1")

    def start(feed: Feed):
        counts = D.stream_window_counts(
            D.kept_events(read_feed(spark, feed)), TUNED.window_duration, TUNED.slide_duration, TUNED.watermark_delay
        )
        return D.start_checkpointed(counts, _ClosedSink(out), f"{work}/checkpoint", None, output_mode="append")

    play(spark, archive, start, _finish)
    return spark.read.parquet(out).select("window_start", "window_end", "count")


class _MaxSink:
    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)


def late_data_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark after the whole topic has been read: the largest kept
    event time minus the 30 s delay, kept exactly to the microsecond."""
    archive = topic_archive_for(spark, data_dir)
    work = new_work_dir(spark, "bound")
    out = f"{work}/bound"

    def start(feed: Feed):
        latest = D.kept_events(read_feed(spark, feed)).agg(F.max("event_time").alias("max_event_time"))
        return D.start_checkpointed(latest, _MaxSink(out), f"{work}/checkpoint", None, output_mode="complete")

    spark.createDataFrame([], "max_event_time timestamp").write.parquet(out)
    play(spark, archive, start, _finish)
    delay = duration_micros(TUNED.watermark_delay)
    bound = spark.read.parquet(out).where(F.col("max_event_time").isNotNull())
    return bound.select(
        "max_event_time",
        F.timestamp_micros(F.unix_micros("max_event_time") - F.lit(delay)).alias("watermark"),
    )


def _progress_frame(spark: SparkSession, progress: list) -> DataFrame:
    """Per-batch progress reports (one small row per micro-batch)."""
    rows = []
    for p in progress:
        ops = p.get("stateOperators") or [{}]
        rows.append((
            int(p["batchId"]),
            int(p.get("numInputRows") or 0),
            (p.get("eventTime") or {}).get("watermark"),
            int(sum(int(o.get("numRowsDroppedByWatermark") or 0) for o in ops)),
            p.get("timestamp"),
            int((p.get("durationMs") or {}).get("triggerExecution") or 0),
            p["arrived_ms"],
        ))
    df = spark.createDataFrame(
        rows, "batch_id bigint, records_read bigint, watermark string, rows_dropped bigint, started string, duration_ms bigint, arrived_ms bigint"
    )
    return df.select(
        "batch_id", "records_read", F.to_timestamp("watermark").alias("watermark"), "rows_dropped",
        F.to_timestamp("started").alias("started_at"), "duration_ms", F.timestamp_millis("arrived_ms").alias("arrived_at"),
    )


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: records read, watermark in force, rows dropped as late."""
    run = run_topic_detector(spark, data_dir)
    prog = _progress_frame(spark, run.progress)
    return prog.groupBy("batch_id").agg(
        F.sum("records_read").alias("records_read"), F.max("watermark").alias("watermark"),
        F.sum("rows_dropped").alias("rows_dropped"),
    )


def stream_detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each window whose streamed count first exceeds the threshold: the
    batch that showed it, when that batch's records had landed, when the
    metrics row was written (batch end), and the time between."""
    run = run_topic_detector(spark, data_dir)
    return detection_latency(spark, run)


def detection_latency(spark: SparkSession, run: StreamRun, threshold: int = TUNED.threshold) -> DataFrame:
    log = M.clean_metrics(store.read_window_metrics(spark, run.metrics_path))
    first = log.where(F.col("count") > F.lit(threshold)).groupBy("window_start", "window_end").agg(
        F.min("batch_id").alias("batch_id")
    )
    prog = _progress_frame(spark, run.progress).where(F.col("records_read") > 0)
    seen = F.timestamp_millis(F.unix_millis("started_at") + F.col("duration_ms"))
    return first.join(prog, "batch_id", "left").select(
        "window_start", "window_end", "batch_id", "arrived_at", seen.alias("detected_at"),
        (F.unix_millis(seen) - F.unix_millis("arrived_at")).alias("latency_ms"),
    )


def stream_counts_by_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming count under each preset's window, slide, delay and
    suffixes, compacted per window."""
    presets = presets_from_table(files.read_table(spark, data_dir, "presets"))
    archive = topic_archive_for(spark, data_dir)
    parts = []
    for p in presets:
        run = run_detector(spark, archive, p, f"detector-{p.name}")
        parts.append(compacted_windows(spark, run).select(F.lit(p.name).alias("preset"), "*"))
    return union_events(*parts)


def detect_bursts_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector over landed event files, one file per micro-batch in name order."""
    use_utc(spark)
    archive = file_archive(files.read_table(spark, data_dir, "event_lines"))
    return flatten_windows(compacted_windows(spark, run_detector(spark, archive, name="files")))


def run_live_alerts(spark: SparkSession, data_dir: str, stream: str = "live") -> tuple[str, str]:
    """Stream the replayed topic into a metrics changelog and keep the alert
    status current after each write; returns the changelog and alert folders."""
    from surgewatch.streaming.alerts import LiveAlertSink

    archive = topic_archive_for(spark, data_dir)
    work = new_work_dir(spark, "live")
    metrics, alerts_path = f"{work}/metrics", f"{work}/alerts"
    store.create_metrics_table(spark, metrics)

    def start(feed: Feed):
        counts = D.stream_window_counts(
            D.kept_events(read_feed(spark, feed)), TUNED.window_duration, TUNED.slide_duration, TUNED.watermark_delay
        )
        return D.start_checkpointed(counts, LiveAlertSink(metrics, alerts_path, TUNED, stream), f"{work}/checkpoint", None)

    play(spark, archive, start, _finish)
    return metrics, alerts_path


def live_alert_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole live system on the replayed topic: the stream keeps the
    metrics changelog and, after each write, the alert status per batch."""
    from surgewatch.streaming.alerts import read_alert_status

    _, alerts_path = run_live_alerts(spark, data_dir)
    return read_alert_status(spark, alerts_path).select(
        "stream", "batch_id", "latest_window_end", "latest_count", "delta", "recent_peak", "threshold", "is_alert"
    )


def live_run_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each micro-batch of a day-long live count read and kept, from the
    journal it left. Half-way the count is stopped and started again."""
    archive = topic_archive_for(spark, data_dir, JOURNAL_SLICE)
    work = new_work_dir(spark, "journaled")

    def start(feed: Feed):
        records = read_feed(spark, feed)
        counts = D.stream_window_counts(
            D.kept_events(records), TUNED.window_duration, TUNED.slide_duration, TUNED.watermark_delay)
        sink = JournalSink(D.MetricsSink(f"{work}/metrics", "journaled"), f"{work}/journal")
        return D.start_checkpointed(with_entries(counts, records), sink, f"{work}/checkpoint", "0 seconds")

    play_live(spark, archive, start, stops=(len(archive.slices) // 2,))
    journal = read_journal(spark, f"{work}/journal", TUNED.watermark_delay)
    return journal.select(
        F.window("first_arrival", JOURNAL_SLICE)["start"].alias("batch_start"), "records", "kept",
        F.date_trunc("second", "max_event_time").alias("max_event_time"), F.date_trunc("second", "watermark").alias("watermark"))


def read_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the event topic from the earliest record and deliver every
    record unchanged (duplicates included) into a file sink; the result is
    what the stream delivered. The stream's checkpoint keeps its position."""
    from surgewatch.config import DEFAULT_TOPIC

    archive = topic_archive_for(spark, data_dir)
    work = new_work_dir(spark, "topic-read")

    def start(feed: Feed):
        records = read_feed(spark, feed).where(F.col("topic") == F.lit(DEFAULT_TOPIC))
        writer = records.writeStream.format("parquet").option("path", f"{work}/records")
        return writer.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()

    play(spark, archive, start, _finish)
    return spark.read.parquet(f"{work}/records").select(
        "topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"
    )


# DuckDB statement for what the topic subscription delivers.
READ_TOPIC_EVENTS_SQL = """
SELECT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", timestamp_type, key, value
FROM topic_records WHERE topic = 'access-events'"""

# DuckDB statement for the journal of the live count.
LIVE_RUN_JOURNAL_SQL = """
WITH objects AS (
  SELECT "timestamp" AS arrival, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT "timestamp", TRY(decode(value)) AS t FROM topic_records)),
timed AS (
  SELECT epoch_us(arrival) // 600000000 AS slot,
         CASE WHEN json_type(j, '$.url') = 'VARCHAR' AND json_type(j, '$.timestamp_iso') = 'VARCHAR'
                   AND NOT regexp_matches(json_extract_string(j, '$.url'), '[.](png|jpg)$')
              THEN epoch_us(TRY_CAST(trim(json_extract_string(j, '$.timestamp_iso')) AS TIMESTAMPTZ)) END AS t
  FROM objects),
batches AS (SELECT slot, count(*) AS records, count(t) AS kept, max(t) AS latest FROM timed GROUP BY slot),
bounded AS (SELECT *, max(latest) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM batches)
SELECT make_timestamp(slot * 600000000) AS batch_start, records, kept,
       date_trunc('second', make_timestamp(latest)) AS max_event_time,
       date_trunc('second', make_timestamp(before - 30000000)) AS watermark
FROM bounded"""
