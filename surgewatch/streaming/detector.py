"""The streaming burst detector.

Records are decoded, timed and filtered exactly as in batch; an event-time
watermark bounds lateness and lets Spark evict closed windows from state; the
stateful sliding count runs in update mode, so each micro-batch emits the
running total of every window it changed. A ``foreachBatch`` sink appends
those rows to the metrics changelog with the batch id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import TUNED, Preset
from surgewatch.functions.pinning import pinned
from surgewatch.operators import events as ev
from surgewatch.operators.windows import flatten_windows
from surgewatch.sources import metrics_store as store
from surgewatch.sources import runs

# Tasks that keep a stream's window counts. Open windows are few at any amount of
# traffic, and with each task a micro-batch has more state files and reports.
STATE_TASKS = 8
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


def with_late_data_bound(stream: DataFrame, delay: str = "30 seconds", col: str = "event_time") -> DataFrame:
    """Event-time watermark: the largest event time seen minus ``delay``.
    Contributions to windows that end at or before it are dropped and their
    state is evicted."""
    return stream.withWatermark(col, delay)


def kept_events(stream: DataFrame, preset: Preset = TUNED, payload: str = "value") -> DataFrame:
    """Decode payloads, derive event time and drop static assets and rows
    without a time; only ``event_time`` is kept (column pruning)."""
    decoded = stream.select(pinned(ev.decoded(F.col(payload), ["timestamp_iso", "url"])).alias("_e"))
    rows = decoded.select(F.col("_e.url").alias("url"), F.col("_e.timestamp_iso").alias("timestamp_iso"))
    rows = ev.with_event_time(ev.filter_static_assets(rows, preset.static_suffixes))
    return rows.where(F.col("event_time").isNotNull()).select("event_time")


def stream_window_counts(
    stream: DataFrame, size: str = "10 seconds", slide: str = "2 seconds", delay: str = "30 seconds",
    col: str = "event_time",
) -> DataFrame:
    """Stateful sliding-window count with a late-data bound; run it in update
    mode for running totals or in append mode for final counts."""
    bounded = with_late_data_bound(stream, delay, col)
    counts = bounded.groupBy(F.window(F.col(col), size, slide).alias("window")).count()
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count"
    )


class MetricsSink:
    """``foreachBatch`` callback appending changed windows to the changelog.

    The write is the only action on the batch, so the stateful plan runs once; an
    empty batch leaves nothing in the changelog. Old batches are merged now and then.
    """

    def __init__(self, path: str, stream: str):
        self.path = path
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store.append_batch(flatten_windows(batch), self.path, batch_id, self.stream)
        if batch_id % runs.MERGE_AT == runs.MERGE_AT - 1:
            store.merge_batches(batch.sparkSession, self.path)


class InterruptedAfterWrite(RuntimeError):
    """Raised by a recovery drill after a batch is written but not committed."""


class InterruptingSink:
    """Recovery drill: write batch ``fail_at`` through ``sink``, then fail
    before Spark commits it, as a crash between the sink write and the
    checkpoint commit would. On resume Spark runs that batch again and the
    sink must replace its rows rather than add to them."""

    def __init__(self, sink, fail_at: int):
        self.sink = sink
        self.fail_at = fail_at

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.sink(batch, batch_id)
        if batch_id == self.fail_at:
            raise InterruptedAfterWrite(f"stopped after writing batch {batch_id}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def checkpoint_lineage(spark: SparkSession, root: str, reset: bool = False) -> str:
    """The checkpoint folder of the current lineage below ``root``.

    A reset does not delete anything: it starts a new lineage folder, so the
    old offsets and state are never read again.
    """
    fs, hroot = _fs(spark, root)
    names = []
    if fs.exists(hroot):
        names = sorted(s.getPath().getName() for s in fs.listStatus(hroot) if s.getPath().getName().startswith("lineage-"))
    if names and not reset:
        return f"{root.rstrip('/')}/{names[-1]}"
    stamp = f"{len(names):06d}-{uuid.uuid4().hex[:8]}"
    return f"{root.rstrip('/')}/lineage-{stamp}"


def start_checkpointed(
    counts: DataFrame,
    sink,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    output_mode: str = "update",
    name: str | None = None,
):
    """Start the query with checkpointed offsets and state.

    ``trigger`` is a processing-time interval for a live run; ``None`` runs
    every available micro-batch and stops (``availableNow``), as backfills and
    tests do. The query, its sink included, shuffles into ``STATE_TASKS`` tasks at most.
    """
    conf = counts.sparkSession.conf
    writer = counts.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    before = conf.get(SHUFFLE_TASKS)
    conf.set(SHUFFLE_TASKS, str(min(int(before), STATE_TASKS)))
    try:
        return writer.start()  # a started query keeps the settings of this moment
    finally:
        conf.set(SHUFFLE_TASKS, before)


def detect_bursts_stream(
    source: DataFrame,
    metrics_path: str,
    checkpoint_root: str,
    preset: Preset = TUNED,
    stream_name: str = "detector",
    reset: bool = False,
    trigger: str | None = "tuned",
    payload: str = "value",
    interrupt_at: int | None = None,
):
    """Keep the metrics changelog current from a stream of event payloads.

    Creates the changelog when missing; ``reset`` empties it and starts a new
    checkpoint lineage together, since batch ids restart with a checkpoint.
    ``interrupt_at`` runs a recovery drill (see ``InterruptingSink``).
    Returns the running ``StreamingQuery``.
    """
    spark = source.sparkSession
    if reset:
        store.reset_metrics_table(spark, metrics_path)
    else:
        store.create_metrics_table(spark, metrics_path)
    checkpoint = checkpoint_lineage(spark, checkpoint_root, reset)
    counts = stream_window_counts(
        kept_events(source, preset, payload), preset.window_duration, preset.slide_duration, preset.watermark_delay
    )
    interval = preset.trigger_interval if trigger == "tuned" else trigger
    sink = MetricsSink(metrics_path, stream_name)
    if interrupt_at is not None:
        sink = InterruptingSink(sink, interrupt_at)
    return start_checkpointed(counts, sink, checkpoint, interval)
