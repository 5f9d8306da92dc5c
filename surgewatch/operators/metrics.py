"""Analytics over the window-metrics changelog: cleaning, compaction and the
live alert rule.

The changelog holds running totals, so a window's count is the largest of its
rows, never the sum; this also absorbs retried batches. Ordered analytics run
per stream over compacted windows (one row per window end, not per request).
The newest-N selections filter on ``row_number`` so Spark plans a per-task
group limit before the shuffle and only N rows per stream cross it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import TUNED, Preset
from surgewatch.functions.counts import count_value, window_end_valid
from surgewatch.operators.sequence import previous_values, running_kth_smallest

# Leading characters of a window end that name its hour: the chunk of ordered
# per-stream analytics.
HOUR_PREFIX = 13


def clean_metrics(df: DataFrame) -> DataFrame:
    """Counts coerced to bigint (bad text gives 0, decimals truncate) and rows
    whose ``window_end`` is not a ``yyyy-MM-dd HH:mm:ss`` time dropped."""
    cols = [c for c in ("stream", "window_start", "window_end", "count", "batch_id") if c in df.columns]
    return df.where(window_end_valid(F.col("window_end"))).select(
        *[count_value(F.col(c)).alias("count") if c == "count" else F.col(c) for c in cols]
    )


def compact_metrics(df: DataFrame, keys: tuple = ("stream", "window_end")) -> DataFrame:
    """One row per key with the largest running count (cleaning first)."""
    clean = clean_metrics(df) if dict(df.dtypes).get("count") != "bigint" else df
    keys = [k for k in keys if k in clean.columns]
    return clean.groupBy(*keys).agg(F.max("count").alias("count"))


def batch_counts(log: DataFrame) -> DataFrame:
    """The changelog with one row per stream, batch and window end: all that the
    alert history needs of it. Unreadable ends become null; such a row still
    tells that its batch ran."""
    end = F.when(window_end_valid(F.col("window_end")), F.col("window_end"))
    return log.groupBy("stream", "batch_id", end.alias("window_end")).agg(F.max(count_value(F.col("count"))).alias("count"))


def _by_end(desc: bool = False):
    order = F.col("window_end").desc() if desc else F.col("window_end")
    return Window.partitionBy("stream").orderBy(order)


def end_bucket(width_chars: int = HOUR_PREFIX) -> Column:
    """Chunk of a ``yyyy-MM-dd HH:mm:ss`` window end: its leading characters
    (13 = the hour), which sort like the ends themselves."""
    return F.substring(F.col("window_end"), 1, width_chars)


def window_deltas(compacted: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Each window's count minus the previous stored window's count (0 before
    the first); "previous" is the next smaller window end present.

    The previous count is found per hour of window ends with a carry between
    hours, so a stream with a long history is not ordered in one task.
    """
    prev = previous_values(compacted, ["stream"], "window_end", "count", 1, bucket if bucket is not None else end_bucket())
    return prev.withColumn("delta", F.col("count") - F.coalesce(F.col("previous")[0], F.lit(0))).drop("previous")


def recent_peaks(compacted: DataFrame, lookback: int = 3, bucket: Column | None = None) -> DataFrame:
    """Largest count of each window and the ``lookback - 1`` stored windows before it."""
    if lookback <= 1:
        return compacted.withColumn("recent_peak", F.col("count"))
    prev = previous_values(
        compacted, ["stream"], "window_end", "count", lookback - 1, bucket if bucket is not None else end_bucket()
    )
    peak = F.greatest(F.col("count"), *[F.col("previous")[i] for i in range(lookback - 1)])
    return prev.withColumn("recent_peak", peak).drop("previous")


def newest_windows(compacted: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest windows per stream, with ``age`` 1 for the newest."""
    return compacted.withColumn("age", F.row_number().over(_by_end(desc=True))).where(F.col("age") <= F.lit(n))


def latest_windows(compacted: DataFrame, n: int = 40) -> DataFrame:
    """Newest ``n`` windows per stream, ranked 1 (oldest kept) to n (newest)."""
    kept = newest_windows(compacted, n)
    return kept.withColumn("rank", F.row_number().over(_by_end()).cast("int")).drop("age")


def dashboard_series(compacted: DataFrame, preset: Preset = TUNED) -> DataFrame:
    """The chart feed: newest windows per stream with change, recent peak and
    whether the peak is above the threshold. Windows outside the kept set do
    not count as previous."""
    kept = newest_windows(compacted, preset.windows_kept).drop("age")
    # At most windows_kept rows per stream, so a plain window does.
    before = F.coalesce(F.lag("count").over(_by_end()), F.lit(0))
    peak = F.max("count").over(_by_end().rowsBetween(1 - max(1, preset.alert_lookback), 0))
    kept = kept.withColumn("delta", F.col("count") - before).withColumn("recent_peak", peak)
    return kept.withColumn("above", F.col("recent_peak") > F.lit(preset.threshold))


def traffic_summary(compacted: DataFrame, preset: Preset = TUNED) -> DataFrame:
    """Peak over the kept windows per stream, and whether traffic is quiet:
    ``peak < max(20, threshold div 5)``."""
    kept = newest_windows(compacted, preset.windows_kept)
    quiet_below = max(20, preset.threshold // 5)
    return kept.groupBy("stream").agg(F.max("count").alias("peak")).withColumn(
        "quiet", F.col("peak") < F.lit(quiet_below)
    )


def _alert_depth(preset: Preset) -> int:
    """How many newest windows the rule reads: the lookback, and two for the change."""
    k = preset.windows_kept
    return max(min(preset.alert_lookback, k), min(2, k))


def alert_status(compacted: DataFrame, preset: Preset = TUNED) -> DataFrame:
    """The live alert rule per stream: newest window and count, change from the
    previous kept window (or the count itself when none), peak of the newest
    ``alert_lookback`` windows, and ``is_alert = recent_peak > threshold``."""
    top = newest_windows(compacted, _alert_depth(preset))
    return _evaluate(top, ["stream"], preset)


def _evaluate(top: DataFrame, keys: list[str], preset: Preset) -> DataFrame:
    """Alert fields from the newest windows of each group (``age`` 1 = newest)."""
    latest = F.col("age") == 1
    out = top.groupBy(*keys).agg(
        F.max(F.when(latest, F.col("window_end"))).alias("latest_window_end"),
        F.max(F.when(latest, F.col("count"))).alias("latest_count"),
        F.max(F.when(F.col("age") == 2, F.col("count"))).alias("_prev"),
        F.max(F.when(F.col("age") <= F.lit(preset.alert_lookback), F.col("count"))).alias("recent_peak"),
    )
    return out.select(
        *keys,
        "latest_window_end",
        "latest_count",
        (F.col("latest_count") - F.coalesce(F.col("_prev"), F.lit(0))).alias("delta"),
        "recent_peak",
        F.lit(preset.threshold).cast("int").alias("threshold"),
        (F.col("recent_peak") > F.lit(preset.threshold)).alias("is_alert"),
    )


def alert_history(log: DataFrame, preset: Preset = TUNED, bucket_chars: int = HOUR_PREFIX) -> DataFrame:
    """The live alert rule as it stood after every batch of every stream.

    For batch ``b`` the rule reads the changelog rows with ``batch_id <= b``.
    Only the ``k`` newest windows matter (``k`` = lookback, or 2 for the
    change), and a window is among them from its first batch ``f`` until ``k``
    windows with later ends have appeared. That batch is the k-th smallest
    first batch among windows with later ends, which a cascade of ``k``
    running minima computes exactly (the j-th smallest of a prefix is the
    least of ``max(x_i, (j-1)-th smallest before i)``). Each window then spans
    a range of batches, cut where its running count rises, and expanding those
    ranges emits at most ``k`` rows per (stream, batch): no pairing of batches
    with all windows.
    """
    k = _alert_depth(preset)
    # A stream's batches are numbered 0, 1, 2, ... so that gaps between their ids cost nothing.
    order = F.row_number().over(Window.partitionBy("stream").orderBy("batch_id")).cast("bigint") - 1
    numbers = log.select("stream", "batch_id").distinct().withColumn("number", order)
    log = log.join(numbers, ["stream", "batch_id"]).drop("batch_id").withColumnRenamed("number", "batch_id")
    clean = clean_metrics(log)
    per_batch = clean.groupBy("stream", "window_end", "batch_id").agg(F.max("count").alias("bmax"))
    first = per_batch.groupBy("stream", "window_end").agg(F.min("batch_id").alias("f"))

    spans = running_kth_smallest(
        first, ["stream"], [F.col("window_end").desc()], "f", k, end_bucket(bucket_chars), descending=True,
        out="until",
    ).select("stream", "window_end", "f", "until")

    last_batch = log.groupBy("stream").agg((F.max("batch_id") + 1).alias("_stop"))
    by_window = Window.partitionBy("stream", "window_end").orderBy("batch_id")
    steps = per_batch.withColumn(
        "run", F.max("bmax").over(by_window.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("next_b", F.lead("batch_id").over(by_window))
    steps = steps.join(spans.join(last_batch, "stream"), ["stream", "window_end"])
    hi = F.least(
        F.coalesce(F.col("next_b"), F.col("_stop")), F.coalesce(F.col("until"), F.col("_stop"))
    )
    steps = steps.where(hi > F.col("batch_id")).select(
        "stream", "window_end", F.col("run").alias("count"),
        F.explode(F.sequence(F.col("batch_id"), hi - 1)).alias("as_of"),
    )
    batches = log.select("stream", F.col("batch_id").alias("as_of")).distinct()
    top = steps.join(batches, ["stream", "as_of"])
    top = top.withColumn(
        "age",
        F.row_number().over(Window.partitionBy("stream", "as_of").orderBy(F.col("window_end").desc())),
    )
    out = _evaluate(top, ["stream", "as_of"], preset).join(numbers.withColumnRenamed("number", "as_of"), ["stream", "as_of"])
    return out.select(
        "stream", "batch_id", "latest_window_end", "latest_count", "delta",
        "recent_peak", "is_alert",
    )


def missed_bursts(log: DataFrame, preset: Preset = TUNED) -> DataFrame:
    """Per stream: compacted windows above the threshold, batches in which the
    live rule alerted, and ``missed`` when a burst never raised an alert."""
    compacted = compact_metrics(clean_metrics(log))
    bursts = compacted.groupBy("stream").agg(
        F.count_if(F.col("count") > F.lit(preset.threshold)).cast("bigint").alias("burst_windows")
    )
    alerts = alert_history(log, preset).groupBy("stream").agg(
        F.count_if(F.col("is_alert")).cast("bigint").alias("alert_batches")
    )
    out = bursts.join(alerts, "stream", "left").withColumn(
        "alert_batches", F.coalesce(F.col("alert_batches"), F.lit(0).cast("bigint"))
    )
    return out.withColumn("missed", (F.col("burst_windows") > 0) & (F.col("alert_batches") == 0))
