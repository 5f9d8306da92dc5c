"""Sliding event-time window counts and the reports built on them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import duration_micros
from surgewatch.functions.timefmt import text_seconds


def sliding_window_counts(
    df: DataFrame,
    size: str = "10 seconds",
    slide: str = "2 seconds",
    time_col: str = "event_time",
) -> DataFrame:
    """Count rows per overlapping window ``[start, start + size)``, starts aligned
    to multiples of ``slide`` since the epoch. Each row counts in every window
    that contains it; empty windows are absent; null times fall in no window.

    Columns: ``window_start``, ``window_end`` (timestamps) and ``count``.

    When the slide divides the size, rows are first counted per slide-wide pane:
    one hash probe per row, and the map-side partial count collapses any burst
    at one instant before the shuffle. Only the small pane table is then
    expanded into its ``size / slide`` windows and summed. Otherwise Spark's
    ``window`` expansion is used directly.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    t = F.col(time_col)
    if size_us % slide_us:
        counts = (
            df.where(t.isNotNull())
            .groupBy(F.window(t, size, slide).alias("w"))
            .count()
        )
        return counts.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"
        )
    per = size_us // slide_us
    panes = (
        df.where(t.isNotNull())
        .select((F.unix_micros(t) - F.pmod(F.unix_micros(t), F.lit(slide_us))).alias("pane"))
        .groupBy("pane")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if per == 1:
        windows = panes.select(F.col("pane").alias("first_pane"), F.col("n").alias("count"))
    else:
        windows = (
            panes.select(F.explode(F.sequence(F.col("pane") - (per - 1) * slide_us, F.col("pane"), F.lit(slide_us).cast("bigint"))).alias("first_pane"), "n")
            .groupBy("first_pane")
            .agg(F.sum("n").alias("count"))
        )
    return windows.select(
        F.timestamp_micros("first_pane").alias("window_start"),
        F.timestamp_micros(F.col("first_pane") + F.lit(size_us)).alias("window_end"),
        F.col("count").cast("bigint").alias("count"),
    )


def flatten_windows(df: DataFrame) -> DataFrame:
    """Window bounds as ``yyyy-MM-dd HH:mm:ss`` text (UTC), count unchanged.

    Accepts either a ``window`` struct column or ``window_start``/``window_end``.
    """
    if "window" in df.columns:
        df = df.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count"
        )
    return df.select(
        text_seconds(F.col("window_start")).alias("window_start"),
        text_seconds(F.col("window_end")).alias("window_end"),
        F.col("count").cast("bigint").alias("count"),
    )


def threshold_anomalies(counts: DataFrame, threshold: int = 300, col: str = "count") -> DataFrame:
    """Windows whose count is strictly above the threshold."""
    return counts.where(F.col(col) > F.lit(threshold))


def first_windows(counts: DataFrame, n: int | None = 20, order_col: str = "window_start") -> DataFrame:
    """The ``n`` earliest windows by start (all, sorted, when ``n`` is None).

    With a limit Spark plans a top-k (``TakeOrderedAndProject``): each task
    keeps its own ``n`` smallest rows and only those reach the final merge.
    """
    ordered = counts.orderBy(F.col(order_col))
    return ordered if n is None else ordered.limit(n)


def window_count_quantiles(
    counts: DataFrame, qs: Iterable[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of per-window counts (Greenwald-Khanna sketch,
    merged across tasks, relative rank error about ``1 / accuracy``)."""
    qs = [float(q) for q in qs]
    agg = counts.agg(F.percentile_approx("count", qs, accuracy).alias("v"))
    return agg.select(
        F.posexplode(F.col("v")).alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    ).where(F.col("value").isNotNull())


def threshold_sweep(counts: DataFrame, thresholds: Iterable[int] = (50, 100, 200, 300, 500, 1000)) -> DataFrame:
    """How many windows each candidate threshold would flag, with the series peak.

    One pass over the series computes every threshold's count as a conditional
    aggregate; the result has one row per threshold.
    """
    thresholds = [int(t) for t in thresholds]
    aggs = [F.count_if(F.col("count") > F.lit(t)).alias(f"a{i}") for i, t in enumerate(thresholds)]
    row = counts.agg(*aggs, F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("peak"))
    pairs = F.array(
        *[F.struct(F.lit(t).cast("int").alias("threshold"), F.col(f"a{i}").alias("windows_above"))
          for i, t in enumerate(thresholds)]
    )
    return row.select(F.inline(pairs), "peak").select(
        "threshold", F.col("windows_above").cast("bigint").alias("windows_above"), "peak"
    )


def anomaly_episodes(counts: DataFrame, threshold: int = 300, chunk: str = "hour") -> DataFrame:
    """Group windows above the threshold into episodes.

    Windows ordered by start join the current episode while their start is not
    after the largest end seen so far; otherwise a new episode begins. Both
    running values (largest end so far, start of the current episode) are
    computed per ``chunk`` of window starts, with one carry row per earlier
    chunk, so no single task orders the whole series.
    """
    hot = counts.where(F.col("count") > F.lit(threshold)).select(
        "window_start", "window_end", "count", F.date_trunc(chunk, "window_start").alias("_chunk")
    )
    in_chunk = Window.partitionBy("_chunk").orderBy("window_start")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    hot = hot.withColumn("_end_before", F.max("window_end").over(before))
    chunk_ends = hot.groupBy("_chunk").agg(F.max("window_end").alias("_chunk_end"))
    ends_before = chunk_ends.select(
        "_chunk",
        F.max("_chunk_end").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_end"),
    )
    hot = hot.join(ends_before, "_chunk")
    prev_end = F.greatest(F.col("_end_before"), F.col("_carry_end"))
    hot = hot.withColumn(
        "_opens", F.when(prev_end.isNull() | (F.col("window_start") > prev_end), F.col("window_start"))
    )
    hot = hot.withColumn("_opened", F.max("_opens").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    chunk_opens = hot.groupBy("_chunk").agg(F.max("_opens").alias("_chunk_open"))
    opens_before = chunk_opens.select(
        "_chunk",
        F.max("_chunk_open").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_open"),
    )
    hot = hot.join(opens_before, "_chunk")
    episode = F.coalesce(F.col("_opened"), F.col("_carry_open"))
    return hot.groupBy(episode.alias("s")).agg(
        F.max("window_end").alias("e"),
        F.count(F.lit(1)).alias("windows"),
        F.max("count").alias("peak"),
    ).select(
        text_seconds(F.col("s")).alias("episode_start"),
        text_seconds(F.col("e")).alias("episode_end"),
        F.col("windows").cast("bigint").alias("windows"),
        F.col("peak").cast("bigint").alias("peak"),
    )


def window_start_of(t: Column, slide_us: int) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(slide_us)) * F.lit(slide_us))
