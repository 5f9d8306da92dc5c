"""What lies behind a burst: the clients that caused it, and how early it could be seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import duration_micros
from surgewatch.functions.timefmt import text_seconds


def _pane(time: Column, slide_us: int) -> Column:
    """Start of the slide-wide pane that holds a time, in microseconds."""
    return F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(slide_us))


def burst_sources(requests: DataFrame, episodes: DataFrame, slide: str = "2 seconds") -> DataFrame:
    """Requests per client and URL in each burst.

    ``requests`` has ``event_time``, ``ip`` and ``url``; ``episodes`` has
    ``episode_start`` and ``episode_end`` as text and holds no overlaps. Bursts
    begin and end with a pane of the sliding windows. So a request is matched by
    its pane rather than by comparing times, and those of one client and URL are
    added up before they are sent to one place, however many there are.
    """
    slide_us = duration_micros(slide)
    start, end = (F.unix_micros(F.to_timestamp(c)) for c in ("episode_start", "episode_end"))
    panes = episodes.select(
        F.col("episode_start").alias("burst_start"), F.col("episode_end").alias("burst_end"),
        F.explode(F.sequence(start, end - slide_us, F.lit(slide_us).cast("bigint"))).alias("pane"),
    )
    found = requests.withColumn("pane", _pane(F.col("event_time"), slide_us)).join(panes, "pane")
    return found.groupBy("burst_start", "burst_end", "ip", "url").agg(F.count(F.lit(1)).alias("requests"))


def earliest_alerts(
    requests: DataFrame, counts: DataFrame, threshold: int = 300, size: str = "10 seconds", slide: str = "2 seconds"
) -> DataFrame:
    """When each window above the threshold crossed it, and when that was visible.

    ``requests`` has ``event_time`` and ``arrival``; ``counts`` is their series
    of sliding windows. A window crosses the threshold with its request number
    ``threshold + 1``, once by event time and once by arrival. Only so many of
    the earliest requests of a window leave any task, so a burst of any size
    costs its window no more than that.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    hot = counts.where(F.col("count") > F.lit(threshold)).select("window_start", "window_end")
    first = F.unix_micros("window_start")
    panes = hot.select("*", F.explode(F.sequence(first, first + size_us - slide_us, F.lit(slide_us).cast("bigint"))).alias("pane"))
    inside = requests.withColumn("pane", _pane(F.col("event_time"), slide_us)).join(panes, "pane")

    def crossing(time: str, name: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("window_start", "window_end").orderBy(time))
        early = inside.select("window_start", "window_end", time).withColumn("place", place).where(F.col("place") <= threshold + 1)
        return early.where(F.col("place") == threshold + 1).select("window_start", "window_end", F.col(time).alias(name))

    both = crossing("event_time", "crossed_at").join(crossing("arrival", "visible_at"), ["window_start", "window_end"])
    delay = F.unix_micros("visible_at") - F.unix_micros("crossed_at")
    return both.select(
        text_seconds(F.col("window_start")).alias("window_start"), text_seconds(F.col("window_end")).alias("window_end"),
        "crossed_at", "visible_at", (delay / F.lit(1e6)).alias("delay_s"),
    )
