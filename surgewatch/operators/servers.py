"""Traffic of several web servers seen together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.config import duration_micros
from surgewatch.functions.timefmt import text_seconds


def pane_traffic(requests: DataFrame, slide: str = "2 seconds") -> DataFrame:
    """Requests per slide-wide pane of time, server and client.

    ``requests`` has ``event_time``, ``file_name`` and ``ip``. A client that sends
    the same request thousands of times leaves one row per pane and server.
    """
    time = F.unix_micros("event_time")
    pane = time - F.pmod(time, F.lit(duration_micros(slide)))
    return requests.where("event_time is not null").groupBy(pane.alias("pane"), "file_name", "ip").agg(F.count(F.lit(1)).alias("n"))


def distributed_bursts(panes: DataFrame, threshold: int = 300, size: str = "10 seconds", slide: str = "2 seconds") -> DataFrame:
    """Sliding windows with more than ``threshold`` requests over all servers, with
    the servers and clients involved and the requests of the busiest server.

    ``panes`` comes from ``pane_traffic`` and is read twice. Clients are only told
    apart in windows above the threshold.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    start = F.explode(F.sequence(F.col("pane") - (size_us - slide_us), F.col("pane"), F.lit(slide_us).cast("bigint"))).alias("start")
    totals = panes.groupBy("pane").agg(F.sum("n").alias("n")).select(start, "n")
    hot = totals.groupBy("start").agg(F.sum("n").alias("count")).where(F.col("count") > threshold)
    hot_panes = hot.select("start", F.explode(F.sequence("start", F.col("start") + (size_us - slide_us), F.lit(slide_us).cast("bigint"))).alias("pane"))
    inside = panes.join(hot_panes, "pane")
    servers = inside.groupBy("start", "file_name").agg(F.sum("n").alias("n"))
    servers = servers.groupBy("start").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("servers"), F.max("n").alias("busiest_server_count"))
    clients = inside.select("start", "ip").distinct().groupBy("start").agg(F.count("ip").alias("clients"))
    return servers.join(clients, "start").select(
        text_seconds(F.timestamp_micros("start")).alias("window_start"),
        text_seconds(F.timestamp_micros(F.col("start") + size_us)).alias("window_end"),
        "count", "servers", "clients", "busiest_server_count")


def daily_report(requests: DataFrame) -> DataFrame:
    """Requests, different clients, server errors and busiest hour per day and
    server, and per day for all servers together (``file_name`` is null).

    ``requests`` has ``log_time``, ``file_name``, ``ip`` and ``status``. They are added
    up per hour and client first; everything else is counted from these sums. Of
    equally busy hours the earliest counts.
    """
    failed = F.count_if(F.coalesce(F.col("status").between(500, 599), F.lit(False)))
    sums = requests.groupBy(F.to_date("log_time").alias("log_date"), F.hour("log_time").alias("hour"), "file_name", "ip").agg(
        F.count(F.lit(1)).alias("requests"), failed.alias("errors"))
    both = sums.withColumn("file_name", F.explode(F.array("file_name", F.lit(None).cast("string"))))
    key = ["log_date", "file_name"]
    clients = both.groupBy(*key, "ip").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    clients = clients.groupBy(*key).agg(F.sum("requests").alias("requests"), F.count("ip").alias("clients"), F.sum("errors").alias("errors"))
    hours = both.groupBy(*key, "hour").agg(F.sum("requests").alias("n"))
    hours = hours.groupBy(*key).agg(F.min_by("hour", F.struct(-F.col("n"), "hour")).alias("busiest_hour"))
    report = clients.unionByName(hours, allowMissingColumns=True).groupBy(*key)
    return report.agg(*[F.max(c).alias(c) for c in ("requests", "clients", "errors", "busiest_hour")])
