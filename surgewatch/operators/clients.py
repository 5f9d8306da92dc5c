"""Who the clients are: their visits, and which of them dominate traffic.

Both are kept as small summaries that can be joined later, in any order and split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import duration_micros
from surgewatch.functions.pinning import pinned


def client_visits(requests: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Visits of each client: requests no more than ``pause`` apart.

    ``requests`` has ``event_time`` and ``ip``; rows without either don't count.
    Requests in one stretch of the clock as long as the pause always belong
    together, so they are first added up where they are read.
    """
    width = duration_micros(pause)
    time = F.unix_micros("event_time")
    parts = requests.where("ip is not null and event_time is not null").groupBy("ip", (time - F.pmod(time, F.lit(width))).alias("part"))
    parts = parts.agg(F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"), F.count(F.lit(1)).alias("requests"))
    return join_visits(parts.drop("part"), pause)


def join_visits(visits: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Join visits, or parts of them, that are no more than ``pause`` apart."""
    before = Window.partitionBy("ip").orderBy("visit_start", "visit_end")
    last = F.max(F.unix_micros("visit_end")).over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(last.isNull() | (F.unix_micros("visit_start") - last > duration_micros(pause)), F.col("visit_start"))
    marked = visits.withColumn("opens", opens).withColumn("own", F.max("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("ip", "own").agg(F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests")).select(
        "ip", F.col("own").alias("visit_start"), "visit_end", "requests")


def heavy_clients(requests: DataFrame, error: int = 1000) -> DataFrame:
    """A summary of each hour: its clients with at least ``1 / error`` of the requests.

    So an hour has at most ``error`` clients, however many there were. One more row
    without a client holds the number of all its requests. ``requests`` has
    ``event_time`` and ``ip``; rows without either don't count.
    """
    # With one filter for all that follows, Spark reads and counts the requests once.
    known = requests.select(pinned(F.date_trunc("hour", "event_time")).alias("hour"), "ip").where("hour is not null and ip is not null")
    clients = known.groupBy("hour", "ip").agg(F.count(F.lit(1)).alias("requests"))
    totals = clients.groupBy("hour").agg(F.sum("requests").alias("total"))
    heavy = clients.join(totals, "hour").where(F.col("requests") * error >= F.col("total")).drop("total")
    return heavy.unionByName(totals.select("hour", F.lit(None).cast("string").alias("ip"), F.col("total").alias("requests")))


def heaviest_clients(summary: DataFrame, span: str = "day", share: int = 100, error: int = 1000) -> DataFrame:
    """Clients with at least ``1 / share`` of the requests in each ``span``.

    Answered from the hours' summaries alone. A client may be missing in hours
    where it had less than ``1 / error`` of the requests, so its sum is short by
    less than that part of the span's total, and the limit is lower by as much.
    """
    start = F.date_trunc(span, "hour").alias("span_start")
    totals = summary.where("ip is null").groupBy(start).agg(F.sum("requests").alias("total"))
    clients = summary.where("ip is not null").groupBy(start, "ip").agg(F.sum("requests").alias("requests"))
    enough = F.col("requests") * (share * error) >= F.col("total") * (error - share)
    return clients.join(totals, "span_start").where(enough).select(F.lit(span).alias("span"), "span_start", "ip", "requests", "total")
