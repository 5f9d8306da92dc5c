"""What only the course of traffic shows: slow rises, and how late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gradual_rises(series: DataFrame, threshold: int = 300, history: int = 60, chunk: int = 10_000) -> DataFrame:
    """Add up how much traffic exceeds what the recent past lets expect.

    ``series`` has ``window_start`` and ``count``. A window's ``expected`` count is
    1.25 times the average of the ``history`` windows before it, rounded up. The
    surplus is carried on as ``excess``, which never falls below 0.

    The running excess is the running sum of surpluses minus its lowest value so
    far. Both are computed per chunk of at least ``history`` windows, and one row
    per chunk carries them on, so no task orders the whole series.
    """
    chunk = max(chunk, history)
    day = F.to_date("window_start")
    days = series.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = series.withColumn("day", day).withColumn("place", F.row_number().over(Window.partitionBy("day").orderBy("window_start")) - 1)
    rows = rows.join(days, "day").select("window_start", "count", (F.col("before") + F.col("place")).alias("place"))

    # The last windows of a chunk are also given to the next one, as its history.
    own = F.floor(F.col("place") / chunk)
    rows = rows.withColumn("own", own).withColumn(
        "chunk", F.explode(F.when(F.col("place") % chunk >= chunk - history, F.array(own, own + 1)).otherwise(F.array(own))))
    in_chunk = Window.partitionBy("chunk").orderBy("place")
    past = in_chunk.rowsBetween(-history, -1)
    total, n = F.sum("count").over(past), F.count(F.lit(1)).over(past)
    rows = rows.withColumn("total", total).withColumn("n", n).where("own = chunk")
    rows = rows.withColumn("expected", F.when(F.col("n") == 0, F.col("count")).otherwise(F.expr("(5 * total + 4 * n - 1) div (4 * n)")))

    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("sum", F.sum(F.col("count") - F.col("expected")).over(so_far)).withColumn("low", F.min("sum").over(so_far))
    chunks = rows.groupBy("chunk").agg(F.max_by("sum", "place").alias("sum"), F.min("low").alias("low"))
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("sum_before", F.coalesce(F.sum("sum").over(earlier), F.lit(0)))
    chunks = chunks.select("chunk", "sum_before", F.least(F.lit(0), F.min(F.col("sum_before") + F.col("low")).over(earlier)).alias("low_before"))
    excess = F.col("sum_before") + F.col("sum") - F.least("low_before", F.col("sum_before") + F.col("low"))
    return rows.join(chunks, "chunk").select("window_start", "count", "expected", excess.alias("excess"), (excess > threshold).alias("is_alert"))


def late_arrivals(requests: DataFrame, chunk: str = "minute") -> DataFrame:
    """How many requests came how late, in whole seconds, and the share that a
    late-data delay just above it would keep.

    ``requests`` has ``event_time`` and ``arrival`` and is read twice. A request is
    late by how far its time lies behind the latest time that had arrived with it
    or before. That is found within each chunk of arrival time; one row per chunk
    carries it on.
    """
    rows = requests.select("event_time", "arrival", F.date_trunc(chunk, "arrival").alias("chunk"))
    chunks = rows.groupBy("chunk").agg(F.max("event_time").alias("latest"))
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("chunk", F.max("latest").over(before).alias("before"))
    # Requests that arrive at one instant see each other.
    here = F.max("event_time").over(Window.partitionBy("chunk").orderBy("arrival").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    late = F.unix_micros(F.greatest("here", "before")) - F.unix_micros("event_time")
    found = rows.withColumn("here", here).join(chunks, "chunk").groupBy(((late - F.pmod(late, F.lit(1_000_000))) / 1_000_000).cast("bigint").alias("lateness_s"))
    found = found.agg(F.count(F.lit(1)).alias("requests"))
    so_far, every = Window.orderBy("lateness_s").rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    share = F.sum("requests").over(so_far) / F.sum("requests").over(every)
    return found.select("lateness_s", "requests", share.cast("double").alias("share_in_time"))
