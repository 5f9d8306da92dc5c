"""Present archived data as a stream, in arrival order.

An archive is written once, partitioned into arrival slices: the records that
arrived in one interval, or one landed file. ``play`` then lets the slices
arrive one after another. Each is written to a feed folder by many tasks, and the
query takes all of it at once and stops; the next run goes on from its
checkpoint. So batches see records in arrival order, as from the live topic, and
neither the writing nor the reading of a slice depends on a single task.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgewatch.config import filesystem, duration_micros, new_work_dir

NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass
class Feed:
    path: str
    fmt: str  # "parquet" or "text"


@dataclass
class Archive:
    """Stored records in arrival slices, ready to be played."""

    path: str
    slices: list
    fmt: str

    def land(self, spark: SparkSession, number: int, feed: Feed) -> None:
        """Write one slice into a feed, all files of it before the query looks."""
        part = spark.read.parquet(self.path).where(F.col("arrival") == F.lit(self.slices[number])).drop("arrival")
        writer = (part.select("value") if self.fmt == "text" else part).write.mode("append")
        writer.text(feed.path) if self.fmt == "text" else writer.parquet(feed.path)


def _archive(rows: DataFrame, arrival: Column, fmt: str) -> Archive:
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "replay-archive")
    rows.withColumn("arrival", arrival).write.mode("overwrite").partitionBy("arrival").parquet(path)
    # One name per slice: as many as the folders just written.
    names = spark.read.parquet(path).select("arrival").distinct().collect()
    return Archive(path, sorted(r[0] for r in names if r[0] is not None), fmt)


def topic_archive(archive: DataFrame, slice_width: str = "1 hour", time_col: str = "timestamp") -> Archive:
    """A topic archive by arrival time; records archived twice arrive twice."""
    width = duration_micros(slice_width)
    return _archive(archive, F.expr(f"unix_micros({time_col}) div {width}"), "parquet")


def file_archive(lines: DataFrame, file_col: str = "file_name") -> Archive:
    """Landed JSON-lines files, one slice each, in name order."""
    return _archive(lines.select("value", file_col), F.concat(F.lit("file "), F.col(file_col)), "text")


def play(spark: SparkSession, archive: Archive, start: Callable[[Feed], StreamingQuery], finish: Callable) -> list[dict]:
    """Let every slice arrive and run the query on it.

    ``start`` starts the query on a feed with an ``availableNow`` trigger and the
    same checkpoint each time. ``finish`` waits for it and returns its progress
    reports, or None if it was interrupted and has to go on. Reports carry
    ``arrived_ms``, the time at which their slice had landed.
    """
    feed = Feed(new_work_dir(spark, "replay-feed"), archive.fmt)
    reports: list[dict] = []
    before = spark.conf.get(NO_DATA_BATCHES)
    try:
        for number in range(len(archive.slices)):
            archive.land(spark, number, feed)
            arrived = int(time.time() * 1000)
            # Only the end of the replay needs a batch that just moves the watermark.
            spark.conf.set(NO_DATA_BATCHES, str(number == len(archive.slices) - 1).lower())
            done = None
            while done is None:
                done = finish(start(feed))
            reports += [report | {"arrived_ms": arrived} for report in done]
    finally:
        spark.conf.set(NO_DATA_BATCHES, before)
    return reports


def play_live(spark: SparkSession, archive: Archive, start: Callable[[Feed], StreamingQuery], stops: tuple = ()) -> None:
    """Let every slice of a topic archive arrive while the query runs, as one micro-batch each.

    A stored slice is renamed into the feed, so the query sees all of its files at
    once; the archive is used up. ``start`` starts a query that goes on by itself
    and keeps its checkpoint. It is stopped and started again before the slices
    whose numbers are in ``stops``.
    """
    feed = Feed(new_work_dir(spark, "live-feed"), archive.fmt)
    fs, _ = filesystem(spark, feed.path)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    before = spark.conf.get(NO_DATA_BATCHES)
    spark.conf.set(NO_DATA_BATCHES, "false")
    query = None
    try:
        query = start(feed)
        for number, name in enumerate(archive.slices):
            if number in stops:
                query.stop()
                query = start(feed)
            fs.rename(path(f"{archive.path}/arrival={name}"), path(f"{feed.path}/slice-{number:09d}"))
            query.processAllAvailable()
    finally:
        if query is not None:
            query.stop()
        spark.conf.set(NO_DATA_BATCHES, before)
