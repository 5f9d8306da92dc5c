"""Stream sources over replay feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgewatch.schema import TOPIC_SCHEMA
from surgewatch.streaming.replay import Feed


def read_feed(spark: SparkSession, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream; a micro-batch takes all that has landed, or so many files."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if feed.fmt == "text":
        # A carriage return inside a record does not end it.
        return reader.option("lineSep", "\n").text(feed.path)
    return reader.schema(TOPIC_SCHEMA).parquet(feed.path)
