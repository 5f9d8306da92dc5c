"""Raw access logs and landed JSON-lines event records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import spread, table_path
from surgewatch.operators.events import decode_events
from surgewatch.operators.sequence import number_lines
from surgewatch.schema import EVENT_FIELDS, EVENT_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder. A missing table is an error."""
    return spark.read.parquet(table_path(data_dir, name))


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw access-log lines with their order key: ``line_id``, ``file_name``,
    ``line_no`` and ``value`` exactly as stored (empty and junk lines included).

    ``path`` is a Parquet table of lines. A missing source raises an error
    instead of giving an empty result.
    """
    return spark.read.parquet(path).select("line_id", "file_name", "line_no", "value")


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files as lines with ``file_name``, ``line_no`` and ``line_id``.

    Line order is recovered from the scan itself: each file split reports its
    path and start offset, and ``monotonically_increasing_id`` rises within a
    split, so no global sort is needed to number lines. ``line_no`` is made
    1-based per file with a window over (file, split) summaries only.
    """
    lines = text_lines(spark, path).select(
        "file_name",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        "value",
    )
    return number_lines(lines)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files as lines with ``file_name``, in no order. Lines end at a line
    feed only, so a carriage return inside a line is kept."""
    return spark.read.option("lineSep", "\n").text(path).withColumn("file_name", F.col("_metadata.file_path"))


def read_event_lines(
    spark: SparkSession, path: str, keep_file: bool = False, fields: tuple = EVENT_FIELDS
) -> DataFrame:
    """Landed JSON-lines event records decoded with the declared schema.

    ``path`` is a Parquet table of lines (``line_id``, ``file_name``, ``value``).
    One row per line: ``line_id`` and the seven typed fields; nothing is dropped.
    """
    keep = ["line_id", "file_name"] if keep_file else ["line_id"]
    return decode_events(spread(spark.read.parquet(path)), "value", keep=keep, fields=fields)


def read_events_json(spark: SparkSession, path: str) -> DataFrame:
    """A folder of JSON-lines event files read with the declared event schema."""
    return spark.read.schema(EVENT_SCHEMA).json(path)


def stream_event_files(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON-lines files arriving in a folder, as a stream of the seven
    event fields. Lines are read as text and decoded like topic payloads, so
    a line holding an array or a scalar gives nulls instead of rows."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return decode_events(reader.text(path), "value")


def write_event_lines(df: DataFrame, path: str) -> None:
    """Write the seven event fields as JSON lines, replacing the folder's
    earlier contents; nulls are written as JSON null so every line carries all
    seven keys."""
    (
        df.select(*EVENT_FIELDS)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def write_event_store(df: DataFrame, path: str) -> None:
    """Store event records as Parquet partitioned by ``event_date`` (the date
    part of ``timestamp_iso``), replacing earlier contents. Later batch scans
    that filter on a date read only that partition."""
    (
        df.withColumn("event_date", F.to_date(F.substring(F.col("timestamp_iso"), 1, 10)))
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_event_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
