"""The event topic: Kafka reader and writer, and archived-topic tables.

Messages are keyless UTF-8 JSON objects holding the seven event fields. A topic
archive is a table with the columns a Kafka source delivers (``topic``,
``partition``, ``offset``, ``timestamp``, ``timestamp_type``, ``key``,
``value``), so the same decoding serves live and archived data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import DEFAULT_TOPIC, spread
from surgewatch.operators.events import decode_events, encoded
from surgewatch.schema import EVENT_FIELDS


def read_topic_archive(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Records of a topic archive, duplicates included; with ``topic``, those of
    that topic only."""
    df = spark.read.parquet(path)
    return df.where(F.col("topic") == F.lit(topic)) if topic else df


def read_kafka_events(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic as a stream.

    ``starting_offsets`` is ``latest`` for a live detector and ``earliest`` to
    read an archive from the start; the stream's checkpoint then keeps the
    position. Extra ``kafka.*`` options pass through unchanged.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def decode_topic(df: DataFrame, keep: Iterable[str] = (), fields: Iterable[str] = EVENT_FIELDS) -> DataFrame:
    """Message bytes to typed event fields; bad payloads give nulls."""
    return decode_events(spread(df), "value", keep=keep, fields=fields)


def topic_messages(df: DataFrame, topic: str = DEFAULT_TOPIC, keep: Iterable[str] = ()) -> DataFrame:
    """Event records as keyless messages: ``topic``, null ``key``, UTF-8 ``value``."""
    return df.select(
        *list(keep),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(encoded(), "UTF-8").alias("value"),
    )


def encode_topic_messages(df: DataFrame, topic: str = DEFAULT_TOPIC, keep: Iterable[str] = ()) -> DataFrame:
    return topic_messages(df, topic, keep)


def write_kafka_events(df: DataFrame, servers: str, topic: str = DEFAULT_TOPIC, options: dict | None = None) -> None:
    """Publish event records to Kafka as keyless JSON messages (batch write).

    A streaming DataFrame is published with ``kafka_event_stream_writer``.
    """
    writer = topic_messages(df, topic).select("key", "value").write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def kafka_event_stream_writer(df: DataFrame, servers: str, checkpoint: str, topic: str = DEFAULT_TOPIC):
    """A configured ``DataStreamWriter`` publishing a stream of event records."""
    return (
        topic_messages(df, topic)
        .select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
