"""Land the event topic as a table by date, each record once, for batch jobs.

A topic may deliver a record again at any time: after a restart, or because it
was archived twice. A stream's own duplicate filter forgets keys after a while.
So every batch is compared with the table itself. A copy has the same event date
and offset as the record stored before, so only stored files of the batch's dates
and offsets are read, and for new records that is next to nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from surgewatch.functions.pinning import pinned
from surgewatch.functions.timefmt import event_time
from surgewatch.operators.events import decoded, is_json_object
from surgewatch.schema import EVENT_FIELDS, EVENT_SCHEMA

KEY = ("topic", "partition", "offset")
KEY_SCHEMA = "topic string, partition int, offset bigint"
EVENTS_SCHEMA = (
    f"{KEY_SCHEMA}, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in EVENT_SCHEMA)}, "
    "event_time timestamp, event_date date, batch_id bigint")
QUARANTINE_SCHEMA = f"{KEY_SCHEMA}, value binary, batch_id bigint"


class EventLanding:
    """``foreachBatch`` callback that stores a batch of topic records.

    A record goes to ``<path>/events`` if its value is one JSON object with a
    readable time, else unchanged to ``<path>/quarantine``. A batch that runs
    again after a failure replaces what it had written.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        value = F.col("value")
        rows = batch.dropDuplicates(KEY).select(
            *KEY, "value", pinned(F.when(is_json_object(value), decoded(value))).alias("event"))
        rows = rows.withColumn("event_time", event_time(F.col("event.timestamp_iso"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = rows.where("event_time is not null").select(
                *KEY, *[F.col(f"event.{f}").alias(f) for f in EVENT_FIELDS], "event_time", F.to_date("event_time").alias("event_date"))
            self._store(good, "events", EVENTS_SCHEMA, batch_id, ["event_date"])
            bad = rows.where("event_time is null").select(*KEY, "value")
            self._store(bad, "quarantine", QUARANTINE_SCHEMA, batch_id, [])
        finally:
            rows.unpersist()

    def _store(self, rows: DataFrame, table: str, schema: str, batch_id: int, by: list[str]) -> None:
        path = f"{self.path}/{table}"
        bounds = rows.agg(F.min("offset"), F.max("offset"), *[F.collect_set(c) for c in by]).first()
        if bounds[0] is None:
            return
        stored = _read(rows.sparkSession, path, schema).where(F.col("offset").between(*bounds[:2]) & (F.col("batch_id") != batch_id))
        for column, values in zip(by, bounds[2:]):
            stored = stored.where(F.col(column).isin(values))
        fresh = rows.join(stored.select(*KEY), list(KEY), "left_anti").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch_id").parquet(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def create_event_table(spark: SparkSession, path: str) -> None:
    """Create an empty event table and quarantine at ``path`` unless they exist."""
    for table, schema in (("events", EVENTS_SCHEMA), ("quarantine", QUARANTINE_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{table}")


def land_events(records: DataFrame, path: str, checkpoint: str, trigger: str | None = "5 seconds"):
    """Land a stream of topic records at ``path``; returns the running query."""
    create_event_table(records.sparkSession, path)
    writer = records.writeStream.foreachBatch(EventLanding(path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def read_landed_events(spark: SparkSession, path: str) -> DataFrame:
    """The landed records; a filter on ``event_date`` reads only those days."""
    return _read(spark, f"{path}/events", EVENTS_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Records that were no events, with their unchanged value."""
    return _read(spark, f"{path}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
