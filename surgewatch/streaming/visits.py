"""Keep a table of client visits current from the live topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.operators import events as ev
from surgewatch.operators.clients import client_visits, join_visits
from surgewatch.sources import runs

SCHEMA = "ip string, visit_start timestamp, visit_end timestamp, requests bigint, batch_id bigint"


class VisitSink:
    """``foreachBatch`` callback that adds the visits of each batch as a run.

    A batch writes only its own visits. Those that touch earlier ones are joined
    when runs are merged, and when the table is read, so a record may be late by
    any time. Only runs of finished batches are merged, which lets a batch that
    runs again replace what it had written.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stale = runs.runs_with(spark, self.path, SCHEMA, F.col("batch_id") == batch_id)
        if not stale:
            runs.merge_runs(spark, self.path, SCHEMA, lambda rows: join_visits(rows).withColumn("batch_id", F.lit(None).cast("bigint")))
        rows = ev.with_event_time(ev.filter_static_assets(ev.decode_events(batch, fields=("ip", "timestamp_iso", "url"))))
        runs.add_run(client_visits(rows).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")), self.path, replaces=stale)


def keep_visits(records: DataFrame, path: str, checkpoint: str, trigger: str | None = "5 seconds"):
    """Keep the visits at ``path`` current from a stream of topic records; returns the running query."""
    writer = records.writeStream.foreachBatch(VisitSink(path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """One row per visit."""
    return join_visits(runs.read_runs(spark, path, SCHEMA))
