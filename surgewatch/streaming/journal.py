"""A lasting journal of a live run: one entry per micro-batch.

Spark keeps only the latest progress reports of a query, and none of them
survives it. Here the entry is made from the batch itself and stored before Spark
commits the batch. So no entry can be lost, and a batch that runs again after a
failure repeats its entry, which counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from surgewatch.config import STATIC_SUFFIXES, duration_micros
from surgewatch.functions.pinning import pinned
from surgewatch.functions.timefmt import event_time
from surgewatch.operators.events import decoded, not_static
from surgewatch.sources import runs

ENTRY_SCHEMA = "first_arrival timestamp, records bigint, kept bigint, max_event_time timestamp"
JOURNAL_SCHEMA = f"batch_id bigint, {ENTRY_SCHEMA}"


def _task_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for all records of a task, whose columns are arrival and event time."""
    first = latest = None
    records = kept = 0
    for batch in batches:
        arrival, time = batch.columns
        records += len(time)
        kept += len(time) - time.null_count
        first = min((t for t in (first, pc.min(arrival).as_py()) if t is not None), default=None)
        latest = max((t for t in (latest, pc.max(time).as_py()) if t is not None), default=None)
    if records:
        stamp = pa.timestamp("us", tz="UTC")
        yield pa.RecordBatch.from_arrays(
            [pa.array([first], stamp), pa.array([records]), pa.array([kept]), pa.array([latest], stamp)],
            ["first_arrival", "records", "kept", "max_event_time"])


def with_entries(counts: DataFrame, records: DataFrame, suffixes=STATIC_SUFFIXES) -> DataFrame:
    """Add to a stream of counts what the journal needs of the topic records behind
    them: a row per task, however many records it read."""
    rows = records.select("timestamp", pinned(decoded(F.col("value"), ["timestamp_iso", "url"])).alias("event"))
    time = F.when(not_static(F.col("event.url"), suffixes), event_time(F.col("event.timestamp_iso")))
    entries = rows.select("timestamp", time.alias("event_time")).mapInArrow(_task_entries, ENTRY_SCHEMA)
    return counts.unionByName(entries, allowMissingColumns=True)


class JournalSink:
    """``foreachBatch`` callback for a stream made by ``with_entries``: hands the
    counts to ``sink`` and enters the batch in the journal at ``path``.

    The entry is observed while ``sink`` writes the counts, so the batch is computed
    once. ``sink`` must write every batch, even an empty one.
    """

    def __init__(self, sink, path: str):
        self.sink = sink
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        entry = Observation(f"entry-{uuid.uuid4().hex[:8]}")
        seen = batch.observe(
            entry, F.unix_micros(F.min("first_arrival")).alias("first"), F.sum("records").alias("records"), F.sum("kept").alias("kept"),
            F.unix_micros(F.max("max_event_time")).alias("latest"))
        self.sink(seen.where("records is null").select("window_start", "window_end", "count"), batch_id)
        if entry.get.get("records"):
            self._enter(batch.sparkSession, batch_id, **entry.get)

    def _enter(self, spark: SparkSession, batch_id: int, records: int, kept: int, first: int | None = None, latest: int | None = None) -> None:
        times = [F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, latest)]
        row = spark.range(1, numPartitions=1).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), times[0].alias("first_arrival"), F.lit(records).cast("bigint").alias("records"),
            F.lit(kept).cast("bigint").alias("kept"), times[1].alias("max_event_time"))
        runs.add_run(row, self.path)
        if batch_id % runs.MERGE_AT == 0:
            runs.merge_runs(spark, self.path, JOURNAL_SCHEMA, _once)


def _once(entries: DataFrame) -> DataFrame:
    return entries.dropDuplicates(["batch_id"])


def read_journal(spark: SparkSession, path: str, delay: str = "30 seconds") -> DataFrame:
    """The journal: one row per micro-batch that had input, with the ``watermark``
    that was in force, which is the latest event time of all batches before it minus
    ``delay``. Null where no earlier batch had a kept record."""
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    bound = F.timestamp_micros(F.unix_micros(F.max("max_event_time").over(earlier)) - F.lit(duration_micros(delay)))
    return _once(runs.read_runs(spark, path, JOURNAL_SCHEMA)).withColumn("watermark", bound)
