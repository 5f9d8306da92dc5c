"""The window-metrics store: a changelog table written by streaming jobs and a
compacted table keyed by stream and window end.

The changelog is a table of runs (see ``runs``). A micro-batch is written as one
run. If it is delivered again after a failure, the new rows take the place of the
old ones, whether these were merged meanwhile or not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from surgewatch.operators.metrics import clean_metrics
from surgewatch.schema import COMPACTED_SCHEMA, METRICS_SCHEMA
from surgewatch.sources import runs

# Stored with each row: which delivery of its batch it belongs to.
STORED_SCHEMA = "stream string, window_start string, window_end string, count string, batch_id bigint, delivery string"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _latest(rows: DataFrame) -> DataFrame:
    """Rows of each batch's last delivery."""
    last = rows.groupBy("stream", "batch_id").agg(F.max("delivery").alias("delivery"))
    return rows.join(last, ["stream", "batch_id", "delivery"], "left_semi")


def read_window_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The changelog as stored (``count`` as text); a missing store gives an
    empty table with the fixed five-column schema. ``path`` may also be a plain
    Parquet table of these columns."""
    if runs.is_run_table(spark, path):
        return _latest(runs.read_runs(spark, path, STORED_SCHEMA)).select(*METRICS_SCHEMA.names)
    if not _exists(spark, path):
        return spark.createDataFrame([], METRICS_SCHEMA)
    return spark.read.schema(METRICS_SCHEMA).parquet(path).select(*METRICS_SCHEMA.names)


def create_metrics_table(spark: SparkSession, path: str) -> None:
    """Create an empty changelog at ``path`` unless one exists."""
    if not runs.is_run_table(spark, path):
        runs.add_run(spark.createDataFrame([], STORED_SCHEMA), path)


def reset_metrics_table(spark: SparkSession, path: str) -> None:
    """Replace the changelog's contents with nothing; a reader that has begun is not disturbed."""
    runs.add_run(spark.createDataFrame([], STORED_SCHEMA), path, replaces=set(runs.live_runs(spark, path)))


def append_batches(batches: DataFrame, path: str) -> int:
    """Write whole batches of changelog rows, with ``stream`` and ``batch_id``, and
    return the number of rows. Earlier deliveries of these batches no longer count."""
    seen = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    live = runs.live_runs(batches.sparkSession, path)
    # Deliveries are numbered by the runs before them, so a later one sorts last.
    delivery = f"{int(live[-1].split('-')[1]) + 1 if live else 0:012d}"
    rows = batches.select(*[F.col(f.name).cast(f.dataType) for f in METRICS_SCHEMA], F.lit(delivery).alias("delivery"))
    name = runs.add_run(rows.observe(seen, F.count(F.lit(1)).alias("n")), path)
    written = int(seen.get.get("n", 0))
    if not written:
        runs.remove_run(batches.sparkSession, path, name)
    return written


def append_batch(batch: DataFrame, path: str, batch_id: int, stream: str) -> int:
    """Write one micro-batch's changed windows (``window_start``, ``window_end`` as
    text, and ``count``) and return the number of rows; none leave nothing behind."""
    rows = batch.withColumn("stream", F.lit(stream)).withColumn("batch_id", F.lit(int(batch_id)))
    return append_batches(rows, path)


def merge_batches(spark: SparkSession, path: str) -> int:
    """Merge old batches where enough have come together, so that the number of
    files doesn't grow with that of batches. Returns the number of merges."""
    return runs.merge_runs(spark, path, STORED_SCHEMA, _latest)


def _part(stream: Column) -> Column:
    """Name of the folder that holds a stream's compacted windows."""
    return F.lower(F.hex(F.xxhash64(stream)))


def merge_compacted(spark: SparkSession, log: DataFrame, table: str) -> DataFrame:
    """Upsert changelog rows into a compacted table keyed by (stream, window_end),
    keeping the larger of stored and incoming counts.

    The table is partitioned by a hash of the stream name, which may be empty or
    hold any character, and only the partitions of the streams present in the
    incoming rows are rewritten (dynamic partition overwrite). The merged rows
    are checkpointed to the shared work folder first, so the table is never
    read and overwritten by the same plan. Merging the same rows again, or in
    another order or split, leaves the same table.
    """
    incoming = clean_metrics(log).groupBy("stream", "window_end").agg(F.max("count").alias("count"))
    if _exists(spark, table):
        stored = read_compacted(spark, table)
        touched = incoming.select(_part(F.col("stream")).alias("part")).distinct()
        stored = stored.join(touched, _part(stored["stream"]) == touched["part"], "left_semi")
        incoming = incoming.unionByName(stored).groupBy("stream", "window_end").agg(F.max("count").alias("count"))
    merged = incoming.checkpoint(eager=True)
    (
        merged.withColumn("part", _part(F.col("stream"))).repartition("part", F.substring("window_end", 1, 10))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(table)
    )
    return read_compacted(spark, table)


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    if not _exists(spark, table):
        return spark.createDataFrame([], COMPACTED_SCHEMA)
    return spark.read.schema(COMPACTED_SCHEMA).parquet(table).select(*COMPACTED_SCHEMA.names)
