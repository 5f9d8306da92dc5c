"""Keep the live alert status current after every metrics write.

The alert rule reads only the newest windows of each stream. A window that is
not among the newest N after batch ``b - 1`` cannot be among them after ``b``
(the newer ones persist), so the sink keeps a snapshot of the newest windows
per stream and folds each batch's rows into it: the update costs the batch's
size, not the changelog's. The snapshot and the status are written to one folder per batch
id, replaced on a retry, so a retried batch replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import TUNED, Preset
from surgewatch.operators import metrics as M
from surgewatch.operators.windows import flatten_windows
from surgewatch.sources import metrics_store as store


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


class LiveAlertSink:
    """``foreachBatch`` callback: append the batch to the metrics changelog,
    then update the newest-windows snapshot and the alert status. A batch
    that writes no metrics leaves both unchanged."""

    def __init__(self, metrics_path: str, alerts_path: str, preset: Preset = TUNED, stream: str = "detector"):
        self.metrics_path = metrics_path
        self.recent_path = f"{alerts_path}/recent"
        self.status_path = f"{alerts_path}/status"
        self.preset = preset
        self.stream = stream

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = flatten_windows(batch).persist()
        try:
            if store.append_batch(rows, self.metrics_path, batch_id, self.stream) == 0:
                return
            fresh = rows.select(F.lit(self.stream).alias("stream"), "window_end", "count")
            earlier = [b for b in _batch_ids(spark, self.recent_path) if b < batch_id]
            if earlier:
                prev = spark.read.parquet(f"{self.recent_path}/batch_id={earlier[-1]}")
                fresh = fresh.unionByName(prev.select("stream", "window_end", "count"))
            recent = M.newest_windows(
                fresh.groupBy("stream", "window_end").agg(F.max("count").alias("count")), self.preset.windows_kept
            ).drop("age")
            _write(recent, self.recent_path, batch_id)
            written = spark.read.parquet(f"{self.recent_path}/batch_id={int(batch_id)}")
            _write(M.alert_status(written, self.preset), self.status_path, batch_id)
            store.merge_batches(spark, self.metrics_path)
        finally:
            rows.unpersist()


def read_alert_status(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.parquet(f"{alerts_path}/status")
