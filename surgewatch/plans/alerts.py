"""Jobs over the window-metrics changelog: cleaning, compaction and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import TUNED, materialize, new_work_dir, presets_from_table, table_path, use_utc
from surgewatch.operators import metrics as M
from surgewatch.operators.events import union_events
from surgewatch.sources import files
from surgewatch.sources import metrics_store as store


# Stored changelogs are delivered again in about this many steps.
DELIVERIES = 40


def metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return store.read_window_metrics(spark, table_path(data_dir, "metrics_log"))


def _compacted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted changelog, stored for plans that read it several times."""
    return materialize(M.compact_metrics(metrics_log(spark, data_dir)), "compacted")


def _batches_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog's counts per batch, stored for plans that read them several times."""
    return materialize(M.batch_counts(metrics_log(spark, data_dir)), "batch-counts")


def read_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog as stored; a missing store gives an empty table."""
    return metrics_log(spark, data_dir)


def clean_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts coerced to integers, unreadable window ends dropped."""
    return M.clean_metrics(metrics_log(spark, data_dir))


def compact_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stream and window end with the largest running count."""
    return M.compact_metrics(metrics_log(spark, data_dir))


def merge_compacted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog upserted into a new compacted table, read back."""
    table = new_work_dir(spark, "compacted") + "/table"
    return store.merge_compacted(spark, metrics_log(spark, data_dir), table)


def merge_metrics_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog delivered again, some batches at a time, to a table that merges
    old ones meanwhile. At the end each stream's first batch is retried with counts of 0."""
    log = metrics_log(spark, data_dir)
    path = new_work_dir(spark, "merged-metrics")
    last = log.agg(F.max("batch_id")).first()[0]
    step = -(-((last or 0) + 1) // DELIVERIES)
    for first in range(0, (last or 0) + 1, step):
        store.append_batches(log.where(F.col("batch_id").between(first, first + step - 1)), path)
        store.merge_batches(spark, path)
    lowest = log.groupBy("stream").agg(F.min("batch_id").alias("batch_id"))
    store.append_batches(log.join(lowest, ["stream", "batch_id"], "left_semi").withColumn("count", F.lit("0")), path)
    return store.read_window_metrics(spark, path)


def threshold_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted windows whose count is above the threshold."""
    compacted = M.compact_metrics(metrics_log(spark, data_dir))
    return compacted.where(F.col("count") > F.lit(TUNED.threshold))


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream, the peak of the kept windows and whether traffic is quiet."""
    return M.traffic_summary(M.compact_metrics(metrics_log(spark, data_dir)))


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream, the newest 40 windows, ranked oldest first."""
    return M.latest_windows(M.compact_metrics(metrics_log(spark, data_dir)), TUNED.windows_kept)


def window_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored window's count minus the previous stored window's."""
    return M.window_deltas(_compacted_once(spark, data_dir))


def recent_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored window's peak over itself and the two windows before."""
    return M.recent_peaks(_compacted_once(spark, data_dir), TUNED.alert_lookback)


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert view's chart feed per stream."""
    return M.dashboard_series(M.compact_metrics(metrics_log(spark, data_dir)))


def alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live alert view per stream."""
    return M.alert_status(M.compact_metrics(metrics_log(spark, data_dir)), TUNED)


def alert_status_by_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live alert rule per stream under each preset."""
    compacted = M.compact_metrics(metrics_log(spark, data_dir))
    presets = presets_from_table(files.read_table(spark, data_dir, "presets"))
    parts = [
        M.alert_status(compacted, p).select(F.lit(p.name).alias("preset"), "*").drop("threshold")
        for p in presets
    ]
    return union_events(*parts)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert state of every stream as of each of its batches."""
    return M.alert_history(_batches_once(spark, data_dir), TUNED)


def missed_burst_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams whose compacted counts show a burst the live rule never raised."""
    return M.missed_bursts(_batches_once(spark, data_dir), TUNED)


# DuckDB statements stating what the metrics queries return, over the tables
# registered as views by name. They are used as independent checks.
_CLEAN_METRICS_CTE = """
clean AS (
  SELECT stream, window_start, window_end,
    COALESCE(CAST(trunc(TRY_CAST(trim("count") AS DECIMAL(38,6))) AS BIGINT), 0) AS "count",
    batch_id
  FROM metrics_log
  WHERE try_strptime(window_end, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
compacted AS (SELECT stream, window_end, max("count") AS "count" FROM clean GROUP BY stream, window_end)
"""

CLEAN_WINDOW_METRICS_SQL = "WITH " + _CLEAN_METRICS_CTE + "SELECT * FROM clean"
COMPACT_WINDOW_METRICS_SQL = "WITH " + _CLEAN_METRICS_CTE + "SELECT * FROM compacted"
THRESHOLD_ANOMALIES_SQL = "WITH " + _CLEAN_METRICS_CTE + 'SELECT * FROM compacted WHERE "count" > 300'
WINDOW_DELTAS_SQL = "WITH " + _CLEAN_METRICS_CTE + """
SELECT stream, window_end, "count",
  "count" - COALESCE(lag("count") OVER (PARTITION BY stream ORDER BY window_end), 0) AS delta
FROM compacted"""
RECENT_PEAKS_SQL = "WITH " + _CLEAN_METRICS_CTE + """
SELECT stream, window_end, "count",
  max("count") OVER (PARTITION BY stream ORDER BY window_end ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS recent_peak
FROM compacted"""
_KEPT_CTE = _CLEAN_METRICS_CTE + """,
kept AS (
  SELECT *, row_number() OVER (PARTITION BY stream ORDER BY window_end DESC) AS age
  FROM compacted QUALIFY age <= 40)
"""
LATEST_WINDOWS_SQL = "WITH " + _KEPT_CTE + """
SELECT stream, window_end, "count",
  CAST(row_number() OVER (PARTITION BY stream ORDER BY window_end) AS INTEGER) AS "rank"
FROM kept"""
TRAFFIC_SUMMARY_SQL = "WITH " + _KEPT_CTE + """
SELECT stream, max("count") AS peak, max("count") < 60 AS quiet FROM kept GROUP BY stream"""
ALERT_STATUS_SQL = "WITH " + _KEPT_CTE + """
SELECT stream,
  max(CASE WHEN age = 1 THEN window_end END) AS latest_window_end,
  max(CASE WHEN age = 1 THEN "count" END) AS latest_count,
  max(CASE WHEN age = 1 THEN "count" END) - COALESCE(max(CASE WHEN age = 2 THEN "count" END), 0) AS delta,
  max(CASE WHEN age <= 3 THEN "count" END) AS recent_peak,
  300 AS threshold,
  max(CASE WHEN age <= 3 THEN "count" END) > 300 AS is_alert
FROM kept GROUP BY stream"""
READ_WINDOW_METRICS_SQL = "SELECT stream, window_start, window_end, \"count\", batch_id FROM metrics_log"


def alert_history_by_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert state of every stream as of each batch under each preset."""
    log = _batches_once(spark, data_dir)
    presets = presets_from_table(files.read_table(spark, data_dir, "presets"))
    parts = [M.alert_history(log, p).select(F.lit(p.name).alias("preset"), "*") for p in presets]
    return union_events(*parts)

DASHBOARD_SERIES_SQL = "WITH " + _KEPT_CTE + """,
series AS (
  SELECT stream, window_end, "count",
    "count" - COALESCE(lag("count") OVER (PARTITION BY stream ORDER BY window_end), 0) AS delta,
    max("count") OVER (PARTITION BY stream ORDER BY window_end ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS recent_peak
  FROM kept)
SELECT stream, window_end, "count", delta, recent_peak, recent_peak > 300 AS above FROM series"""
MERGE_COMPACTED_METRICS_SQL = COMPACT_WINDOW_METRICS_SQL
ALERT_STATUS_BY_PRESET_SQL = "WITH " + _CLEAN_METRICS_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY stream ORDER BY window_end DESC) AS age FROM compacted),
evaluated AS (
  SELECT p.preset, r.stream, p.threshold,
    max(CASE WHEN age = 1 THEN window_end END) AS latest_window_end,
    max(CASE WHEN age = 1 THEN "count" END) AS latest_count,
    max(CASE WHEN age = 2 AND age <= p.windows_kept THEN "count" END) AS prev,
    max(CASE WHEN age <= p.alert_lookback AND age <= p.windows_kept THEN "count" END) AS recent_peak
  FROM ranked r CROSS JOIN presets p
  GROUP BY p.preset, r.stream, p.threshold)
SELECT preset, stream, latest_window_end, latest_count, latest_count - COALESCE(prev, 0) AS delta,
       recent_peak, recent_peak > threshold AS is_alert
FROM evaluated"""

# The alert rule as of every batch, stated by brute force: each batch joined
# with all rows of its stream up to it.
_AS_OF_CTE = _CLEAN_METRICS_CTE + """,
batches AS (SELECT DISTINCT stream, batch_id FROM metrics_log),
as_of AS (
  SELECT b.stream, b.batch_id AS as_of, c.window_end, max(c."count") AS "count"
  FROM batches b JOIN clean c ON c.stream = b.stream AND c.batch_id <= b.batch_id
  GROUP BY b.stream, b.batch_id, c.window_end),
aged AS (SELECT *, row_number() OVER (PARTITION BY stream, as_of ORDER BY window_end DESC) AS age FROM as_of)
"""


def _history_sql(keep: str, lookback: str, threshold: str, extra_from: str = "", keys: str = "") -> str:
    return f"""
SELECT {keys}stream, as_of AS batch_id,
  max(CASE WHEN age = 1 THEN window_end END) AS latest_window_end,
  max(CASE WHEN age = 1 THEN "count" END) AS latest_count,
  max(CASE WHEN age = 1 THEN "count" END) - COALESCE(max(CASE WHEN age = 2 AND age <= {keep} THEN "count" END), 0) AS delta,
  max(CASE WHEN age <= {lookback} AND age <= {keep} THEN "count" END) AS recent_peak,
  max(CASE WHEN age <= {lookback} AND age <= {keep} THEN "count" END) > {threshold} AS is_alert
FROM aged{extra_from}
GROUP BY {keys}stream, as_of{", " + threshold if extra_from else ""}"""


ALERT_HISTORY_SQL = "WITH " + _AS_OF_CTE + _history_sql("40", "3", "300")
ALERT_HISTORY_BY_PRESET_SQL = "WITH " + _AS_OF_CTE + _history_sql(
    "p.windows_kept", "p.alert_lookback", "p.threshold", " CROSS JOIN presets p", "p.preset, "
).replace("GROUP BY p.preset, stream, as_of", "GROUP BY p.preset, p.windows_kept, p.alert_lookback, stream, as_of")
MISSED_BURST_AUDIT_SQL = "WITH " + _AS_OF_CTE + """,
history AS (""" + _history_sql("40", "3", "300") + """),
bursts AS (SELECT stream, count(*) FILTER (WHERE "count" > 300) AS burst_windows FROM compacted GROUP BY stream),
alerting AS (SELECT stream, count(*) FILTER (WHERE is_alert) AS alert_batches FROM history GROUP BY stream)
SELECT b.stream, b.burst_windows, COALESCE(a.alert_batches, 0) AS alert_batches,
       b.burst_windows > 0 AND COALESCE(a.alert_batches, 0) = 0 AS missed
FROM bursts b LEFT JOIN alerting a USING (stream)"""
