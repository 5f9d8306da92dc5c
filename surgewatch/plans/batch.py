"""Batch burst detection over stored event records and archived topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import TUNED, Preset, duration_micros, materialize, presets_from_table, table_path, use_utc
from surgewatch.operators import events as ev
from surgewatch.operators import windows as win
from surgewatch.schema import EVENT_FIELDS
from surgewatch.sources import files, topic

# Planted burst used to backtest the threshold on real history.
BACKTEST_AT = "2026-06-01 12:00:00"
BACKTEST_ROWS = 500


# Fields a traffic count reads from each record.
COUNTED_FIELDS = ("timestamp_iso", "url")


def timed_event_lines(spark: SparkSession, data_dir: str, fields: tuple = COUNTED_FIELDS) -> DataFrame:
    """Landed event records with their event time (null when unreadable)."""
    use_utc(spark)
    df = files.read_event_lines(spark, table_path(data_dir, "event_lines"), fields=fields)
    return ev.with_event_time(df)


def timed_topic_events(spark: SparkSession, data_dir: str, fields: tuple = COUNTED_FIELDS) -> DataFrame:
    """Archived topic records decoded and timed, duplicates included."""
    use_utc(spark)
    raw = topic.read_topic_archive(spark, table_path(data_dir, "topic_records"))
    return ev.with_event_time(topic.decode_topic(raw, fields=fields))


def event_series(df: DataFrame, preset: Preset = TUNED) -> DataFrame:
    """Sliding-window counts of the non-static requests of timed events."""
    kept = ev.filter_static_assets(df, preset.static_suffixes)
    return win.sliding_window_counts(kept, preset.window_duration, preset.slide_duration)


def detect_bursts(df: DataFrame, preset: Preset = TUNED, burst: dict | None = None) -> DataFrame:
    """Windows of event records whose count is above the preset's threshold.

    ``df`` holds event records (at least ``url`` and ``timestamp_iso``, or an
    ``event_time``). ``burst``, when given as ``{"at": ..., "n": ...,
    "fields": {...}}``, plants that many identical requests first, to backtest
    the threshold on real history.
    """
    if burst is not None:
        base = df.drop("event_time") if "timestamp_iso" in df.columns else df
        df = ev.inject_burst(base, burst["at"], burst.get("n", preset.burst_size), burst.get("fields"))
    if "event_time" not in df.columns:
        df = ev.with_event_time(df)
    return win.flatten_windows(win.threshold_anomalies(event_series(df, preset), preset.threshold))


def detect_bursts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of stored event records above the threshold (10 s windows
    sliding by 2 s, threshold 300, static assets dropped)."""
    return detect_bursts(timed_event_lines(spark, data_dir))


def backtest_burst_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history plus a planted burst of 500 identical sign-in requests
    at noon; reports the windows above the threshold."""
    use_utc(spark)
    lines = files.read_event_lines(spark, table_path(data_dir, "event_lines"), fields=COUNTED_FIELDS).drop("line_id")
    return detect_bursts(lines, burst={"at": BACKTEST_AT, "n": BACKTEST_ROWS})


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s windows sliding by 2 s over the archived topic, read in batch."""
    return event_series(timed_topic_events(spark, data_dir))


def tumbling_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute tumbling windows (slide equal to size) over the archived topic."""
    kept = ev.filter_static_assets(timed_topic_events(spark, data_dir))
    return win.sliding_window_counts(kept, "1 minute", "1 minute")


def first_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 earliest windows of stored history, as the batch report shows them."""
    series = event_series(timed_event_lines(spark, data_dir))
    return win.flatten_windows(win.first_windows(series, 20))


def flatten_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole window series of stored history with bounds as text."""
    return win.flatten_windows(event_series(timed_event_lines(spark, data_dir)))


def window_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of window counts, to size an alert threshold."""
    return win.window_count_quantiles(event_series(timed_event_lines(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many windows of stored history each candidate threshold flags."""
    return win.threshold_sweep(event_series(timed_event_lines(spark, data_dir)))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous windows of stored history grouped into burst episodes."""
    return win.anomaly_episodes(event_series(timed_event_lines(spark, data_dir)), TUNED.threshold)


def backtest_burst_drills(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each planned drill alone: the peak of the five windows containing
    its instant after adding its rows, and whether the detector flags it.

    The drill's rows add ``n`` to each window containing ``at`` (when its URL
    is traffic), so only the five affected windows of the history series are
    looked up: an equi-join on window start, no re-count per drill.
    """
    series = event_series(timed_event_lines(spark, data_dir))
    drills = files.read_table(spark, data_dir, "burst_drills")
    added = F.when(ev.not_static(F.col("url"), TUNED.static_suffixes), F.col("n")).otherwise(0)
    return drill_verdicts(drills, series, added=added).drop("at")


def drill_verdicts(drills: DataFrame, series: DataFrame, preset: Preset = TUNED, added: Column | None = None) -> DataFrame:
    """Each drill's ``peak`` among the windows that contain its instant, 0 where
    there are none, and whether that exceeds the threshold.

    ``series`` has ``window_start`` (a timestamp) and ``count``; ``added`` is what
    the drill itself adds to each window if the series does not hold it yet.
    """
    size_us, slide_us = duration_micros(preset.window_duration), duration_micros(preset.slide_duration)
    pane = F.floor(F.unix_micros(F.col("at")) / F.lit(slide_us))
    touched = drills.select(
        "drill_id", "at", "n", (F.lit(0) if added is None else added).alias("added"),
        F.explode(F.sequence(pane - (size_us // slide_us - 1), pane)).alias("first_pane"),
    ).withColumn("window_start", F.timestamp_micros(F.col("first_pane") * F.lit(slide_us)))
    joined = touched.join(series.select("window_start", "count"), "window_start", "left")
    peak = joined.groupBy("drill_id", "at", "n").agg(
        F.max(F.coalesce(F.col("count"), F.lit(0)) + F.col("added")).cast("bigint").alias("peak")
    )
    return peak.select(
        "drill_id", "at", F.col("n").cast("int").alias("n"), "peak",
        (F.col("peak") > F.lit(preset.threshold)).alias("detected"),
    )


def detect_bursts_by_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch detector under each preset's window, slide, suffixes and threshold.

    The records are decoded once into a narrow table (URL and event time) in
    the shared work area, which every preset then reads.
    """
    presets = presets_from_table(files.read_table(spark, data_dir, "presets"))
    events = materialize(timed_event_lines(spark, data_dir).select("url", "event_time"), "timed-events")
    parts = [
        detect_bursts(events, p).select(F.lit(p.name).alias("preset"), "window_start", "window_end", "count")
        for p in presets
    ]
    return ev.union_events(*parts)


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of source event records before any burst or filter."""
    return files.read_table(spark, data_dir, "event_lines").agg(F.count(F.lit(1)).alias("records"))


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON-lines records as the seven typed fields (declared schema)."""
    return files.read_event_lines(spark, table_path(data_dir, "event_lines"))


def decode_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic message bytes decoded into the seven event fields."""
    raw = topic.read_topic_archive(spark, table_path(data_dir, "topic_records"))
    return topic.decode_topic(raw, keep=("partition", "offset"))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's event time from its ISO timestamp text."""
    return timed_event_lines(spark, data_dir, ("timestamp_iso",)).select("line_id", "timestamp_iso", "event_time")


def filter_static_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records left after dropping static images and rows without a URL."""
    return ev.filter_static_assets(read_event_lines(spark, data_dir)).select("line_id", "url")


def union_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records from landed files and from the topic, matched by name."""
    landed = read_event_lines(spark, data_dir).select(*EVENT_FIELDS)
    streamed = decode_event_payloads(spark, data_dir).select(*EVENT_FIELDS)
    return ev.union_events(landed, streamed)


def inject_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records plus every planned drill's identical requests."""
    landed = read_event_lines(spark, data_dir).select(F.lit(None).cast("bigint").alias("drill_id"), *EVENT_FIELDS)
    drills = ev.drill_rows(files.read_table(spark, data_dir, "burst_drills")).select("drill_id", *EVENT_FIELDS)
    return ev.union_events(landed, drills)


def encode_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records encoded as one JSON text value each, the payload format."""
    return ev.encode_events(read_event_lines(spark, data_dir), keep=["line_id"])


def encode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records as keyless UTF-8 JSON messages for the event topic."""
    return topic.encode_topic_messages(read_event_lines(spark, data_dir), keep=["line_id"])


def read_topic_events_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived topic's records as a batch read (all seven columns)."""
    return topic.read_topic_archive(spark, table_path(data_dir, "topic_records"))


# DuckDB statements stating what the batch queries return, over the tables
# registered as views by name. A text field counts only when it is a JSON
# string; times without a zone are UTC.
_TIMED_EVENTS_CTE = """
objects AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM event_lines),
timed AS (
  SELECT CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS url,
         CASE WHEN json_type(j, '$.timestamp_iso') = 'VARCHAR'
              THEN TRY_CAST(trim(json_extract_string(j, '$.timestamp_iso')) AS TIMESTAMPTZ) END AS event_time
  FROM objects),
kept AS (
  SELECT event_time FROM timed
  WHERE url IS NOT NULL AND NOT suffix(url, '.png') AND NOT suffix(url, '.jpg') AND event_time IS NOT NULL),
series AS (
  SELECT (epoch_us(event_time) // 2000000 - k) * 2 AS s, count(*) AS n
  FROM kept, range(5) r(k) GROUP BY 1)
"""

EVENT_COUNT_SQL = "SELECT count(*) AS records FROM event_lines"
FLATTEN_WINDOW_COUNTS_SQL = "WITH " + _TIMED_EVENTS_CTE + """
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((s + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       n AS "count"
FROM series"""
DETECT_BURSTS_BATCH_SQL = FLATTEN_WINDOW_COUNTS_SQL + "\nWHERE n > 300"
FIRST_WINDOWS_SQL = FLATTEN_WINDOW_COUNTS_SQL + "\nORDER BY s LIMIT 20"
THRESHOLD_SWEEP_SQL = "WITH " + _TIMED_EVENTS_CTE + """
SELECT CAST(t.threshold AS INTEGER) AS threshold,
       (SELECT count(*) FROM series WHERE n > t.threshold) AS windows_above,
       (SELECT COALESCE(max(n), 0) FROM series) AS peak
FROM (VALUES (50), (100), (200), (300), (500), (1000)) t(threshold)"""

_TOPIC_TIMED_CTE = """
objects AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT TRY(decode(value)) AS t FROM topic_records WHERE topic = 'access-events')),
timed AS (
  SELECT CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS url,
         CASE WHEN json_type(j, '$.timestamp_iso') = 'VARCHAR'
              THEN TRY_CAST(trim(json_extract_string(j, '$.timestamp_iso')) AS TIMESTAMPTZ) END AS event_time
  FROM objects),
kept AS (
  SELECT event_time FROM timed
  WHERE url IS NOT NULL AND NOT suffix(url, '.png') AND NOT suffix(url, '.jpg') AND event_time IS NOT NULL)
"""
SLIDING_WINDOW_COUNTS_SQL = "WITH " + _TOPIC_TIMED_CTE + """,
series AS (SELECT (epoch_us(event_time) // 2000000 - k) * 2 AS s, count(*) AS n FROM kept, range(5) r(k) GROUP BY 1)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 10) * 1000000) AS window_end, n AS "count"
FROM series"""
TUMBLING_WINDOW_COUNTS_SQL = "WITH " + _TOPIC_TIMED_CTE + """,
series AS (SELECT epoch_us(event_time) // 60000000 AS m, count(*) AS n FROM kept GROUP BY 1)
SELECT make_timestamp(m * 60000000) AS window_start, make_timestamp((m + 1) * 60000000) AS window_end, n AS "count"
FROM series"""

BACKTEST_BURST_BATCH_SQL = "WITH " + _TIMED_EVENTS_CTE.replace(
    "  WHERE url IS NOT NULL AND NOT suffix(url, '.png') AND NOT suffix(url, '.jpg') AND event_time IS NOT NULL),",
    "  WHERE url IS NOT NULL AND NOT suffix(url, '.png') AND NOT suffix(url, '.jpg') AND event_time IS NOT NULL\n"
    f"  UNION ALL SELECT TIMESTAMPTZ '{BACKTEST_AT}+00' FROM range({BACKTEST_ROWS})),",
) + """
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((s + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       n AS "count"
FROM series WHERE n > 300"""
ANOMALY_EPISODES_SQL = "WITH " + _TIMED_EVENTS_CTE + """,
hot AS (SELECT s, s + 10 AS e, n FROM series WHERE n > 300),
marked AS (
  SELECT *, CASE WHEN max(e) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= s
                 THEN 0 ELSE 1 END AS opens
  FROM hot),
grouped AS (SELECT *, sum(opens) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM marked)
SELECT strftime(make_timestamp(min(s) * 1000000), '%Y-%m-%d %H:%M:%S') AS episode_start,
       strftime(make_timestamp(max(e) * 1000000), '%Y-%m-%d %H:%M:%S') AS episode_end,
       count(*) AS windows, max(n) AS peak
FROM grouped GROUP BY episode"""


def _decode_sql(json_expr: str) -> str:
    """DuckDB select list reading the seven event fields from JSON text."""
    text = [
        f"CASE WHEN json_type({json_expr}, '$.{f}') = 'VARCHAR' THEN json_extract_string({json_expr}, '$.{f}') END AS {f}"
        for f in ("ip", "timestamp_iso", "original_time", "method", "url")
    ]
    status = (
        f"CASE WHEN json_type({json_expr}, '$.status') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract({json_expr}, '$.status') AS INTEGER) END AS status"
    )
    delta = (
        f"CASE WHEN json_type({json_expr}, '$.delta_t') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract({json_expr}, '$.delta_t') AS DOUBLE) END AS delta_t"
    )
    return ",\n  ".join([*text, status, delta])


READ_EVENT_LINES_SQL = f"""
WITH src AS (
  SELECT line_id, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM event_lines)
SELECT line_id,
  {_decode_sql("j")}
FROM src"""
DECODE_EVENT_PAYLOADS_SQL = f"""
WITH src AS (
  SELECT "partition", "offset", CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT "partition", "offset", TRY(decode(value)) AS t FROM topic_records WHERE topic = 'access-events'))
SELECT "partition", "offset",
  {_decode_sql("j")}
FROM src"""
UNION_EVENT_SOURCES_SQL = f"""
SELECT ip, timestamp_iso, original_time, method, url, status, delta_t FROM ({READ_EVENT_LINES_SQL})
UNION ALL
SELECT ip, timestamp_iso, original_time, method, url, status, delta_t FROM ({DECODE_EVENT_PAYLOADS_SQL})"""
EVENT_TIMES_SQL = f"""
SELECT line_id, timestamp_iso, CAST(TRY_CAST(trim(timestamp_iso) AS TIMESTAMPTZ) AS TIMESTAMP) AS event_time
FROM ({READ_EVENT_LINES_SQL})"""
FILTER_STATIC_ASSETS_SQL = f"""
SELECT line_id, url FROM ({READ_EVENT_LINES_SQL})
WHERE url IS NOT NULL AND NOT suffix(url, '.png') AND NOT suffix(url, '.jpg')"""
WRITE_EVENT_LINES_SQL = f"""
SELECT ip, timestamp_iso, original_time, method, url, status, delta_t FROM ({READ_EVENT_LINES_SQL})"""
INJECT_BURST_SQL = f"""
SELECT CAST(NULL AS BIGINT) AS drill_id, ip, timestamp_iso, original_time, method, url, status, delta_t
FROM ({READ_EVENT_LINES_SQL})
UNION ALL
SELECT drill_id, ip, strftime("at", '%Y-%m-%d %H:%M:%S.%f') AS timestamp_iso, CAST(NULL AS VARCHAR) AS original_time,
       method, url, status, CAST(NULL AS DOUBLE) AS delta_t
FROM (SELECT *, unnest(range(n)) AS k FROM burst_drills)"""
BACKTEST_BURST_DRILLS_SQL = "WITH " + _TIMED_EVENTS_CTE + """,
d AS (SELECT drill_id, n AS rows_added, url AS drill_url, epoch_us("at") // 2000000 AS p FROM burst_drills),
touched AS (
  SELECT drill_id, rows_added, (p - k) * 2 AS s,
    CASE WHEN drill_url IS NOT NULL AND NOT suffix(drill_url, '.png') AND NOT suffix(drill_url, '.jpg')
         THEN rows_added ELSE 0 END AS added
  FROM d, range(5) r(k))
SELECT drill_id, rows_added AS n, max(COALESCE(series.n, 0) + added) AS peak,
       max(COALESCE(series.n, 0) + added) > 300 AS detected
FROM touched LEFT JOIN series USING (s)
GROUP BY drill_id, rows_added"""
DETECT_BURSTS_BY_PRESET_SQL = """
WITH objects AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM event_lines),
timed AS (
  SELECT CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS url,
         CASE WHEN json_type(j, '$.timestamp_iso') = 'VARCHAR'
              THEN TRY_CAST(trim(json_extract_string(j, '$.timestamp_iso')) AS TIMESTAMPTZ) END AS event_time
  FROM objects),
p AS (
  SELECT preset, threshold, static_suffixes,
    CAST(epoch(CAST(window_duration AS INTERVAL)) * 1000000 AS BIGINT) AS size_us,
    CAST(epoch(CAST(slide_duration AS INTERVAL)) * 1000000 AS BIGINT) AS slide_us
  FROM presets),
kept AS (
  SELECT p.*, t.event_time FROM timed t CROSS JOIN p
  WHERE t.url IS NOT NULL AND t.event_time IS NOT NULL
    AND len(list_filter(p.static_suffixes, lambda x: suffix(t.url, x))) = 0),
series AS (
  SELECT preset, threshold, size_us, slide_us, (epoch_us(event_time) // slide_us - k) * slide_us AS s_us, count(*) AS n
  FROM kept, LATERAL (SELECT unnest(range(CAST(size_us // slide_us AS BIGINT))) AS k)
  GROUP BY ALL)
SELECT preset, strftime(make_timestamp(s_us), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp(s_us + size_us), '%Y-%m-%d %H:%M:%S') AS window_end, n AS "count"
FROM series WHERE n > threshold"""
