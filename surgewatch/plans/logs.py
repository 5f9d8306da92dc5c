"""Jobs over raw access logs: read, parse, audit, preprocess and detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import TUNED, materialize, new_work_dir, spread, table_path, use_utc
from surgewatch.operators import events as ev
from surgewatch.operators import parse as P
from surgewatch.operators import servers
from surgewatch.operators import windows as win
from surgewatch.functions import logline
from surgewatch.operators.sequence import inter_arrival_times as _gaps
from surgewatch.schema import EVENT_FIELDS
from surgewatch.sources import files


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines spread over the cluster for parsing."""
    use_utc(spark)
    return spread(files.read_access_log(spark, table_path(data_dir, "access_log")))


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw access-log lines with file and position, exactly as stored."""
    use_utc(spark)
    return files.read_access_log(spark, table_path(data_dir, "access_log"))


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines matching the log grammar with their extracted fields."""
    return P.parse_access_lines(access_log(spark, data_dir))


def parse_log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines whose time reads as a real date, with ISO wall time."""
    rows = P.parse_log_times(P.parse_access_lines(access_log(spark, data_dir)))
    return rows.select("line_id", "original_time", "timestamp_iso")


def _staged(rows: DataFrame) -> DataFrame:
    return materialize(rows, "parsed-lines")


def preprocess_rows(spark: SparkSession, data_dir: str, keep=("line_id",)) -> DataFrame:
    return P.preprocess(access_log(spark, data_dir), keep=keep, stage=_staged)


def preprocess_logs(spark: SparkSession, src, dst: str) -> DataFrame:
    """Raw lines to event records written as JSON lines at ``dst`` (replacing
    earlier output); returns lines read and kept, counted during the same write
    with ``observe`` so the log is scanned once.

    ``src`` is a DataFrame of lines or the path of an access-log table.
    """
    from pyspark.sql import Observation

    if isinstance(src, str):
        src = spread(files.read_access_log(spark, src))
    obs = Observation("ingest")
    flagged = src.observe(
        obs,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.coalesce(P.line_kept(F.col("value")), F.lit(False))).alias("lines_kept"),
    )
    files.write_event_lines(P.preprocess(flagged), dst)
    stats = obs.get
    return spark.createDataFrame(
        [(int(stats["lines_read"]), int(stats["lines_kept"]))], "lines_read bigint, lines_kept bigint"
    )


def preprocess_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log to event records with gaps: their seven fields are written as JSON
    lines, with the numbers of lines read and kept beside them, and the records
    are returned with their line id."""
    out = new_work_dir(spark, "preprocessed")
    rows, stats = preprocess_to(spark, data_dir, f"{out}/events")
    write_line_counts(spark, stats, f"{out}/line_counts")
    return rows


def write_line_counts(spark: SparkSession, stats: dict, path: str) -> None:
    """Store how many lines a run read and kept, as one row."""
    spark.createDataFrame([stats], "lines_read bigint, lines_kept bigint").write.mode("overwrite").parquet(path)


def preprocess_to(spark: SparkSession, data_dir: str, dst: str) -> tuple[DataFrame, dict]:
    """Preprocess the access log into JSON lines at ``dst`` (replacing earlier
    output); returns the stored records with ``line_id``, and how many lines
    were read and kept in the same run."""
    from pyspark.sql import Observation

    read = Observation("lines-read")
    lines = access_log(spark, data_dir).observe(read, F.count(F.lit(1)).alias("lines_read"))
    rows = materialize(P.preprocess(lines, keep=("line_id",), stage=_staged), "events")
    files.write_event_lines(rows.select(*EVENT_FIELDS), dst)
    return rows, {"lines_read": int(read.get["lines_read"]), "lines_kept": rows.count()}


def write_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessed records stored partitioned by event date and read back."""
    rows = preprocess_rows(spark, data_dir)
    out = new_work_dir(spark, "event-store")
    files.write_event_store(rows, out)
    return files.read_event_store(spark, out).select("line_id", *EVENT_FIELDS, "event_date")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that preprocessing drops, with the reason."""
    return P.rejected_lines(access_log(spark, data_dir))


def inter_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the previous kept line of the same file, never negative."""
    rows = P.kept_lines(access_log(spark, data_dir)).select("line_id", "file_name", "line_no", "log_time")
    return _gaps(_staged(rows), "log_time", "file_name", "line_no").select("line_id", "delta_t")


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read and lines kept by preprocessing."""
    return P.ingest_stats(access_log(spark, data_dir))


def ingest_stats_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read and kept per log file."""
    return P.ingest_stats(access_log(spark, data_dir), by=["file_name"])


def detect_bursts_from_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw logs and report 10 s sliding windows above the threshold."""
    rows = P.kept_lines(access_log(spark, data_dir), keep=["line_id"])
    kept = ev.filter_static_assets(rows.select("url", F.col("log_time").alias("event_time")), TUNED.static_suffixes)
    series = win.sliding_window_counts(kept, TUNED.window_duration, TUNED.slide_duration)
    return win.flatten_windows(win.threshold_anomalies(series, TUNED.threshold))


def distributed_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts over all web servers at one instant, which no single log may show.

    Servers write local time, so each line's zone offset is applied; lines without one don't count."""
    rows = ev.filter_static_assets(P.kept_lines(access_log(spark, data_dir), keep=["file_name"]), TUNED.static_suffixes)
    rows = rows.select("file_name", "ip", logline.utc_time(F.col("original_time")).alias("event_time"))
    panes = materialize(servers.pane_traffic(rows, TUNED.slide_duration), "panes")
    return servers.distributed_bursts(panes, TUNED.threshold, TUNED.window_duration, TUNED.slide_duration)


def daily_server_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clients, server errors and busiest hour per day, for each web server and for all."""
    rows = P.kept_lines(access_log(spark, data_dir), keep=["file_name"])
    return servers.daily_report(ev.filter_static_assets(rows, TUNED.static_suffixes))


# DuckDB statements for the ingest counts, over the access_log table. Its
# regular expressions read \d and \w as ASCII (the library's take their
# Unicode meaning); the day/Mon/year layout is checked before the date.
_KEPT_CTE_SQL = r"""
m AS (
  SELECT file_name,
    regexp_extract(value, '(\d+\.\d+\.\d+\.\d+) - - \[(.*?)\] "(\w+) (.*?) HTTP/1\.\d+" (\d+) (\d+)', 2) AS t,
    COALESCE(regexp_matches(value, '(\d+\.\d+\.\d+\.\d+) - - \[(.*?)\] "(\w+) (.*?) HTTP/1\.\d+" (\d+) (\d+)'), false) AS ok
  FROM access_log),
k AS (
  SELECT file_name,
    ok AND regexp_matches(split_part(t, ' ', 1), '^\d{1,2}/[A-Za-z]{3}/\d{4}:\d{1,2}:\d{1,2}:\d{1,2}$')
       AND try_strptime(split_part(t, ' ', 1), '%d/%b/%Y:%H:%M:%S') IS NOT NULL AS kept
  FROM m)
"""
INGEST_STATS_BY_FILE_SQL = "WITH " + _KEPT_CTE_SQL + """
SELECT file_name, count(*) AS lines_read, count(*) FILTER (WHERE kept) AS lines_kept FROM k GROUP BY file_name"""
INGEST_STATS_SQL = "WITH " + _KEPT_CTE_SQL + """
SELECT count(*) AS lines_read, count(*) FILTER (WHERE kept) AS lines_kept FROM k"""

_PARSED_CTE_SQL = r"""
g AS (
  SELECT line_id, file_name, line_no, value,
    COALESCE(regexp_matches(value, '(\d+\.\d+\.\d+\.\d+) - - \[(.*?)\] "(\w+) (.*?) HTTP/1\.\d+" (\d+) (\d+)'), false) AS ok,
    regexp_extract(value, '(\d+\.\d+\.\d+\.\d+) - - \[(.*?)\] "(\w+) (.*?) HTTP/1\.\d+" (\d+) (\d+)',
                   ['ip', 'original_time', 'method', 'url', 'status']) AS f
  FROM access_log),
parsed AS (
  SELECT line_id, file_name, line_no, value, ok, f.ip, f.original_time, f.method, f.url,
    TRY_CAST(f.status AS INTEGER) AS status,
    CASE WHEN regexp_matches(split_part(f.original_time, ' ', 1), '^\d{1,2}/[A-Za-z]{3}/\d{4}:\d{1,2}:\d{1,2}:\d{1,2}$')
         THEN try_strptime(split_part(f.original_time, ' ', 1), '%d/%b/%Y:%H:%M:%S') END AS t
  FROM g),
kept AS (
  SELECT *, strftime(t, '%Y-%m-%dT%H:%M:%S') AS timestamp_iso,
    COALESCE(greatest(0.0, epoch(t) - epoch(lag(t) OVER (PARTITION BY file_name ORDER BY line_no))), 0.0) AS delta_t
  FROM parsed WHERE ok AND t IS NOT NULL)
"""
PARSE_ACCESS_LINES_SQL = "WITH " + _PARSED_CTE_SQL + """
SELECT line_id, ip, original_time, method, url, status FROM parsed WHERE ok"""
PARSE_LOG_TIMES_SQL = "WITH " + _PARSED_CTE_SQL + """
SELECT line_id, original_time, timestamp_iso FROM kept"""
PREPROCESS_ACCESS_LOG_SQL = "WITH " + _PARSED_CTE_SQL + """
SELECT line_id, ip, timestamp_iso, original_time, method, url, status, delta_t FROM kept"""
INTER_ARRIVAL_TIMES_SQL = "WITH " + _PARSED_CTE_SQL + """
SELECT line_id, delta_t FROM kept"""
REJECTED_LINES_SQL = "WITH " + _PARSED_CTE_SQL + """
SELECT line_id, file_name, value, CASE WHEN NOT ok THEN 'no_match' ELSE 'bad_time' END AS reason
FROM parsed WHERE NOT ok OR t IS NULL"""
DETECT_BURSTS_FROM_RAW_LOGS_SQL = "WITH " + _PARSED_CTE_SQL + """,
series AS (
  SELECT (CAST(epoch(t) AS BIGINT) // 2 - k) * 2 AS s, count(*) AS n
  FROM kept, range(5) r(k) WHERE NOT suffix(url, '.png') AND NOT suffix(url, '.jpg') GROUP BY 1)
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((s + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       n AS "count"
FROM series WHERE n > 300"""
READ_ACCESS_LOG_SQL = "SELECT line_id, file_name, line_no, value FROM access_log"
WRITE_EVENT_STORE_SQL = "WITH " + _PARSED_CTE_SQL + """
SELECT line_id, ip, timestamp_iso, original_time, method, url, status, delta_t,
       CAST(substr(timestamp_iso, 1, 10) AS DATE) AS event_date
FROM kept"""

DISTRIBUTED_BURSTS_SQL = "WITH " + _PARSED_CTE_SQL + r""",
zoned AS (
  SELECT file_name, ip, epoch(t)::BIGINT AS wall, substr(original_time, strpos(original_time, ' ') + 1) AS zone
  FROM kept WHERE strpos(original_time, ' ') > 0 AND NOT suffix(url, '.png') AND NOT suffix(url, '.jpg')),
timed AS (
  SELECT file_name, ip, wall - CASE WHEN zone[1] = '-' THEN -60 ELSE 60 END * (zone[2:3]::BIGINT * 60 + zone[4:5]::BIGINT) AS u
  FROM zoned WHERE regexp_full_match(zone, '[+-](0[0-9]|1[0-4])[0-5][0-9]')),
inside AS (SELECT (u // 2 - k) * 2 AS s, file_name, ip FROM timed, range(5) r(k)),
busy AS (SELECT s, max(n) AS n FROM (SELECT s, count(*) AS n FROM inside GROUP BY s, file_name) GROUP BY s)
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((s + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       count(*) AS "count", count(DISTINCT file_name) AS servers, count(DISTINCT ip) AS clients, any_value(n) AS busiest_server_count
FROM inside JOIN busy USING (s) GROUP BY s HAVING count(*) > 300"""
DAILY_SERVER_REPORT_SQL = "WITH " + _PARSED_CTE_SQL + """,
lines AS (
  SELECT t::DATE AS log_date, hour(t) AS h, unnest([file_name, NULL]) AS file_name, ip, status
  FROM kept WHERE NOT suffix(url, '.png') AND NOT suffix(url, '.jpg')),
hours AS (SELECT log_date, file_name, h, row_number() OVER (PARTITION BY log_date, file_name ORDER BY count(*) DESC, h) AS place
          FROM lines GROUP BY log_date, file_name, h)
SELECT l.log_date, l.file_name, count(*) AS requests, count(DISTINCT ip) AS clients,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors, any_value(hours.h)::INT AS busiest_hour
FROM lines l JOIN hours ON hours.log_date = l.log_date AND hours.file_name IS NOT DISTINCT FROM l.file_name AND place = 1
GROUP BY l.log_date, l.file_name"""
