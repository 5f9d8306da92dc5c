"""Jobs that look into traffic beyond single windows: what caused a burst, how early
it showed, slow rises, and the clients behind it all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import TUNED, materialize, new_work_dir, table_path, use_utc
from surgewatch.operators import bursts, clients, trends
from surgewatch.operators import events as ev
from surgewatch.operators import windows as win
from surgewatch.plans.batch import drill_verdicts, event_series, tumbling_window_counts
from surgewatch.plans.replay import replay_with_bursts
from surgewatch.plans.streams import _finish, compacted_windows, run_detector, topic_archive_for
from surgewatch.sources import files, topic
from surgewatch.streaming.landing import land_events, read_landed_events
from surgewatch.streaming.replay import Feed, play, topic_archive
from surgewatch.streaming.sources import read_feed
from surgewatch.streaming.visits import keep_visits, read_visits

# Replayed history reaches the detector in slices of this much event time.
DRILL_SLICE = "2 hours"
# The archived topic reaches tables that are kept current in slices of this much arrival time.
LANDING_SLICE = "6 hours"


def topic_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of the archived topic that count as traffic, decoded once and
    stored for plans that read them several times."""
    use_utc(spark)
    records = topic.read_topic_archive(spark, table_path(data_dir, "topic_records"))
    rows = topic.decode_topic(records, keep=("timestamp",), fields=("ip", "timestamp_iso", "url"))
    rows = ev.with_event_time(ev.filter_static_assets(rows)).where("event_time is not null")
    return materialize(rows.select("event_time", F.col("timestamp").alias("arrival"), "ip", "url"), "requests")


def burst_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who caused each burst: its requests per client address and URL."""
    requests = topic_requests(spark, data_dir)
    episodes = win.anomaly_episodes(event_series(requests), TUNED.threshold)
    return bursts.burst_sources(requests, episodes, TUNED.slide_duration)


def earliest_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each burst crossed the threshold the topic could show it."""
    requests = topic_requests(spark, data_dir)
    return bursts.earliest_alerts(requests, event_series(requests), TUNED.threshold, TUNED.window_duration, TUNED.slide_duration)


def land_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replayed topic landed as an event table by date, each record once.

    The stream stops after every slice of the archive and resumes from its checkpoint."""
    archive = topic_archive_for(spark, data_dir, LANDING_SLICE)
    work = new_work_dir(spark, "landing")

    def start(feed: Feed):
        return land_events(read_feed(spark, feed), f"{work}/table", f"{work}/checkpoint", trigger=None)

    play(spark, archive, start, _finish)
    return read_landed_events(spark, f"{work}/table")


def live_burst_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which planned bursts the live detector catches when stored history is
    replayed with them in it, as one stream in order of event time."""
    messages = replay_with_bursts(spark, data_dir).where("event_time is not null").select("event_time", "value")
    run = run_detector(spark, topic_archive(messages, DRILL_SLICE, "event_time"), name="drill")
    return drill_verdicts(files.read_table(spark, data_dir, "burst_drills"), compacted_windows(spark, run))


def gradual_traffic_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of the archived topic, the traffic above what the last hour lets expect, added up."""
    series = materialize(tumbling_window_counts(spark, data_dir).select("window_start", "count"), "minutes")
    return trends.gradual_rises(series, TUNED.threshold)


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits of each client, kept current while the replayed topic arrives.

    The stream stops after every slice of the archive and resumes from its checkpoint."""
    archive = topic_archive_for(spark, data_dir, LANDING_SLICE)
    work = new_work_dir(spark, "visits")

    def start(feed: Feed):
        return keep_visits(read_feed(spark, feed), f"{work}/table", f"{work}/checkpoint", trigger=None)

    play(spark, archive, start, _finish)
    return read_visits(spark, f"{work}/table")


def heaviest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with at least a hundredth of the traffic of an hour or a day. The
    hours' summaries are stored, and both are answered from them."""
    use_utc(spark)
    records = topic.read_topic_archive(spark, table_path(data_dir, "topic_records"))
    rows = ev.with_event_time(ev.filter_static_assets(topic.decode_topic(records, fields=("ip", "timestamp_iso", "url"))))
    summary = materialize(clients.heavy_clients(rows), "hours")
    return clients.heaviest_clients(summary, "hour").unionByName(clients.heaviest_clients(summary, "day"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late requests reach the topic, to choose a late-data delay that loses few."""
    return trends.late_arrivals(topic_requests(spark, data_dir))


# DuckDB statements stating what these jobs return. Kept rows are the requests
# that count as traffic, with their arrival on the topic.
_REQUESTS_CTE = """
objects AS (
  SELECT arrival, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT "timestamp" AS arrival, TRY(decode(value)) AS t FROM topic_records)),
timed AS (
  SELECT arrival, CASE WHEN json_type(j, '$.ip') = 'VARCHAR' THEN json_extract_string(j, '$.ip') END AS ip,
         CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS url,
         CASE WHEN json_type(j, '$.timestamp_iso') = 'VARCHAR'
              THEN epoch_us(TRY_CAST(trim(json_extract_string(j, '$.timestamp_iso')) AS TIMESTAMPTZ)) END AS t
  FROM objects),
kept AS (SELECT * FROM timed WHERE url IS NOT NULL AND NOT suffix(url, '.png') AND NOT suffix(url, '.jpg') AND t IS NOT NULL),
inside AS (SELECT kept.*, (t // 2000000 - k) * 2000000 AS s FROM kept, range(5) r(k)),
hot AS (SELECT s FROM inside GROUP BY s HAVING count(*) > 300)
"""
BURST_SOURCES_SQL = "WITH " + _REQUESTS_CTE + """,
marked AS (SELECT s, CASE WHEN s <= lag(s) OVER (ORDER BY s) + 10000000 THEN 0 ELSE 1 END AS opens FROM hot),
grouped AS (SELECT s, sum(opens) OVER (ORDER BY s) AS episode FROM marked),
bursts AS (SELECT min(s) AS a, max(s) + 10000000 AS b FROM grouped GROUP BY episode)
SELECT strftime(make_timestamp(a), '%Y-%m-%d %H:%M:%S') AS burst_start,
       strftime(make_timestamp(b), '%Y-%m-%d %H:%M:%S') AS burst_end, ip, url, count(*) AS requests
FROM kept JOIN bursts ON t >= a AND t < b GROUP BY ALL"""
EARLIEST_BURST_ALERTS_SQL = "WITH " + _REQUESTS_CTE + """,
ranked AS (
  SELECT s, t, arrival, row_number() OVER (PARTITION BY s ORDER BY t) AS i, row_number() OVER (PARTITION BY s ORDER BY arrival) AS k
  FROM inside JOIN hot USING (s)),
times AS (SELECT s, max(CASE WHEN i = 301 THEN t END) AS t, max(CASE WHEN k = 301 THEN epoch_us(arrival) END) AS v FROM ranked GROUP BY s)
SELECT strftime(make_timestamp(s), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp(s + 10000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       make_timestamp(t) AS crossed_at, make_timestamp(v) AS visible_at, (v - t) / 1e6 AS delay_s
FROM times"""
CLIENT_VISITS_SQL = "WITH " + _REQUESTS_CTE + """,
marked AS (
  SELECT ip, t, CASE WHEN t - lag(t) OVER (PARTITION BY ip ORDER BY t) <= 1800000000 THEN 0 ELSE 1 END AS opens
  FROM kept WHERE ip IS NOT NULL),
grouped AS (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY t) AS visit FROM marked)
SELECT ip, make_timestamp(min(t)) AS visit_start, make_timestamp(max(t)) AS visit_end, count(*) AS requests
FROM grouped GROUP BY ip, visit"""

LATE_ARRIVAL_PROFILE_SQL = "WITH " + _REQUESTS_CTE + """,
late AS (SELECT (max(t) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - t) // 1000000 AS lateness_s FROM kept)
SELECT lateness_s, count(*) AS requests, sum(count(*)) OVER (ORDER BY lateness_s) / sum(count(*)) OVER () AS share_in_time
FROM late GROUP BY lateness_s"""
