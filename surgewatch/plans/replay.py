"""Replay stored history onto a new timeline, as the topic producer would
publish it: original gaps kept (sped up), planted drills interleaved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import TUNED, materialize, spread, table_path, use_utc
from surgewatch.functions.pinning import pinned
from surgewatch.functions.timefmt import text_micros
from surgewatch.operators import events as ev
from surgewatch.operators import windows as win
from surgewatch.operators.sequence import rebase_timeline as _rebase
from surgewatch.plans.logs import preprocess_rows
from surgewatch.schema import EVENT_FIELDS, EVENT_SCHEMA
from surgewatch.sources import files

# Origin and pace of a replay.
REPLAY_START = "2026-06-01 00:00:00"
SPEED_UP = 2.0


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that are JSON objects, with their recorded gap and URL."""
    use_utc(spark)
    lines = spread(spark.read.parquet(table_path(data_dir, "event_lines")))
    value = F.col("value")
    read = F.when(ev.is_json_object(value), ev.decoded(value, ["url", "delta_t"]))
    rows = lines.select("line_id", "file_name", "value", pinned(read).alias("event")).where("event is not null")
    return rows.select("line_id", "file_name", "value", "event.url", "event.delta_t")


def replay_rows(spark: SparkSession, data_dir: str, carried: tuple = ("value",)) -> DataFrame:
    """Kept lines re-stamped per file, with the ``carried`` columns (``value``,
    ``url``). These are written once to the work area, so the per-chunk
    summaries and the rows read them without parsing the payloads twice."""
    rows = _objects(spark, data_dir).select("line_id", "file_name", "delta_t", *carried)
    return _rebase(materialize(rows, "replay-objects"), REPLAY_START, SPEED_UP, "delta_t", "file_name", "line_id")


def rebase_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records re-stamped from the replay origin at double speed."""
    return replay_rows(spark, data_dir, ()).select("line_id", "event_time")


def _message(rows: DataFrame) -> DataFrame:
    value = ev.with_field(F.col("value"), "timestamp_iso", text_micros(F.col("event_time")))
    return rows.select("line_id", "event_time", F.encode(value, "UTF-8").alias("value"))


def replay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed records as topic messages: each source object unchanged but
    for ``timestamp_iso``, which carries the new time."""
    return _message(replay_rows(spark, data_dir))


def replay_with_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay with every planned drill's identical requests interleaved."""
    replay = _message(replay_rows(spark, data_dir)).select(
        "line_id", F.lit(None).cast("bigint").alias("drill_id"), "event_time", "value"
    )
    drills = ev.drill_rows(
        files.read_table(spark, data_dir, "burst_drills"),
        delta_t=F.lit(0.0),
        time_format="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    bursts = drills.select(
        F.lit(None).cast("bigint").alias("line_id"), "drill_id", "event_time",
        F.encode(ev.encoded(), "UTF-8").alias("value"),
    )
    return replay.unionByName(bursts)


def replayed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window traffic of the replayed timeline (filtered, counted)."""
    rows = replay_rows(spark, data_dir, ("url",))
    kept = ev.filter_static_assets(rows.select("url", "event_time"), TUNED.static_suffixes)
    series = win.sliding_window_counts(kept, TUNED.window_duration, TUNED.slide_duration)
    return win.flatten_windows(series)


def replay_raw_logs_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw logs preprocessed, re-stamped per file at double speed and encoded
    as topic messages with the new ``timestamp_iso``."""
    rows = preprocess_rows(spark, data_dir, keep=("line_id", "file_name", "line_no"))
    rows = _rebase(rows, REPLAY_START, SPEED_UP, "delta_t", "file_name", "line_no")
    fields = [
        text_micros(F.col("event_time")).alias(f) if f == "timestamp_iso" else F.col(f) for f in EVENT_FIELDS
    ]
    value = ev.encoded(fields)
    return rows.select("line_id", "event_time", F.encode(value, "UTF-8").alias("value"))


def write_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records written as JSON lines to a fresh folder and read back."""
    from surgewatch.config import new_work_dir

    out = new_work_dir(spark, "event-lines")
    files.write_event_lines(files.read_event_lines(spark, table_path(data_dir, "event_lines")), out)
    return spark.read.schema(EVENT_SCHEMA).json(out)


# DuckDB statements for the re-stamped timeline over the event_lines table:
# per file in line order, the origin plus the running sum of gaps (exact
# decimals; missing, non-numeric or negative gaps count 0) over the speed-up.
_REBASED_CTE_SQL = f"""
objects AS (
  SELECT line_id, file_name, value,
    CASE WHEN json_type(value, '$.delta_t') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(value, '$.delta_t') AS DOUBLE) END AS d
  FROM event_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
gaps AS (
  SELECT *, CASE WHEN d IS NULL OR d < 0 OR isinf(d) OR isnan(d) THEN CAST(0 AS DECIMAL(38, 12))
                 ELSE CAST(d AS DECIMAL(38, 12)) END AS g
  FROM objects),
rebased AS (
  SELECT line_id, value,
    make_timestamp(epoch_us(TIMESTAMP '{REPLAY_START}')
      + CAST(round(sum(g) OVER (PARTITION BY file_name ORDER BY line_id) * 1000000 / {SPEED_UP}) AS BIGINT)) AS event_time
  FROM gaps)
"""
REBASE_TIMELINE_SQL = "WITH " + _REBASED_CTE_SQL + "SELECT line_id, event_time FROM rebased"
REPLAYED_WINDOW_COUNTS_SQL = "WITH " + _REBASED_CTE_SQL + """,
kept AS (
  SELECT event_time FROM rebased
  WHERE json_type(value, '$.url') = 'VARCHAR' AND NOT suffix(json_extract_string(value, '$.url'), '.png')
    AND NOT suffix(json_extract_string(value, '$.url'), '.jpg')),
series AS (SELECT (epoch_us(event_time) // 2000000 - k) * 2 AS s, count(*) AS n FROM kept, range(5) r(k) GROUP BY 1)
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((s + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       n AS "count"
FROM series"""
