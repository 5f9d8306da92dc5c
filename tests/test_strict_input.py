"""Rows that are legal but unusual: each has a defined result and none fails a job."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from surgewatch.config import TUNED, duration_micros, use_utc
from surgewatch.functions.counts import count_value
from surgewatch.functions.timefmt import event_time
from surgewatch.operators import events, metrics, sequence, windows
from surgewatch.sources import metrics_store as store
from surgewatch.streaming.replay import Feed
from surgewatch.streaming.sources import read_feed


LOG = "stream string, window_start string, window_end string, count string, batch_id bigint"


def _one(spark, values, column, kind="string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in rows.select("i", column(F.col("v")).alias("x")).orderBy("i").select("x").collect()]


def test_times_need_a_full_date_and_time(spark):
    use_utc(spark)
    got = _one(spark, ["10:15:00", "2026", "2026-06-01T10:15", " 2026-06-01T10:15:00Z ", "2026-06-01 12:15:00.5+02:00"], event_time)
    assert [str(x) for x in got[:3]] == ["None"] * 3
    assert got[3] is not None and got[4] - got[3] == dt.timedelta(seconds=0.5)


def test_counts_truncate_and_never_fail(spark):
    assert _one(spark, ["7.9999999", "-7.9", " 12.0", "99999999999999999999", "9223372036854775807", "x", None], count_value) == [
        7, -7, 12, 0, 9223372036854775807, 0, 0]


def test_payloads_must_be_one_plain_object(spark):
    rows = spark.createDataFrame([('{"url":"/a","delta_t":"NaN"}',), ('{"url":"/a"} trailing',), ('{"url":"/b","delta_t":1.5} ',)], "value string")
    assert [(r["url"], r["delta_t"]) for r in events.decode_events(rows).collect()] == [("/a", None), (None, None), ("/b", 1.5)]


def test_replaced_field_leaves_repeated_keys(spark):
    # Payloads made up for the test; the first repeats a key.
    rows = spark.createDataFrame([('{"a":1,"a":"x","t":"old"}',), ('{"t":1}',), ("{}",), ("[1]",)], "value string")
    new = events.with_field(F.col("value"), "t", F.lit('n"w'))
    got = [r[0] for r in rows.select(new).collect()]
    assert got == ['{"a":1,"a":"x","t":"n\\"w"}', '{"t":"n\\"w"}', '{"t":"n\\"w"}', None]


def test_odd_gaps_move_a_timeline_without_failing(spark):
    use_utc(spark)
    gaps = [3.0, None, -1.0, float("nan"), float("inf"), 4.0, 1e15, 1e300, 1.0]
    rows = spark.createDataFrame([(i, "f", g) for i, g in enumerate(gaps)], "line_id bigint, file_name string, delta_t double")
    moved = sequence.rebase_timeline(rows, "2026-06-01 00:00:00").orderBy("line_id").select(F.date_format("event_time", "ss.S")).collect()
    assert [r[0] for r in moved] == ["01.5"] * 5 + ["03.5"] + [None] * 3


def test_panes_are_exact_for_late_dates(spark):
    use_utc(spark)
    rows = spark.sql("SELECT timestamp '9999-12-31 23:59:37.999999' AS event_time")
    got = windows.sliding_window_counts(rows, "10 seconds", "2 seconds").select(F.date_format("window_start", "ss").alias("s")).collect()
    assert sorted(r["s"] for r in got) == ["28", "30", "32", "34", "36"]


def test_durations_are_read_whole():
    assert duration_micros("1 minute 30 seconds") == 90_000_000
    for text in ("1.5 seconds", "5", "5 parsecs", "in 5 seconds"):
        with pytest.raises(ValueError):
            duration_micros(text)


def test_number_like_streams_survive_the_store(spark, scratch):
    path, table = os.path.join(scratch, "log"), os.path.join(scratch, "table")
    batch = spark.createDataFrame([("2026-06-01 00:00:00", "2026-06-01 00:00:10", 5)], "window_start string, window_end string, count bigint")
    for stream in ("007", "008"):
        store.append_batch(batch, path, 0, stream)
    log = store.read_window_metrics(spark, path)
    assert sorted(r["stream"] for r in log.collect()) == ["007", "008"]
    for _ in range(2):
        merged = store.merge_compacted(spark, log, table)
    assert sorted(tuple(r) for r in merged.collect()) == [(s, "2026-06-01 00:00:10", 5) for s in ("007", "008")]


def test_alert_history_skips_gaps_between_batches(spark):
    rows = [("s", "2026-06-01 00:00:00", "2026-06-01 00:00:10", "400", b) for b in (0, 3_000_000_000)]
    got = metrics.alert_history(spark.createDataFrame(rows, LOG), TUNED).collect()
    assert sorted((r["batch_id"], r["is_alert"]) for r in got) == [(0, True), (3_000_000_000, True)]


# Payloads made up for the test: text that holds more or less than one JSON object.
NOT_ONE_OBJECT = [
    '{"url":"/a"} {"url":"/b"}', '{"url":"/a"}}', "{'url':'/a'}", '{"url":"/a"},{"url":"/b"}', '{"url":"/a"}],[{"url":"/b"}',
    '{"url":"/a"}},{"seal":1}] [', '[{"url":"/a"}]', "null", "", "1", '{"url":"/a"', '{"url":"/a"}//', '{"url":"/a"},"seal":1',
]


def test_malformed_payloads_give_nulls_in_batch_and_stream(spark, scratch):
    good = ['\t{"url":"/a",\r"status":"x"}\r', '{"url":"/a","x":{"y":[1]}}']
    rows = spark.createDataFrame([(v,) for v in NOT_ONE_OBJECT + good], "value string")
    assert [r["url"] for r in events.decode_events(rows).collect()] == [None] * len(NOT_ONE_OBJECT) + ["/a"] * 2
    assert rows.where(events.is_json_object(F.col("value"))).count() == 2

    feed = Feed(os.path.join(scratch, "feed"), "text")
    rows.coalesce(1).write.text(feed.path)
    stream = events.decode_events(read_feed(spark, feed)).where("url is not null")
    query = stream.writeStream.format("memory").queryName("decoded").trigger(availableNow=True).start()
    query.awaitTermination()
    assert [r["url"] for r in spark.table("decoded").collect()] == ["/a"] * 2


def test_times_ignore_white_space_around_them(spark):
    use_utc(spark)
    got = _one(spark, ["\t2026-06-01T10:15:00", "\n 2026-06-01T10:15:00\r\n", "2026-06-01T10:15:00"], event_time)
    assert got[0] == got[1] == got[2] is not None


def test_replayed_numbers_keep_every_digit(spark):
    text = '{"n":12345678901234567890123456789012345678901234, "m":1e999,"t":%s,"s":"5","o":{"k":[1.50,null]},"z":null}'
    rows = spark.createDataFrame([(text % old,) for old in ("null", '"a\\"t\\":b"', "1")] + [('{"m":1e999}',), ('{"o":{"t":1},"t":2}',)], "value string")
    got = [r[0] for r in rows.select(events.with_field(F.col("value"), "t", F.lit("$1\\"))).collect()]
    assert got == [text % '"$1\\\\"'] * 3 + ['{"m":1e999,"t":"$1\\\\"}', '{"o":{"t":1},"t":"$1\\\\"}']


def test_compacted_streams_may_have_any_name(spark, scratch):
    names = ["", "a/b", "k=v", "100%", " ", "ü"]
    log = spark.createDataFrame([(n, None, f"2026-06-01 00:00:{s}0", "3", s) for n in names for s in (1, 2)], LOG)
    table = os.path.join(scratch, "compacted")
    store.merge_compacted(spark, log.where("batch_id = 1"), table)
    merged = store.merge_compacted(spark, log.where("batch_id = 2"), table)
    assert sorted(map(tuple, merged.collect())) == sorted((n, f"2026-06-01 00:00:{s}0", 3) for n in names for s in (1, 2))
