"""The journal of a live run, on made-up topic records."""

import json

import duckdb
from pyspark.sql import functions as F

from surgewatch.config import use_utc
from surgewatch.plans import streams
from surgewatch.sources import runs
from surgewatch.streaming import journal

RECORDS = "topic string, partition int, offset bigint, minute double, timestamp_type int, key binary, value binary"


def _value(minute, url="/x"):
    return json.dumps({"timestamp_iso": f"2026-06-01T{int(minute // 60):02d}:{int(minute % 60):02d}:07.5", "url": url}).encode()


def test_journal_has_each_batch_once_after_a_restart(spark, scratch):
    use_utc(spark)
    # Arrival minute and payload: bad and static ones, a late one, copies, an hour without records, a batch with none kept.
    rows = [(1, _value(1)), (1, _value(1)), (9.99, b"{"), (10, _value(12)), (11, _value(2)), (75, None), (76, _value(76, "/a.png")), (85, _value(80)),
            (95, _value(94)), (95.5, _value(3))]
    rows = [("access-events", 0, k, float(m), 1, None, None if v is None else bytearray(v)) for k, (m, v) in enumerate(rows)]
    time = F.timestamp_micros((F.lit(1780272000 * 1_000_000) + F.col("minute") * 60_000_000).cast("bigint"))
    spark.createDataFrame(rows, RECORDS).withColumn("timestamp", time).drop("minute").write.parquet(f"{scratch}/topic_records.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW topic_records AS SELECT * FROM read_parquet('{scratch}/topic_records.parquet/*.parquet')")
    want = con.execute(streams.LIVE_RUN_JOURNAL_SQL).fetchall()
    got = [tuple(r) for r in streams.live_run_journal(spark, scratch).collect()]
    assert sorted(got) == sorted(want) and len(got) == 5


def test_a_repeated_batch_is_entered_once_and_entries_are_merged(spark, scratch):
    sink = journal.JournalSink(lambda rows, number: rows.write.format("noop").mode("append").save(), scratch)
    for number in range(23):
        row = spark.createDataFrame(
            [(None, None, None, number, 2, 1, 100 - number)], "window_start string, window_end string, count bigint, a bigint, records bigint, kept bigint, b bigint")
        row = row.withColumn("first_arrival", F.timestamp_seconds("a")).withColumn("max_event_time", F.timestamp_seconds("b"))
        for _ in range(1 + (number in (9, 10, 22))):
            sink(row, number)
    rows = journal.read_journal(spark, scratch).orderBy("batch_id").select("batch_id", "records", F.unix_seconds("watermark")).collect()
    assert [tuple(r) for r in rows] == [(n, 2, 70 if n else None) for n in range(23)]
    assert len(runs.live_runs(spark, scratch)) < 15


def test_finding_the_runs_of_a_table_takes_as_many_requests_at_any_number(spark, scratch, monkeypatch):
    asked, plain = [], runs._filesystem
    monkeypatch.setattr(runs, "_filesystem", lambda *args: asked.append(args) or plain(*args))
    table, seen = f"{scratch}/a[b]", []
    assert runs.live_runs(spark, table) == []
    for count in (1, 6):
        while len(runs.live_runs(spark, table)) < count:
            runs.add_run(spark.range(1), table)
        asked.clear()
        assert len(runs.live_runs(spark, table)) == count
        seen.append(len(asked))
    assert seen[0] == seen[1]
