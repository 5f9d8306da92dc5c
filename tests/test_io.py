"""Readers and writers: exact round trips, partitioned stores, replay payloads."""

import json
import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from surgewatch.operators import events as ev
from surgewatch.plans import batch, logs, replay
from surgewatch.schema import EVENT_FIELDS
from surgewatch.sources import files


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def test_encoded_messages_decode_to_their_records(spark, data_root):
    sf_dir = os.path.join(data_root, "odd")
    records = batch.read_event_lines(spark, sf_dir)
    messages = batch.encode_topic_messages(spark, sf_dir)
    assert messages.where(F.col("key").isNotNull() | (F.col("topic") != "access-events")).count() == 0
    back = ev.decode_events(messages, "value", keep=["line_id"])
    assert _bag(back.collect()) == _bag(records.collect())


def test_event_lines_round_trip_through_json_files(spark, data_root, scratch):
    sf_dir = os.path.join(data_root, "odd")
    records = batch.read_event_lines(spark, sf_dir).select(*EVENT_FIELDS)
    out = os.path.join(scratch, "events")
    files.write_event_lines(records.limit(10), out)
    files.write_event_lines(records, out)
    back = files.read_events_json(spark, out)
    assert _bag(back.collect()) == _bag(records.collect())
    with open(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".json"))) as fh:
        assert set(json.loads(fh.readline())) == set(EVENT_FIELDS)


def test_event_store_is_partitioned_by_date(spark, data_root, scratch):
    sf_dir = os.path.join(data_root, "sf0.01")
    rows = logs.preprocess_rows(spark, sf_dir)
    out = os.path.join(scratch, "store")
    files.write_event_store(rows, out)
    stored = files.read_event_store(spark, out)
    day = stored.where(F.col("event_date") == F.lit("2026-06-01").cast("date"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    expected = rows.where(F.col("timestamp_iso").startswith("2026-06-01")).count()
    assert day.count() == expected
    assert stored.count() == rows.count()


def test_replayed_payloads_keep_every_other_field(spark, data_root):
    sf_dir = os.path.join(data_root, "odd")
    source = {
        r[0]: json.loads(r[1])
        for r in duckdb.connect().execute(f"SELECT line_id, value FROM '{sf_dir}/event_lines.parquet'").fetchall()
        if _is_object(r[1])
    }
    out = replay.replay_to_topic(spark, sf_dir).collect()
    assert {r.line_id for r in out} == set(source)
    for r in out:
        payload = json.loads(bytes(r.value).decode("utf-8"))
        original = source[r.line_id]
        assert {k: v for k, v in payload.items() if k != "timestamp_iso"} == {
            k: v for k, v in original.items() if k != "timestamp_iso"
        }
        assert payload["timestamp_iso"] == r.event_time.strftime("%Y-%m-%dT%H:%M:%S.%f")


def _is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def test_replay_with_bursts_adds_each_drill(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    out = replay.replay_with_bursts(spark, sf_dir)
    drills = {r.drill_id: r for r in spark.read.parquet(f"{sf_dir}/burst_drills.parquet").collect()}
    per_drill = {r.drill_id: r["count"] for r in out.where("drill_id IS NOT NULL").groupBy("drill_id").count().collect()}
    assert per_drill == {d: r.n for d, r in drills.items()}
    sample = out.where("drill_id IS NOT NULL").dropDuplicates(["drill_id"]).collect()
    for r in sample:
        payload = json.loads(bytes(r.value).decode("utf-8"))
        d = drills[r.drill_id]
        assert (payload["ip"], payload["method"], payload["url"], payload["status"]) == (d.ip, d.method, d.url, d.status)
        assert payload["delta_t"] == 0.0 and payload["original_time"] is None
        assert r.event_time == d.at


def test_preprocess_job_writes_json_and_counts_lines(spark, data_root, scratch):
    sf_dir = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "preprocessed")
    stats = logs.preprocess_logs(spark, os.path.join(sf_dir, "access_log.parquet"), out).collect()[0]
    expected = logs.ingest_stats(spark, sf_dir).collect()[0]
    assert (stats.lines_read, stats.lines_kept) == (expected.lines_read, expected.lines_kept)
    back = files.read_events_json(spark, out)
    assert _bag(back.collect()) == _bag(logs.preprocess_rows(spark, sf_dir).select(*EVENT_FIELDS).collect())


def test_event_file_stream_decodes_like_the_topic(spark, data_root, scratch):
    sf_dir = os.path.join(data_root, "odd")
    lines = spark.read.parquet(f"{sf_dir}/event_lines.parquet")
    folder = os.path.join(scratch, "landing")
    lines.select("value").write.option("lineSep", "\n").text(folder)
    out = os.path.join(scratch, "decoded")
    query = (
        files.stream_event_files(spark, folder)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(scratch, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = spark.read.parquet(out)
    assert _bag(got.collect()) == _bag(batch.read_event_lines(spark, sf_dir).select(*EVENT_FIELDS).collect())
