"""Tables kept current from a stream: landed events, visits, and merged runs."""

import json
import os

from pyspark.sql import functions as F

from surgewatch.config import use_utc
from surgewatch.plans import batch, bursts
from surgewatch.sources import metrics_store as store
from surgewatch.sources import runs
from surgewatch.streaming.landing import EventLanding, create_event_table, read_landed_events, read_quarantine
from surgewatch.streaming.visits import VisitSink, read_visits

RECORDS = "topic string, partition int, offset bigint, value binary"


def _record(offset, value, partition=0):
    return "t", partition, offset, value if value is None else bytearray(value)


def _event(time, ip="a"):
    return json.dumps({"ip": ip, "url": "/x", "status": "x", "timestamp_iso": time}).encode()


def test_records_are_landed_once_however_far_apart(spark, scratch):
    use_utc(spark)
    # Made-up records: copies come back many batches later, and a batch runs again after a failure.
    early, late = _record(0, _event("2026-06-01T00:00:00")), _record(5, _event("\t2026-06-02 23:59:59Z"))
    bad = [_record(1, b"\xff\x00"), _record(2, None), _record(3, b'{"url":"/a"} {}'), _record(4, b'{"url":"/a"}')]
    batches = [[early, early, *bad], [late], [_record(0, early[3], 1)], [late, early, bad[0], _record(6, _event("2026-06-01T05:00:00"))]]
    create_event_table(spark, scratch)
    landing = EventLanding(scratch)
    for number, rows in enumerate(batches):
        for _ in range(1 + number % 2):
            landing(spark.createDataFrame(rows, RECORDS), number)
    got = read_landed_events(spark, scratch).orderBy("offset", "partition").collect()
    assert [(r.partition, r.offset, r.status, str(r.event_date)) for r in got] == [
        (0, 0, None, "2026-06-01"), (1, 0, None, "2026-06-01"), (0, 5, None, "2026-06-02"), (0, 6, None, "2026-06-01")]
    assert sorted(map(tuple, read_quarantine(spark, scratch).collect())) == sorted(bad)


def test_landed_events_are_the_readable_records_of_the_topic(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    got = bursts.land_topic_events(spark, sf_dir).select("partition", "offset", "url", "event_time")
    rows = batch.timed_topic_events(spark, sf_dir)
    assert got.count() == got.select("partition", "offset").distinct().count()
    keyed = spark.read.parquet(f"{sf_dir}/topic_records.parquet").select("topic", "partition", "offset").distinct().count()
    assert 0 < got.count() < keyed
    assert got.select("url", "event_time").exceptAll(rows.select("url", "event_time")).count() == 0
    assert rows.where("event_time is not null").select("event_time").distinct().count() == got.select("event_time").distinct().count()


def test_a_batch_of_visits_that_runs_again_counts_once(spark, scratch):
    use_utc(spark)
    times = [f"2026-06-01T{h:02d}:{m:02d}:00" for h in (0, 3) for m in range(0, 60, 5)]
    sink = VisitSink(scratch)
    for number, time in enumerate(times):  # enough batches to be merged twice
        for _ in range(2 if number in (9, 10, 11, 23) else 1):
            sink(spark.createDataFrame([_record(number, _event(time))], RECORDS), number)
    visits = read_visits(spark, scratch).orderBy("visit_start").select(F.date_format("visit_end", "HH:mm"), "requests")
    assert [tuple(r) for r in visits.collect()] == [("00:55", 12), ("03:55", 12)]
    assert len(runs.live_runs(spark, scratch)) < 12
    sink(spark.createDataFrame([_record(99, _event("2026-06-01T01:25:00"))] + [
        _record(100 + m, _event(f"2026-06-01T0{1 + m // 60}:{m % 60:02d}:00")) for m in range(50, 120, 25)], RECORDS), 24)
    assert [r.requests for r in read_visits(spark, scratch).collect()] == [28]


def test_merged_batches_stay_whole_and_can_be_retried(spark, scratch):
    path = os.path.join(scratch, "metrics")
    kind = "window_start string, window_end string, count bigint"

    def row(count):
        return spark.createDataFrame([("a", "b", count), ("a", "b", count)], kind)

    want = {}
    for number in range(34):
        stream = ("", "a/b=%")[number % 2]
        reader = store.read_window_metrics(spark, path) if number % 7 == 0 else None
        store.append_batch(row(number), path, number, stream)
        store.merge_batches(spark, path)
        if reader is not None:  # a reader that began before the merge still sees its rows
            assert reader.count() == 2 * len(want)
        want[stream, number] = str(number)
    store.append_batch(row(-1), path, 0, "")
    want["", 0] = "-1"
    rows = store.read_window_metrics(spark, path).collect()
    assert sorted((r.stream, r.batch_id, r["count"]) for r in rows) == sorted((*k, v) for k, v in want.items() for _ in range(2))
    assert len(runs.live_runs(spark, path)) < 10 and len(os.listdir(path)) < 25
    store.reset_metrics_table(spark, path)
    assert store.read_window_metrics(spark, path).count() == 0


def test_of_two_merges_of_one_run_the_first_counts(spark, scratch):
    rows = spark.range(1)
    a, b = runs.add_run(rows, scratch), runs.add_run(rows, scratch)
    runs.add_run(spark.range(2), scratch, 1, {a, b})
    runs.add_run(spark.range(2), scratch, 1, {b})
    assert runs.read_runs(spark, scratch, "id bigint").count() == 2


def test_drills_are_judged_as_in_batch(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    from surgewatch.plans.replay import replay_with_bursts

    messages = replay_with_bursts(spark, sf_dir)
    counts = batch.event_series(batch.ev.with_event_time(batch.ev.decode_events(messages)))
    want = batch.drill_verdicts(spark.read.parquet(f"{sf_dir}/burst_drills.parquet"), counts)
    got = bursts.live_burst_drill(spark, sf_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.detected for r in got.collect()} == {True, False}
