"""Event payload decoding, encoding, event times and the static-asset filter."""

import json

from pyspark.sql import functions as F

from surgewatch.operators import events as ev
from surgewatch.schema import EVENT_FIELDS

BASE = {
    "ip": "203.0.113.5",
    "timestamp_iso": "2019-01-22T03:56:14",
    "original_time": "22/Jan/2019:03:56:14 +0330",
    "method": "GET",
    "url": "/home",
    "status": 200,
    "delta_t": 0.0,
}


def _decode(spark, values, binary=False):
    kind = "binary" if binary else "string"
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"k int, value {kind}")
    return {r.k: r for r in ev.decode_events(df, keep=["k"]).collect()}


def test_decoding_rules(spark):
    variants = [
        json.dumps(BASE),
        json.dumps({**BASE, "extra": [1, 2]}),
        json.dumps({**BASE, "timestamp_iso": "2019-01-22T03:56:14.123456"}),
        json.dumps({**BASE, "status": "x"}),
        "{bad",
        json.dumps({k: v for k, v in BASE.items() if k != "url"}),
        json.dumps({**BASE, "url": 5}),
        "[1, 2]",
        "null",
        "",
        None,
        json.dumps({**BASE, "delta_t": 3}),
        json.dumps({**BASE, "url": "café ñ"}),
    ]
    got = _decode(spark, variants)
    assert tuple(got[0][f] for f in EVENT_FIELDS) == tuple(BASE[f] for f in EVENT_FIELDS)
    assert got[1].url == "/home"
    assert got[2].timestamp_iso.endswith(".123456")
    assert got[3].status is None and got[3].url == "/home"
    for k in (4, 7, 8, 9, 10):
        assert all(got[k][f] is None for f in EVENT_FIELDS), k
    assert got[5].url is None and got[5].ip == "203.0.113.5"
    assert got[6].url is None
    assert got[11].delta_t == 3.0
    assert got[12].url == "café ñ"


def test_invalid_utf8_bytes_give_nulls(spark):
    good = json.dumps(BASE).encode()
    bad = json.dumps(BASE).encode().replace(b"203", b"\xff\xfe")
    got = _decode(spark, [bytearray(good), bytearray(bad)], binary=True)
    assert got[0].url == "/home"
    assert all(got[1][f] is None for f in EVENT_FIELDS)


def test_encode_then_decode_round_trip(spark):
    rows = [
        ("a", "2026-06-01T00:00:00", None, "GET", "/x é", 200, 1.5),
        (None, None, None, None, None, None, None),
        ("b", " 2026-06-01 00:00:01.5 ", "o", "post", "", -1, 1e-7),
    ]
    df = spark.createDataFrame(rows, ", ".join(
        f"{f} {t}" for f, t in zip(EVENT_FIELDS, ["string"] * 5 + ["int", "double"])
    ))
    encoded = ev.encode_events(df)
    for r in encoded.collect():
        assert set(json.loads(r.value)) == set(EVENT_FIELDS)
    back = ev.decode_events(encoded).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_event_time_reading(spark):
    texts = [
        "2026-06-01T10:15:00", "2026-06-01 10:15:00", "2026-06-01T10:15:00.5Z", " 2026-06-01T12:15:00+02:00 ",
        "x", "", None, "01/06/2026 10:15", "2026-13-01T00:00:00", "2026-06-31T00:00:00",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, timestamp_iso string")
    got = {r.k: r.event_time for r in ev.with_event_time(df).collect()}
    assert got[0] == got[1] == got[3]
    assert got[2].microsecond == 500000
    assert all(got[k] is None for k in range(4, 10))


def test_static_filter_is_exact_and_case_sensitive(spark):
    urls = ["/a.png", "/a.jpg", "/a.PNG", "/a.png?v=1", "/a.jpeg", "/a.css", "/a.js", "", None, "/x"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    kept = sorted(r.url for r in ev.filter_static_assets(df).collect())
    assert kept == sorted(["/a.PNG", "/a.png?v=1", "/a.jpeg", "/a.css", "/a.js", "", "/x"])


def test_inject_burst_and_drills(spark):
    df = spark.createDataFrame([("1", "/x")], "ip string, url string")
    planted = ev.inject_burst(df, "2019-01-22 03:56:50.000", 500)
    assert planted.count() == 501
    assert planted.where(F.col("url") == "/login-attack").select("ip").distinct().collect()[0].ip is None
    drills = spark.createDataFrame(
        [(1, "2026-06-01 10:00:00", 130, None, None, "/a", None), (2, "2026-06-01 11:00:00", 1, "9.9.9.9", "POST", "/b", 401)],
        "drill_id bigint, at string, n int, ip string, method string, url string, status int",
    ).withColumn("at", F.to_timestamp("at"))
    rows = ev.drill_rows(drills)
    counts = {r.drill_id: r["count"] for r in rows.groupBy("drill_id").count().collect()}
    assert counts == {1: 130, 2: 1}
    assert rows.select(*EVENT_FIELDS).where("drill_id = 1").distinct().count() == 1
    assert rows.where("drill_id = 2").collect()[0].timestamp_iso == "2026-06-01 11:00:00.000000"


def test_a_payload_is_parsed_once_for_all_fields(spark):
    rows = ev.decode_events(spark.createDataFrame([(json.dumps(BASE),)], "value string"))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert tuple(rows.first()) == tuple(BASE.values())
