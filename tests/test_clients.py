"""Clients, slow rises and what lies behind a burst, against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surgewatch.config import use_utc
from surgewatch.operators import bursts, clients, trends, windows

START = dt.datetime(2026, 6, 1)


def _requests(spark, rows):
    """Made-up requests: seconds after the start, arrival delay in seconds, client, URL."""
    use_utc(spark)
    base = int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    rows = [(base + round(s * 1e6), base + round((s + d) * 1e6), ip, url) for s, d, ip, url in rows]
    rows = spark.createDataFrame(rows, "t bigint, v bigint, ip string, url string")
    return rows.select(F.timestamp_micros("t").alias("event_time"), F.timestamp_micros("v").alias("arrival"), "ip", "url")


def _seconds(text):
    return (dt.datetime.fromisoformat(str(text)) - START).total_seconds()


def test_burst_sources_and_earliest_alerts(spark):
    dice = random.Random(2)
    rows = [(dice.choice([100, 103.5, 111.999999, 400, dice.uniform(0, 600)]), dice.choice([0, 0, 1.5, 90, -2]),
             dice.choice(["a", "a", "a", "A", None]), dice.choice(["/", "/x"])) for _ in range(900)]
    requests = _requests(spark, rows).cache()
    series = windows.sliding_window_counts(requests)
    episodes = windows.anomaly_episodes(series, 50)
    got = bursts.burst_sources(requests, episodes).collect()
    spans = {(_seconds(r.episode_start), _seconds(r.episode_end)) for r in episodes.collect()}
    want = Counter((a, b, ip, url) for a, b in spans for s, _, ip, url in rows if a <= s < b)
    assert {(_seconds(r.burst_start), _seconds(r.burst_end), r.ip, r.url): r.requests for r in got} == want and len(spans) > 1

    inside = defaultdict(list)
    for s, d, _, _ in rows:
        for k in range(5):
            inside[int(s // 2) * 2 - 2 * k].append((s, s + d))
    want = {w: (sorted(s for s, _ in held)[50], sorted(v for _, v in held)[50]) for w, held in inside.items() if len(held) > 50}
    got = bursts.earliest_alerts(requests, series, 50).select("window_start", F.col("crossed_at").cast("string"), F.col("visible_at").cast("string"), "delay_s")
    got = {_seconds(r[0]): (_seconds(r[1]), _seconds(r[2]), r[3]) for r in got.collect()}
    assert got == {w: (pytest.approx(s, abs=2e-6), pytest.approx(v, abs=2e-6), pytest.approx(v - s, abs=2e-6)) for w, (s, v) in want.items()}


@pytest.mark.parametrize("chunk", [60, 61, 500])
def test_slow_rises_match_a_plain_loop(spark, chunk):
    use_utc(spark)
    dice = random.Random(4)
    series = [(m, dice.randrange(20, 40) + (m // 40 if m > 900 else 0)) for m in range(2100) if dice.random() < 0.95]
    want, excess = [], 0
    for i, (_, count) in enumerate(series):
        past = [c for _, c in series[max(0, i - 60):i]]
        expected = -(-5 * sum(past) // (4 * len(past))) if past else count
        excess = max(0, excess + count - expected) if i else 0
        want.append((count, expected, excess, excess > 20))
    rows = spark.createDataFrame([(START + dt.timedelta(minutes=m), c) for m, c in series], "window_start timestamp, count bigint")
    got = trends.gradual_rises(rows.repartition(5), 20, chunk=chunk).orderBy("window_start").drop("window_start")
    assert [tuple(r) for r in got.collect()] == want and any(r[3] for r in want)


def test_visits_join_in_any_split(spark):
    dice = random.Random(6)
    rows = [(dice.choice([0, 1800, 3600.000001, dice.uniform(0, 86400)]), 0, dice.choice(["a", "b", "c", None]), "/") for _ in range(150)]
    want = []
    for ip in "abc":
        for s in sorted(round(s, 6) for s, _, who, _ in rows if who == ip):
            if want and want[-1][0] == ip and round(s - want[-1][2], 6) <= 1800:
                want[-1][2:] = [s, want[-1][3] + 1]
            else:
                want.append([ip, s, s, 1])
    parts = [clients.client_visits(_requests(spark, rows[i::3])) for i in range(3)]
    joined = clients.join_visits(clients.join_visits(parts[2].unionByName(parts[0])).unionByName(parts[1]))
    for visits in (joined, clients.client_visits(_requests(spark, rows))):
        got = visits.select("ip", F.col("visit_start").cast("string"), F.col("visit_end").cast("string"), "requests").collect()
        assert sorted([r[0], _seconds(r[1]), _seconds(r[2]), r[3]] for r in got) == [[ip, pytest.approx(a), pytest.approx(b), n] for ip, a, b, n in sorted(want)]


def test_heavy_clients_within_the_stated_error(spark):
    dice = random.Random(8)
    rows = [(dice.uniform(0, 4 * 3600), 0, f"c{int(dice.paretovariate(0.6)) % 3000}", "/") for _ in range(20_000)]
    rows += [(5 * 3600 + i, 0, f"one-off {i}", "/") for i in range(2500)]  # an hour in which nobody stands out
    summary = clients.heavy_clients(_requests(spark, rows)).cache()
    assert summary.groupBy("hour").count().agg(F.max("count")).first()[0] <= 1001
    exact = Counter(r[2] for r in rows)
    day = {r.ip: r for r in clients.heaviest_clients(summary, "day").collect()}
    n = len(rows)
    assert all(r.total == n and exact[ip] - n / 1000 <= r.requests <= exact[ip] and exact[ip] >= 0.009 * n for ip, r in day.items())
    assert all(ip in day for ip, count in exact.items() if count >= n / 100) and day


def test_an_hours_summary_reads_the_requests_once(spark, scratch):
    times = "timestamp_seconds(id * 900) AS event_time"
    spark.range(8).selectExpr(times, "if(id = 0, null, 'a') AS ip").write.parquet(f"{scratch}/requests")
    summary = clients.heavy_clients(spark.read.parquet(f"{scratch}/requests"))
    assert sorted((r.hour.hour, r.ip or "", r.requests) for r in summary.collect()) == [(0, "", 3), (0, "a", 3), (1, "", 4), (1, "a", 4)]
    plan = summary._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1
