"""Access-log grammar, log times, gaps and ingest counts."""

import os
import re
from datetime import datetime, timezone

import duckdb
import pytest
from surgewatch.plans import logs

# Made-up log lines covering each grammar rule; line 10 is empty.
F1_LINES = [
    '203.0.113.5 - - [22/Jan/2019:03:56:14 +0330] "GET /home HTTP/1.1" 200 512 "-" "UA" "-"',
    '203.0.113.6 - - [22/Jan/2019:03:56:17 +0330] "GET /logo.png HTTP/1.1" 200 90',
    '203.0.113.7 - - [22/Jan/2019:03:56:15 +0000] "POST /a b HTTP/1.0" 401 0',
    '203.0.113.8 - alice [22/Jan/2019:03:56:16 +0330] "GET /me HTTP/1.1" 200 7',
    '203.0.113.9 - - [22/Jan/2019:03:56:16 +0330] "GET /h2 HTTP/2.0" 200 7',
    '203.0.113.10 - - [22/Jan/2019:03:56:16 +0330] "GET /cached HTTP/1.1" 304 -',
    '203.0.113.11 - - [31/Feb/2019:03:56:16 +0330] "GET /bad-date HTTP/1.1" 200 7',
    '2001:db8::1 - - [22/Jan/2019:03:56:16 +0330] "GET /v6 HTTP/1.1" 200 7',
    '::ffff:999.0.0.1 - - [22/JAN/2019:3:56:19 +0330] "GET /x.PNG HTTP/1.1" 200 7',
    "",
]


def _lines(spark, values, file_name="/logs/a.log"):
    rows = [(i, file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, value string")


def _brute_force(rows):
    pattern = re.compile(r'(\d+\.\d+\.\d+\.\d+) - - \[(.*?)\] "(\w+) (.*?) HTTP/1\.\d+" (\d+) (\d+)')
    expected, last = {}, {}
    for line_id, file_name, _line_no, value in rows:
        m = pattern.search(value) if value is not None else None
        if not m:
            continue
        try:
            t = datetime.strptime(m.group(2).split(" ")[0], "%d/%b/%Y:%H:%M:%S")
        except ValueError:
            continue
        prev = last.get(file_name)
        delta = 0.0 if prev is None else max(0.0, (t - prev).total_seconds())
        last[file_name] = t
        expected[line_id] = (m.group(1), t.isoformat(), m.group(2), m.group(3), m.group(4), int(m.group(5)), delta)
    return expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_preprocess_matches_line_by_line_parser(spark, data_root, sf):
    sf_dir = os.path.join(data_root, sf)
    rows = duckdb.connect().execute(
        f"SELECT line_id, file_name, line_no, value FROM '{sf_dir}/access_log.parquet' ORDER BY file_name, line_no"
    ).fetchall()
    expected = _brute_force(rows)
    got = {r[0]: tuple(r[1:]) for r in logs.preprocess_rows(spark, sf_dir).collect()}
    assert got == expected
    stats = logs.ingest_stats(spark, sf_dir).collect()[0]
    assert (stats.lines_read, stats.lines_kept) == (len(rows), len(expected))
    rejected = logs.rejected_lines(spark, sf_dir).select("line_id").collect()
    assert len(rejected) + len(expected) == len(rows)
    assert not ({r.line_id for r in rejected} & set(expected))
