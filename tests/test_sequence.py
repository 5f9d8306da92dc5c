"""Ordered per-file computations: gaps, re-stamped timelines, line numbering."""

import os
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from surgewatch.operators.sequence import inter_arrival_times, number_lines, rebase_timeline
from surgewatch.plans import replay


def _rows(spark, seconds, file_name="f"):
    data = [(file_name, i + 1, float(s)) for i, s in enumerate(seconds)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, s double").withColumn(
        "t", F.timestamp_micros((F.col("s") * 1e6).cast("bigint"))
    )


def test_gaps_never_negative_and_previous_moves_back(spark):
    df = _rows(spark, [14, 17, 15, 19])
    for chunk in (1, 2, 3, 1 << 20):
        out = inter_arrival_times(df, "t", chunk_rows=chunk).orderBy("line_no").collect()
        assert [r.delta_t for r in out] == [0.0, 3.0, 0.0, 4.0]


def test_gaps_are_per_file_and_carry_across_empty_chunks(spark):
    a = _rows(spark, [1, 2, 4], "a")
    b = _rows(spark, [100, 90, 95.5], "b")
    sparse = spark.createDataFrame([("c", 1, 10.0), ("c", 50, 12.0), ("c", 51, 11.0)], "file_name string, line_no bigint, s double")
    sparse = sparse.withColumn("t", F.timestamp_micros((F.col("s") * 1e6).cast("bigint")))
    out = inter_arrival_times(a.unionByName(b).unionByName(sparse), "t", chunk_rows=4)
    got = {(r.file_name, r.line_no): r.delta_t for r in out.collect()}
    assert got == {
        ("a", 1): 0.0, ("a", 2): 1.0, ("a", 3): 2.0,
        ("b", 1): 0.0, ("b", 2): 0.0, ("b", 3): 5.5,
        ("c", 1): 0.0, ("c", 50): 2.0, ("c", 51): 0.0,
    }


def test_rebase_keeps_gaps_sped_up(spark):
    df = spark.createDataFrame(
        [("f", 1, 0.0), ("f", 2, 3.0), ("f", 3, None), ("f", 4, 4.0), ("f", 5, -2.0), ("g", 6, 10.0)],
        "file_name string, line_id bigint, delta_t double",
    )
    for chunk in (1, 2, 1 << 20):
        out = rebase_timeline(df, "2026-06-01 00:00:00", 2.0, chunk_rows=chunk).orderBy("line_id").collect()
        offsets = [(r.event_time.minute * 60 + r.event_time.second + r.event_time.microsecond / 1e6) for r in out]
        assert offsets == [0.0, 1.5, 1.5, 3.5, 3.5, 5.0]


def test_rebase_matches_exact_sums(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    got = {r.line_id: r.event_time for r in replay.rebase_timeline(spark, sf_dir).collect()}
    rows = duckdb.connect().execute(
        f"SELECT line_id, file_name, value FROM '{sf_dir}/event_lines.parquet' ORDER BY file_name, line_id"
    ).fetchall()
    import json
    from datetime import datetime, timedelta

    start, totals, expected = datetime(2026, 6, 1), {}, {}
    for line_id, file_name, value in rows:
        try:
            obj = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        d = obj.get("delta_t")
        gap = Decimal(repr(d)) if isinstance(d, (int, float)) and not isinstance(d, bool) and d == d and d >= 0 and abs(d) != float("inf") else Decimal(0)
        totals[file_name] = totals.get(file_name, Decimal(0)) + gap
        expected[line_id] = start + timedelta(microseconds=int((totals[file_name] * 1_000_000 / 2).to_integral_value()))
    assert set(got) == set(expected)
    assert all(abs((got[k] - expected[k]).total_seconds()) <= 1e-6 for k in expected)


def test_number_lines_recovers_file_order(spark, scratch):
    # Made-up text logs: two files, one large enough to be read in several splits.
    big = [f"line {i}" for i in range(20000)]
    small = ["x", "", "z"]
    for name, lines in (("a.log", big), ("b.log", small)):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        raw = spark.read.text(scratch).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("mid"),
            "value",
        )
        assert raw.rdd.getNumPartitions() > 1
        out = number_lines(raw).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in out:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = (r.line_id, r.value)
    assert [by_file["a.log"][i + 1][1] for i in range(len(big))] == big
    assert [by_file["b.log"][i + 1][1] for i in range(3)] == small
    ids = sorted(v[0] for f in by_file.values() for v in f.values())
    assert ids == list(range(len(big) + 3))
