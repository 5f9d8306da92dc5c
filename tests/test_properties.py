"""Property checks against brute-force versions on generated rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surgewatch.functions.counts import count_value
from surgewatch.operators.sequence import inter_arrival_times
from surgewatch.operators.windows import sliding_window_counts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

micros = st.integers(min_value=-50_000_000, max_value=200_000_000)


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "us bigint").select(
        F.timestamp_micros("us").alias("event_time")
    )


@SETTINGS
@given(
    times=st.lists(micros, min_size=1, max_size=60),
    hot=st.integers(min_value=0, max_value=400),
    geometry=st.sampled_from([(10, 2), (60, 60), (12, 4), (9, 3)]),
)
def test_window_counts_equal_brute_force(spark, times, hot, geometry):
    size, slide = geometry
    values = times + [times[0]] * hot
    got = {
        (r.window_start, r["count"])
        for r in sliding_window_counts(_frame(spark, values), f"{size} seconds", f"{slide} seconds")
        .select(F.unix_micros("window_start").alias("window_start"), "count")
        .collect()
    }
    expected = Counter()
    for us in values:
        first = (us // (slide * 1_000_000)) * slide * 1_000_000
        for k in range(size // slide):
            expected[first - k * slide * 1_000_000] += 1
    assert got == set(expected.items())


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), micros), min_size=1, max_size=40),
    chunk=st.integers(min_value=1, max_value=7),
)
def test_gaps_do_not_depend_on_chunking(spark, rows, chunk):
    data = [(f, i, us) for i, (f, us) in enumerate(rows)]
    df = spark.createDataFrame(data, "file_name string, line_no bigint, us bigint").withColumn(
        "t", F.timestamp_micros("us")
    )
    got = {r.line_no: r.delta_t for r in inter_arrival_times(df, "t", chunk_rows=chunk).collect()}
    last, expected = {}, {}
    for f, i, us in data:
        expected[i] = 0.0 if f not in last else max(0.0, (us - last[f]) / 1e6)
        last[f] = us
    assert got == expected


def _count_reference(text):
    if text is None:
        return 0
    s = text.strip(" ")
    try:
        return int(s)
    except ValueError:
        pass
    try:
        from decimal import Decimal, InvalidOperation

        return int(Decimal(s))
    except (InvalidOperation, ValueError):
        return 0


@SETTINGS
@given(st.lists(st.one_of(
    st.none(),
    st.integers(min_value=-10**6, max_value=10**6).map(str),
    st.decimals(min_value=-10**5, max_value=10**5, places=2, allow_nan=False).map(lambda d: f" {d}"),
    st.sampled_from(["", "x", " 12", "12.0", "7.9", "-7.9", "1 2"]),
), min_size=1, max_size=30))
def test_count_text_coercion(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
    got = {r.i: r.v for r in df.select("i", count_value(F.col("c")).alias("v")).collect()}
    assert got == {i: _count_reference(t) for i, t in enumerate(texts)}
