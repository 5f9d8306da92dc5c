"""Physical plans: built-in expressions only, pruned scans, pushed filters."""

import os

import pytest

from surgewatch.plans import alerts, batch, logs, replay

PLANS = {
    "detect_bursts_batch": batch.detect_bursts_batch,
    "sliding_window_counts": batch.sliding_window_counts,
    "backtest_burst_drills": batch.backtest_burst_drills,
    "preprocess": lambda s, d: logs.preprocess_rows(s, d),
    "detect_bursts_from_raw_logs": logs.detect_bursts_from_raw_logs,
    "rebase_timeline": replay.rebase_timeline,
    "alert_history": alerts.alert_history,
    "alert_status": alerts.alert_status,
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(PLANS[name](spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_event_scan_reads_one_column(spark, data_root):
    df = batch.detect_bursts_batch(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_metrics_filter_reaches_the_scan(spark, data_root):
    df = alerts.threshold_anomalies(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ReadSchema: struct<stream:string,window_end:string,count:string>" in plan


def test_decode_runs_once_after_spread(spark, data_root):
    df = batch.detect_bursts_batch(spark, os.path.join(data_root, "sf0.001"))
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    parsing = [i for i, line in enumerate(lines) if "from_json(" in line]
    assert len(parsing) == 1
    below = "\n".join(lines[parsing[0]:])
    assert "RoundRobinPartitioning" in below


def test_topic_payloads_are_parsed_once_after_the_scan(spark, scratch):
    spark.sql("SELECT 0 AS partition, id AS offset, encode('{\"ip\": \"a\"}', 'UTF-8') AS value FROM range(3)").write.parquet(f"{scratch}/topic_records.parquet")
    rows = batch.decode_event_payloads(spark, scratch)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert [r.ip for r in rows.collect()] == ["a"] * 3
