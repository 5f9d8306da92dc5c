"""How many tasks keep the state of a streaming count, on made-up event lines."""

from surgewatch.plans import streams
from surgewatch.streaming import detector
from surgewatch.streaming.replay import file_archive


def test_a_count_keeps_its_state_in_few_tasks(spark):
    line = '{"timestamp_iso": "2026-06-01T00:00:09", "url": "/x"}'
    archive = file_archive(spark.createDataFrame([(line, "a"), (line, "a")], "value string, file_name string"))
    before = spark.conf.get(detector.SHUFFLE_TASKS)
    spark.conf.set(detector.SHUFFLE_TASKS, "40")
    try:
        run = streams.run_detector(spark, archive)
        assert spark.conf.get(detector.SHUFFLE_TASKS) == "40"
    finally:
        spark.conf.set(detector.SHUFFLE_TASKS, before)
    assert {op["numShufflePartitions"] for p in run.progress for op in p["stateOperators"]} == {detector.STATE_TASKS}
    assert [r["count"] for r in streams.compacted_windows(spark, run).collect()] == [2] * 5
