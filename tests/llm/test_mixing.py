"""Mixing keeps every source within a block of its target."""

from collections import Counter

import pytest

from surgewatch.llm import mixing

SCHEMA = "doc_id bigint, source string, slot string, name int, text string"


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1}, {"a": 5, "b": 3, "c": 1.7, "d": 0.001}, {str(k): k + 1 for k in range(40)}, {"a": 1}])
def test_deviation_is_below_one_block(weights):
    slots = mixing.shares(weights)
    period, served = sum(slots.values()), Counter()
    order = mixing.schedule(slots)
    for n, (source, block, slot) in enumerate(order):
        assert slot == n and block == served[source]
        served[source] += 1
        assert all(abs(served[s] - slots[s] * (n + 1) / period) < 1 for s in slots)
    assert served == slots


@pytest.mark.parametrize("weights", [{"a": 1 / 3, "b": 1 / 3, "c": 1 / 3}, {"a": 0.0003, "b": 0.9997}, {"a": 0.15, "b": 0.6, "c": 0.25}])
def test_deviation_stays_below_one_block_for_ever(weights):
    slots, served, n = mixing.shares(weights), Counter(), 0
    order = mixing.schedule(slots)
    for _ in range(100):
        for source, _, _ in order:
            served[source] += 1
            n += 1
            assert abs(served[source] - n * weights[source]) < 1 + 1e-6


def test_documents_are_placed_by_the_schedule(spark):
    rows = [(k, "ab"[k % 3 == 0], "x", 1, "t") for k in range(4000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 3, "b": 1}).collect()
    order = mixing.schedule({"a": 3, "b": 1})
    turns = {(s, turn): slot for s, turn, slot in order}
    count = {"a": 3, "b": 1}
    assert all(r["slot"] == r["block"] // count[r["source"]] * 4 + turns[r["source"], r["block"] % count[r["source"]]] for r in got)
    assert len({(r["slot"], r["place"]) for r in got}) == len(rows)


def test_every_document_gets_one_place(spark):
    rows = [(k, "abcd"[min(3, k % 7)], "x", 1, "t") for k in range(3000)] + [(k, None, None, None, None) for k in range(5000, 5100)]
    rows += [rows[0], (None, "a", "x", 1, "")]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 2, "b": 1}, payload=["doc_id", "text"]).collect()
    assert Counter((r["id"], r["source"]) for r in got) == Counter(r[:2] for r in rows)
    assert len({(r["slot"], r["place"]) for r in got}) == len(got)
    assert all(r["payload"]["doc_id"] == r["id"] for r in got)
    assert {s: n for s, n in Counter((r["source"], r["block"]) for r in got).items() if n > 32} == {}
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
