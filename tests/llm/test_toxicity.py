"""The severity model on held-out texts, all made up for the tests."""

import random

import numpy as np

from surgewatch.llm import toxicity

INSULTS = ["nitwit", "blockhead", "dunderhead"]


def _texts(n, seed):
    pick = random.Random(seed)
    rows = []
    for k in range(n):
        words = ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(pick.randint(5, 60))]
        bad = k % 4 == 0
        for _ in range(pick.randint(1, 4) if bad else 0):
            words.insert(pick.randint(0, len(words)), pick.choice(INSULTS) + pick.choice(["", "s", "ish"]))
        rows.append((k, " ".join(words), int(bad)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = _texts(800, 1)
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows] + [(None, None, "x"), (5000, None, None)], "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows] + [(5000, 1), (None, 1), (6000, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_severity(docs, labels)
    fresh = _texts(400, 2)
    odd = [(None, fresh[0][1], "x"), (9001, None, "x"), (9002, "", None), (9003, "calm " * 90000, "x"), (1, fresh[1][1], "x")]
    got = toxicity.score_severity(spark.createDataFrame([(k, t, "x") for k, t, _ in fresh] + odd, docs.schema), model).collect()
    assert len(got) == 405
    truth = {k: bool(y) for k, _, y in fresh}
    assert sum(r["toxic"] == truth[r["id"]] for r in got if r["id"] in truth) >= 0.98 * 400
    assert not any(r["toxic"] for r in got if r["id"] in (9001, 9002, 9003))
    assert all(0 <= r["severity"] <= 3 for r in got)


def test_severity_rises_with_grade():
    pick = np.random.default_rng(1)
    x = (pick.random((900, 3)) < 0.4).astype(float)
    grade = x.sum(axis=1).astype(int)
    w, t = toxicity.fit_ordinal(x, grade)
    assert (np.diff(t) > 0).all()
    assert ((x @ w)[:, None] > t).sum(axis=1).tolist() == grade.tolist()


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    model = toxicity.fit_severity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score_severity(docs, model).collect() == []
