"""Repeat removal against brute force over small texts made up for the tests."""

import random

import numpy as np
import pytest

from surgewatch.llm import repeated_bytes, repeated_words, shared_windows

SCHEMA = "doc_id bigint, text string, id string, kept int"


def _texts(seed):
    """Made-up documents with shared passages, copies, odd white space and odd rows."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abé") for _ in range(pick.randint(1, 6)))
    passage = " ".join(word() for _ in range(90))
    rows = []
    for k in range(60):
        body = [" ".join(word() for _ in range(pick.randint(0, 60)))]
        if k % 3:
            a = pick.randint(0, 200)
            body.append(passage[a : a + pick.randint(30, 400)])
        body.append("\n\t".join(word() for _ in range(pick.randint(0, 30))))
        rows.append((k, " ".join(body), "x", 1))
    rows += [(100, rows[3][1], None, None), (101, None, "x", 1), (102, "", "x", 1), (103, "ab " * 300, "x", 1), (7, rows[9][1], "x", 1)]
    return rows + [(None, rows[4][1], "x", 1), rows[5]]


def _spans(n, hits, width):
    inside = np.zeros(n, bool)
    for a in hits:
        inside[a : a + width] = True
    return inside


@pytest.mark.parametrize("crowded", [4000, 3])
def test_later_copies_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(shared_windows, "CROWDED", crowded)
    monkeypatch.setattr(shared_windows, "CHUNK_BYTES", 3000)
    rows = _texts(1)
    low = -(1 << 63)
    least = {}
    for key, text, *_ in rows:
        data = (text or "").encode()
        for a in range(len(data) - 49):
            s = data[a : a + 50]
            least[s] = min(least.get(s, 1 << 62), low if key is None else key)
    want = []
    for key, text, *_ in rows:
        data = (text or "").encode()
        own = low if key is None else key
        inside = _spans(len(data), [a for a in range(len(data) - 49) if least[data[a : a + 50]] < own], 50)
        want.append((str(key), bytes(np.frombuffer(data, np.uint8)[~inside]), int(inside.sum())))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [(str(r["id"]), bytes(r["kept"]), sum(r["count"])) for r in repeated_bytes.remove_later_copies(docs).collect()]
    assert sorted(got) == sorted(want)
    assert any(w[2] for w in want)


@pytest.mark.parametrize("crowded", [4000, 3])
def test_repeated_words_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(shared_windows, "CROWDED", crowded)
    monkeypatch.setattr(shared_windows, "CHUNK_BYTES", 3000)
    rows = _texts(2)
    seen = {}
    cut = [(text or "").encode().split() for _, text, *_ in rows]
    for words in cut:
        for a in range(len(words) - 34):
            seen[tuple(words[a : a + 35])] = seen.get(tuple(words[a : a + 35]), 0) + 1
    want = []
    for (key, *_), words in zip(rows, cut):
        inside = _spans(len(words), [a for a in range(len(words) - 34) if seen[tuple(words[a : a + 35])] > 1], 35)
        want.append((str(key), b" ".join(w for w, x in zip(words, inside) if not x), len(words), int(inside.sum())))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [(str(r["id"]), bytes(r["kept"]), r["n_units"], sum(r["count"])) for r in repeated_words.remove_repeated_words(docs).collect()]
    assert sorted(got) == sorted(want)
    assert any(w[3] for w in want)


@pytest.mark.parametrize("remove", [repeated_bytes.remove_later_copies, repeated_words.remove_repeated_words])
def test_empty_table(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).collect() == []


def test_longest_previous_factors_equal_brute_force():
    pick = np.random.default_rng(3)
    text = pick.integers(97, 99, 300).astype(np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, 12)
    owners = pick.integers(0, 40, len(suffixes))
    factor, holder = repeated_bytes.longest_previous_factors(suffixes, owners, 1)
    for i, row in enumerate(suffixes):
        lengths = [int(np.argmax(np.append(row != other, True))) for j, other in enumerate(suffixes) if owners[j] < owners[i]]
        assert factor[i] == max(lengths, default=0)
        assert holder[i] < owners[i] or not factor[i]
