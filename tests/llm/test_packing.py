"""Packing is an exact round trip; all texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from surgewatch.llm import packing

SCHEMA = "doc_id bigint, text string, offset string, sequence int"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts(n, seed):
    pick = random.Random(seed)
    letters = "abcdeéß'ΣÅ0123.,!<|>́\xa0\x1c\x85🙂"
    return ["".join(pick.choice(letters + " \n\t") for _ in range(pick.choice([0, 1, 30, 900]))) for _ in range(n)]


def test_word_by_word_ids_equal_the_tokenizer(tokenizer_path):
    words = packing.WordTokenizer(tokenizer_path)
    texts = _texts(300, 1) + ["a <|endoftext|> b", "it's we'll DON'T", "ΟΔΟΣ ΟΔΟΣ", "Über, STRASSE. straße!? naïve; e\u0301t\u00e9 \u212b K\u212a İx"]
    for text in texts:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_full_sequence(spark, monkeypatch, tokenizer_path):
    monkeypatch.setattr(packing, "SHARD_DOCS", 40)
    texts = _texts(150, 2)
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(500, None, "x", 1), (None, "a b", None, None), (501, "long words " * 20000, "x", 1)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(2), tokenizer_path).collect()
    words = packing.WordTokenizer(tokenizer_path)
    for key, text, *_ in rows:
        own = sorted((p for p in pieces if p["id"] == key), key=lambda p: p["start"])
        want = [*np.frombuffer(words.ids(text or ""), "<u4").tolist(), 1]
        assert np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist() == want
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own[:-1]]).tolist()
        assert {p["doc_tokens"] for p in own} == {len(want)}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0] + [n for _, n in parts[:-1]]).tolist()
        total = sum(n for _, n in parts)
        assert total <= 2048 and total & (total - 1) == 0


def test_neighbours_share_rare_tokens():
    pick = np.random.default_rng(1)
    texts = [np.concatenate([pick.integers(10, 20, 30), np.full(3, 100 + k % 5), [1]]).astype("<u4") for k in range(50)]
    frequency = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=105)
    index = packing.Index(texts, np.log1p((50 - frequency + 0.5) / (frequency + 0.5)))
    index.take(0)
    assert {k % 5 for k in index.neighbours(0)[:9]} == {0}


def test_empty_table(spark, tokenizer_path):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path).collect() == []


def test_similar_documents_meet_from_all_over_the_corpus(spark, monkeypatch, tokenizer_path):
    monkeypatch.setattr(packing, "SHARD_DOCS", 40)
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(2))
    topics = ["river", "engine", "doctor", "piano", "castle", "planet", "soccer", "butter", "window", "lawyer"]
    # Neighbouring rows are of different topics, so each topic is spread over all rows.
    rows = [(k, " ".join([*(word() for _ in range(60)), *[topics[k // 40]] * 3]), "x", 1) for k in range(400)]
    rows = [rows[k % 10 * 40 + k // 10] for k in range(400)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1), tokenizer_path).orderBy("sequence", "offset").collect()
    pairs = [(a["id"] // 40, b["id"] // 40) for a, b in zip(pieces, pieces[1:]) if a["sequence"] == b["sequence"]]
    assert sum(a == b for a, b in pairs) > 0.8 * len(pairs)
    place = {r[0]: k for k, r in enumerate(rows)}
    assert max(abs(place[a["id"]] - place[b["id"]]) for a, b in zip(pieces, pieces[1:]) if a["sequence"] == b["sequence"]) > 200
