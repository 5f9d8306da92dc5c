"""SimHash grouping against brute force; all texts are made up for the tests."""

import random

import numpy as np
import xxhash

from surgewatch.llm import simhash

SCHEMA = "doc_id bigint, text string, fingerprint string, id int, root int"


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(rows, reach):
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    prints = [_plain_fingerprint(r[1]) for r in rows]
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= reach:
                parent[top(i)] = top(j)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[top(i)] = min(least.get(top(i), r[0]), r[0])
    return [(r[0], prints[i], least.get(top(i))) for i, r in enumerate(rows)]


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 40)
    monkeypatch.setattr(simhash, "LEAF", 8)
    pick = random.Random(5)
    rows = []
    for k in range(60):
        words = ["".join(pick.choice("abcdeé") for _ in range(4)) for _ in range(pick.choice([1, 2, 3, 40, 300]))]
        for c in range(pick.randint(1, 6)):
            rows.append((10 * k + c, " ".join(words), "x", 1, 1))
            words[pick.randrange(len(words))] = "Changed" + str(c)
    rows += [(900, None, "x", 1, 1), (901, "", None, 1, None), (902, " \n", "x", 1, 1), (None, rows[3][1], "x", 1, 1), rows[8],
             (905, "tie tie tie tie", "x", 1, 1), (906, "long " * 70000, "x", 1, 1)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in got), key=key) == sorted(_groups(rows, 2), key=key)


def test_links_of_random_fingerprints_are_complete():
    pick = np.random.default_rng(2)
    base = pick.integers(0, 1 << 63, 3000).astype(np.uint64)
    near = base[:1500] ^ (np.uint64(1) << pick.integers(0, 64, 1500).astype(np.uint64))
    points = np.unique(np.concatenate([base, near]))
    tree, found = simhash.upper_tree(points[::10], 8), set()
    shards = {}
    for shard, which, lives in simhash.route(tree, points, 2):
        shards[shard] = (points[which][lives], points[which])
    for own, all_ in shards.values():
        found |= {tuple(sorted(p)) for p in simhash.close_pairs(own, all_, 2).T.tolist()}
    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    assert len(shards) > 1
    assert found == {tuple(sorted(p)) for p in zip(points[i].tolist(), points[j].tolist())}


def test_long_chain_is_one_group(spark, tmp_path):
    edges = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(100, 99)], "a bigint, b bigint")
    got = {r["a"]: r["root"] for r in simhash.connected(edges, str(tmp_path)).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, 100: 99}


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
