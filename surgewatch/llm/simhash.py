"""Group near-duplicate documents by SimHash fingerprints and vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen
fingerprint: those within a radius go to one side, the rest to the other. Two
fingerprints at most ``d`` bits apart differ by at most ``d`` in their distance
to any vantage point (triangle inequality). So a fingerprint needs to be looked
for on the far side of a split only if it lies within ``d`` of the boundary.

The top of the tree is built from a bounded sample and cuts all distinct
fingerprints into shards. Each fingerprint lives in one shard and also visits
those whose boundary is near. Every shard goes on splitting by the same rule
until brute force is cheap, so the pairs found are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.config import new_work_dir

# Fingerprints sampled for each shard to place the upper vantage points, and the most shards they may make.
SAMPLE = 64
SHARDS = 1 << 11
# Distinct fingerprints per shard aimed at, and those compared by brute force.
SHARD_ROWS = 1 << 14
LEAF = 512


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """A signed 64-bit SimHash: a bit is 1 if set in over half the hashes of the
    text's word shingles. A-Z are lower-cased; words are split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    clean = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = max(len(words) - shingle + 1, 1)
    starts = [0, *(ends[: first - 1] + 1).tolist()]
    stops = ends[-first:].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(clean[a:b], 42) for a, b in zip(starts, stops)), "<u8", first)
    # Adding up bytes whose bits are spread over eight lanes counts eight bit positions at once.
    ones = np.zeros(64, np.int64)
    for at in range(0, first, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > first, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: ``id`` and its ``fingerprint`` as a signed long
    (zero for a null text and for one without words)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "id bigint, fingerprint bigint")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that part the points evenly with few of them near
    the boundary, or None if no radius parts them."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        counts = np.bincount(_distance(points, vantage), minlength=65)
        inside = np.cumsum(counts)
        for radius in np.flatnonzero((inside >= len(points) // 4) & (inside <= len(points) - len(points) // 4)).tolist():
            near = counts[max(0, radius - 1) : radius + 3].sum()
            if best is None or near < best[0]:
                best = (near, vantage, radius)
    return best and best[1:]


def upper_tree(sample: np.ndarray, leaves: int):
    """Nested (vantage point, radius, inner, outer) down to numbered shards."""
    shards = 0

    def grow(points: np.ndarray, wanted: int):
        nonlocal shards
        split = _split(points) if wanted > 1 and len(points) > 8 else None
        if split is None:
            shards += 1
            return shards - 1
        inside = _distance(points, split[0]) <= split[1]
        return (*split, grow(points[inside], wanted // 2), grow(points[~inside], wanted - wanted // 2))

    return grow(sample, leaves)


def route(tree, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per shard, which points come to it and whether each lives there."""
    todo = [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, which, lives = todo.pop()
        if not len(which):
            continue
        if isinstance(node, int):
            yield node, which, lives
            continue
        vantage, radius, inner, outer = node
        far = _distance(points[which], vantage).astype(np.int64)
        go = far <= radius + reach
        todo.append((inner, which[go], lives[go] & (far[go] <= radius)))
        go = far > radius - reach
        todo.append((outer, which[go], lives[go] & (far[go] > radius)))


def close_pairs(points: np.ndarray, seekers: np.ndarray, reach: int) -> np.ndarray:
    """Every (point, seeker) at most ``reach`` bits apart, as two rows; found by
    splitting points around vantage points and sending seekers where they may match."""
    found, todo = [np.empty((2, 0), np.uint64)], [(points, seekers)]
    while todo:
        points, seekers = todo.pop()
        split = _split(points) if len(points) > LEAF and len(seekers) else None
        if split is None:
            for a in range(0, len(points), LEAF):
                block = points[a : a + LEAF]
                for b in range(0, len(seekers), 4 * LEAF):
                    near = seekers[b : b + 4 * LEAF]
                    i, j = np.nonzero(_distance(block[:, None], near[None, :]) <= reach)
                    found.append(np.stack([block[i], near[j]]))
            continue
        vantage, radius = split
        own, other = _distance(points, vantage).astype(np.int64), _distance(seekers, vantage).astype(np.int64)
        todo.append((points[own <= radius], seekers[other <= radius + reach]))
        todo.append((points[own > radius], seekers[other > radius - reach]))
    return np.concatenate(found, axis=1)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vertex of the links (a, b) with the smallest vertex it is linked to,
    directly or through others."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(names))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return names, names[label]
        label = new


def links(distinct: DataFrame, reach: int, n_distinct: int) -> DataFrame:
    """Links that join the same groups as all pairs at most ``reach`` bits apart,
    as ``a`` and ``b``, at most one per fingerprint and shard."""
    spark = distinct.sparkSession
    wanted = min(SHARDS, -(-n_distinct // SHARD_ROWS))
    sample = distinct.sample(min(1.0, SAMPLE * wanted / n_distinct), seed=7).collect() if wanted > 1 else []
    tree = spark.sparkContext.broadcast(upper_tree(np.sort(np.array([r[0] for r in sample], np.int64)).view(np.uint64), wanted))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, which, lives in route(tree.value, points, reach):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(which), shard, np.int32)), pa.array(points[which].view(np.int64)), pa.array(lives)],
                    ["shard", "fingerprint", "lives"])

    def join(table: pa.Table) -> pa.Table:
        points = table["fingerprint"].to_numpy().view(np.uint64)
        lives = table["lives"].to_numpy()
        a, b = close_pairs(points[lives], points, reach)
        names, roots = forest(a[a != b], b[a != b])
        own = names != roots
        return pa.table({"a": names[own].view(np.int64), "b": roots[own].view(np.int64)})

    return (distinct.mapInArrow(deal, "shard int, fingerprint bigint, lives boolean")
            .groupBy("shard").applyInArrow(join, "a bigint, b bigint"))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every vertex hangs from one parent that hangs from none."""
    twice = edges.groupBy("a").agg(F.count("b").alias("n")).where("n > 1").select("a")
    return twice.union(edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").select("a")).isEmpty()


def connected(edges: DataFrame, work: str) -> DataFrame:
    """The smallest vertex reachable from each vertex of ``edges`` (``a``, ``b``,
    with ``a`` above ``b``), as ``a`` and ``root``.

    Alternating star contraction: first each vertex hangs its larger neighbours
    from its smallest one, then its smaller neighbours and itself. Neither step
    adds links or parts a group, and paths shorten until each group is a star.
    Passes are written to the shared work folder.
    """
    spark, step = edges.sparkSession, 0
    while not _is_settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large.write.parquet(f"{work}/large-{step}")
        large = spark.read.parquet(f"{work}/large-{step}")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small.union(least).distinct().write.parquet(f"{work}/small-{step}")
        edges, step = spark.read.parquet(f"{work}/small-{step}"), step + 1
    return edges.select("a", F.col("b").alias("root"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          reach: int = 2) -> DataFrame:
    """Fingerprint every document and group those linked, directly or through
    others, by fingerprints at most ``reach`` bits apart.

    Returns one row per input row: ``id``, ``fingerprint`` (signed long) and
    ``group``, the smallest identifier in its group. Texts without words share
    fingerprint zero and are linked like any other. Rows without an identifier
    are grouped but never name a group; a group of only such rows has a null.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "simhash")
    fingerprints(docs, id_col, text_col, shingle).write.parquet(f"{work}/prints")
    rows = spark.read.parquet(f"{work}/prints")
    # Copies share a fingerprint: from here on each counts once.
    rows.groupBy("fingerprint").agg(F.min("id").alias("least")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")
    links(distinct.select("fingerprint"), reach, distinct.count()).write.parquet(f"{work}/links")
    roots = connected(spark.read.parquet(f"{work}/links"), work)
    placed = distinct.join(roots, distinct.fingerprint == roots.a, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("group"))
    return rows.join(placed.join(named, "root").select("fingerprint", "group"), "fingerprint").select("id", "fingerprint", "group")
