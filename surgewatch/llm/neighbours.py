"""Nearest neighbours by largest inner product, from shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, which
keeps most neighbours close. Several curves with other projections and shifts
catch what one curve tears apart. Spark range-partitions each ordering; a query
is compared with a window of rows around it, and the windows' results merge and
are ranked again.

Windows alone find neighbours that stand out. Where vectors lie evenly in many
dimensions, no ordering keeps all neighbours close. So an exact check follows:
the first curve is cut to cells with a centre and a radius, which bound every
inner product in the cell. A query visits only those cells whose bound reaches
the worst neighbour that its windows found. The result is exact. A cell with many
rows, or one that many queries visit, is split over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import new_work_dir

CURVES = 4
PLANES = 4  # projected dimensions of a curve
BITS = 8  # per projected dimension
WINDOW = 256  # rows compared on either side of a query
CELL = 4096  # rows of a cell aimed at; there are at most as many cells
PART = 4 * CELL  # rows of a cell compared in one task
QUERIES = 1 << 14  # queries that visit a cell in one task
SAMPLE = 10_000  # vectors sampled to scale the projections


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on a Hilbert curve of integer points (one row each).

    Works from the highest bit down: each bit of a coordinate tells which half the
    point is in, and the lower bits are mirrored or swapped to the curve's course
    there. The Gray code of the halves, read across coordinates, is the position.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> bit & 1)
    return key


def _usable(vector: Column, dims: int) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vector.isNotNull() & (F.size(vector) == dims) & finite & F.exists(vector, lambda v: v != 0)


def _matrix(column) -> np.ndarray:
    data = b"".join(x.as_py() for x in column)
    return np.frombuffer(data).reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _best(query_ids, queries, ids, rows, floor, k: int):
    """Each query's ``k`` best rows at or above its floor, without itself, as
    (query, row, score). Matrix products only choose; scores are summed one way
    for every pair, so equal vectors tie exactly."""
    out = []
    for a in range(0, len(queries), 512):
        near = queries[a : a + 512] @ rows.T
        near[query_ids[a : a + 512, None] == ids[None, :]] = -np.inf
        least = floor[a : a + 512]
        if near.shape[1] > k:
            least = np.maximum(least, np.partition(near, -k, axis=1)[:, -k])
        q, r = np.nonzero((near >= least[:, None] - 1e-9 * (1 + np.abs(least[:, None]))) & np.isfinite(near))
        out.append((query_ids[a + q], ids[r], (queries[a + q] * rows[r]).sum(axis=1)))
    return [np.concatenate(part) for part in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]


def _top(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``is_query`` picks the queries among the rows. Returns ``query_id``, ``rank``
    from 1, ``id`` and ``score``, ties going to the smaller identifier; a query
    gets all other rows where there are fewer than ``k``. Rows without an
    identifier, and vectors that are null, zero, of a rare length or hold a null
    or non-finite component, take no part. Rows that repeat an identifier count
    as one row if their vectors are equal.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "neighbours")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where("id is not null")
    common = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = common["n"] if common else 1
    rows = rows.where(_usable(F.col("vector"), dims))
    n = rows.count()
    sample = np.array([r[0] for r in rows.select("vector").sample(min(1.0, SAMPLE / max(n, 1)), seed=5).limit(SAMPLE).collect()] or [[1.0] * dims])
    pick = np.random.default_rng(11)
    planes = pick.normal(size=(CURVES, dims, PLANES)) / np.sqrt(dims)
    spread = np.stack([np.quantile(sample @ p, [0.01, 0.99], axis=0) for p in planes])
    shift = pick.random((CURVES, PLANES)) / 4

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            blobs = pa.array([v.tobytes() for v in x], pa.binary())
            for curve in range(CURVES):
                low, high = spread[curve]
                place = (x @ planes[curve] - low) / np.maximum(high - low, 1e-12) * 0.75 + shift[curve]
                key = hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1), BITS)
                yield pa.RecordBatch.from_arrays([pa.array(key + (curve << BITS * PLANES)), batch.column(0), blobs, batch.column(2)],
                                                 ["key", "id", "vector", "is_query"])

    schema = "key bigint, id bigint, vector binary, is_query boolean"
    parts = max(CURVES, -(-n * CURVES // (8 * CELL)))
    rows.mapInArrow(keyed, schema).distinct().repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id").write.parquet(f"{work}/curves")
    curves = spark.read.schema(schema).parquet(f"{work}/curves")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x, asks = np.empty(0, np.int64), np.empty((0, dims)), np.empty(0, bool)
        for batch in batches:
            fresh = len(ids)
            ids = np.concatenate([ids, batch.column(1).to_numpy()])
            x = np.concatenate([x, _matrix(batch.column(2))])
            asks = np.concatenate([asks, batch.column(3).to_numpy(zero_copy_only=False)])
            for a in range(max(0, fresh - WINDOW), len(ids), WINDOW):
                here = slice(max(0, a - WINDOW), a + 2 * WINDOW)
                q = np.flatnonzero(asks[a : a + WINDOW]) + a
                found = _best(ids[q], x[q], ids[here], x[here], np.full(len(q), -np.inf), k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "id", "score"])
            ids, x, asks = ids[-2 * WINDOW :], x[-2 * WINDOW :], asks[-2 * WINDOW :]

    pairs = "query_id bigint, id bigint, score double"
    _top(curves.mapInArrow(windows, pairs), k).write.parquet(f"{work}/windows")
    found = spark.read.parquet(f"{work}/windows")

    # Cells are ranges of the first curve; their bounds come from the written order.
    first = curves.where(F.col("key") < 1 << BITS * PLANES)
    n_cells = max(1, min(CELL, -(-n // CELL)))
    cuts = sorted(set(first.approxQuantile("key", [i / n_cells for i in range(1, n_cells)], 0.2 / n_cells))) if n_cells > 1 else []
    edges = np.array(cuts)

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.searchsorted(edges, batch.column(0).to_numpy(), side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(cell), *batch.columns[1:]], ["cell", "id", "vector"])

    # Of equal vectors only the k + 1 smallest identifiers can be among any query's neighbours.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    unlike = first.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("key", "id", "vector")
    unlike.mapInArrow(celled, "cell int, id bigint, vector binary").write.parquet(f"{work}/cells")
    cells = spark.read.parquet(f"{work}/cells")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sums give the centre; the largest distance from it is bounded from the box around the cell.
        held: dict[int, list] = {}
        for batch in batches:
            cell, x = batch.column(0).to_numpy(), _matrix(batch.column(1))
            for c in np.unique(cell).tolist():
                own = x[cell == c]
                low, high = held.get(c, (own[0], own[0]))
                held[c] = [np.minimum(low, own.min(axis=0)), np.maximum(high, own.max(axis=0))]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.int32()), pa.array([v[0].tolist() for v in held.values()]),
                                              pa.array([v[1].tolist() for v in held.values()])], ["cell", "low", "high"])

    boxes: dict[int, tuple] = {}
    for r in cells.select("cell", "vector").mapInArrow(sums, "cell int, low array<double>, high array<double>").toLocalIterator():
        low, high = boxes.get(r["cell"], (r["low"], r["high"]))
        boxes[r["cell"]] = np.minimum(low, r["low"]), np.maximum(high, r["high"])
    names = np.array(sorted(boxes), np.int32)
    low, high = (np.array([boxes[c][i] for c in names.tolist()]).reshape(-1, dims) for i in (0, 1))

    floors = found.groupBy("query_id").agg(F.when(F.count("id") == k, F.min("score")).alias("floor"))
    asked = first.where("is_query").select("id", "vector").join(floors, F.col("id") == F.col("query_id"), "left").select("id", "vector", "floor")

    def reached(batch: pa.RecordBatch) -> Iterator[tuple]:
        # The largest inner product with a box takes each component's better end.
        x, floor = _matrix(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False).astype(float)
        floor = np.where(np.isnan(floor), -np.inf, floor)
        for a in range(0, len(x), 256):
            most = np.maximum(x[a : a + 256], 0) @ high.T + np.minimum(x[a : a + 256], 0) @ low.T
            q, c = np.nonzero(most >= floor[a : a + 256, None] - 1e-9)
            yield a + q, c, floor[a + q]

    def visitors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_visits = np.zeros(len(names), np.int64)
        for batch in batches:
            for _, c, _ in reached(batch):
                n_visits += np.bincount(c, minlength=len(names))
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(n_visits)], ["cell", "n"])

    # One row per cell, of which there are at most CELL.
    visited = asked.mapInArrow(visitors, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    held = {r["cell"]: r["count"] for r in cells.groupBy("cell").count().collect()}
    blocks_of = {r["cell"]: max(1, -(-r["n"] // QUERIES)) for r in visited}
    parts_of = {c: -(-n // PART) for c, n in held.items()}
    blocks, parts_in = (np.array([of.get(c, 1) for c in names.tolist()], np.int64) for of in (blocks_of, parts_of))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            for q, c, floor in reached(batch):
                # A visitor sees every part of the cell, in one block of visitors.
                times = parts_in[c]
                part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                q, c, floor = (np.repeat(v, times) for v in (q, c, floor))
                which = pa.array(q)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[c]), pa.array(part), pa.array(mixed[q] % blocks[c]), batch.column(0).take(which), batch.column(1).take(which),
                     pa.array(floor)], ["cell", "part", "block", "id", "vector", "floor"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _best(left["id"].to_numpy(), _matrix(left["vector"]).reshape(-1, dims), right["id"].to_numpy(),
                      _matrix(right["vector"]).reshape(-1, dims), left["floor"].to_numpy(), k)
        return pa.table(dict(zip(["query_id", "id", "score"], found)))

    seekers = asked.mapInArrow(visits, "cell int, part bigint, block bigint, id bigint, vector binary, floor double")
    split = spark.createDataFrame([(c, parts_of[c], blocks_of.get(c, 1)) for c in names.tolist()], "cell int, parts bigint, blocks bigint")
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block")
    dealt = cells.join(F.broadcast(split), "cell").select("cell", F.pmod(F.xxhash64("id"), "parts").alias("part"), every, "id", "vector")
    task = ["cell", "part", "block"]
    more = seekers.groupBy(*task).cogroup(dealt.groupBy(*task)).applyInArrow(compare, pairs)
    return _top(found.select("query_id", "id", "score").union(more), k).select("query_id", "rank", "id", "score")
