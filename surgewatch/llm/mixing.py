"""Interleave sources at target weights with proportionate fair (Pfair) scheduling.

Each source is cut to blocks of equally many documents. With weight w, the k-th
block of a source (from 0) may come no earlier than slot floor(k / w) and must
come before slot ceil((k + 1) / w). Serving the earliest deadline among released
blocks meets all deadlines, so at any point the number of blocks served from a
source differs from its target by less than one.

Weights are whole numbers of slots in a period, so the schedule repeats. The period
is as long as the weights need to be met exactly, up to a limit. One period is
worked out once; a block's place in the corpus then follows from its
number alone, for any amount of data.
"""

from __future__ import annotations

import heapq
import json
from fractions import Fraction
from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 20_000  # slots at most, but for many sources; weights that need more are rounded to them
BLOCK = 32  # documents
BUCKETS = 1024  # parts in which a source's documents are numbered


def shares(weights: dict[str, float]) -> dict[str, int]:
    """Whole slots per source that add up to a period, each at least one.

    Decimal weights and simple ratios are met exactly, thirds for example.
    """
    parts = {s: Fraction(str(w)) for s, w in weights.items()}
    total, limit = sum(parts.values()), max(PERIOD, 50 * len(weights))
    period = lcm(*((w / total).denominator for w in parts.values()))
    if period <= limit and all(parts.values()):
        return {s: int(period * w / total) for s, w in parts.items()}
    period = limit
    exact = {s: max(Fraction(1), period * w / total) for s, w in parts.items()}
    slots = {s: int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (slots[s] - exact[s], s)):
        slots[s] += sum(slots.values()) < period
    while sum(slots.values()) > period:
        slots[max(slots, key=lambda s: (slots[s], s))] -= 1
    return slots


def schedule(slots: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, slot) of one period by earliest deadline first."""
    period = sum(slots.values())
    waiting = sorted((k * period // n, -(-(k + 1) * period // n), s, k) for s, n in slots.items() for k in range(n))
    ready: list = []
    order, at = [], 0
    for slot in range(period):
        while at < len(waiting) and waiting[at][0] <= slot:
            heapq.heappush(ready, waiting[at][1:])
            at += 1
        _, source, block = heapq.heappop(ready)
        order.append((source, block, slot))
    return order


def _name(source: Column) -> Column:
    """A source's key; a null source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", payload: list[str] | None = None) -> DataFrame:
    """Give every document its place in the mixed corpus.

    ``weights`` are the sources' target weights; sources without one, or all of
    them by default, weigh as the square root of their size, which lifts small
    sources. Within a source, documents come in the order of a hash. Returns
    ``id``, ``source``, ``block`` (number in its source), ``slot`` (the block's
    place) and ``place`` (in the block), and the columns of ``payload`` in a
    struct of that name. Sorting by slot and place gives the corpus. No document
    is dropped or repeated: once a source has ended its slots stay empty. Null
    sources form a source, and repeated rows are placed one by one.
    """
    spark = docs.sparkSession
    columns = [F.struct(*payload).alias("payload")] if payload else []
    mark = F.xxhash64(F.col(id_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), _name(F.col(source_col)).alias("name"),
                       mark.alias("mark"), F.shiftrightunsigned(mark, 54).cast("int").alias("bucket"), *columns)
    counts = rows.groupBy("name", "bucket").agg(F.count("mark").alias("n"))
    # One number per source and bucket, whatever the size of the corpus.
    before = F.sum("n").over(Window.partitionBy("name").orderBy("bucket")) - F.col("n")
    starts = counts.select("name", "bucket", before.alias("before"))
    sizes = {r["name"]: r["n"] for r in counts.groupBy("name").agg(F.sum("n").alias("n")).collect()}
    given = {"" if s is None else f"={s}": w for s, w in (weights or {}).items()}
    slots = shares({s: given.get(s, n**0.5) for s, n in sizes.items()}) if sizes else {}
    table = json.dumps([{"name": s, "turn": k, "at": slot, "turns": slots[s]} for s, k, slot in schedule(slots)])
    kind = "array<struct<name:string,turn:bigint,at:bigint,turns:bigint>>"
    period = spark.range(1).select(F.inline(F.from_json(F.lit(table), kind)))
    turns = F.map_from_entries(F.from_json(F.lit(json.dumps([{"key": s, "value": n} for s, n in slots.items()])), "array<struct<key:string,value:bigint>>"))

    number = F.row_number().over(Window.partitionBy("name", "bucket").orderBy("mark", "id")) - 1
    placed = rows.withColumn("own", number).join(starts, ["name", "bucket"]).withColumn("number", F.col("own") + F.col("before"))
    placed = placed.withColumn("block", F.floor(F.col("number") / BLOCK)).withColumn("own_turns", F.coalesce(turns[F.col("name")], F.lit(1)))
    placed = placed.withColumn("turn", F.col("block") % F.col("own_turns"))
    # The period is a fixed number of rows.
    mixed = placed.join(F.broadcast(period), ["name", "turn"])
    slot = F.floor(F.col("block") / F.col("own_turns")) * sum(slots.values()) + F.col("at")
    return mixed.select("id", "source", "block", slot.alias("slot"), (F.col("number") % BLOCK).alias("place"), *(["payload"] if payload else []))
