"""Group documents with equal texts by splitting them on successive bytes.

This is a most-significant-digit radix partition in three steps. A text is never
replaced by a digest: two texts are equal when every byte was compared.

1. Each block of a few megabytes is split on its own. Only one copy of a text
   leaves a block, however many documents hold it there.
2. The copies left are dealt to partitions by their leading bytes. A prefix that
   holds more text than one partition should take is split by further bytes,
   again and again, until its parts are small or their texts have ended.
3. Each partition is sorted by the bytes that remain, which spills to disk where
   it must, and equal neighbours are joined while the texts stream past.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.config import new_work_dir

# Text split at once inside a task, in bytes.
BLOCK_BYTES = 8 << 20
# Text of one prefix above which further bytes split it, in bytes.
PART_BYTES = 32 << 20
# A prefix is listed for splitting only above this share of all text, which bounds the list.
LISTED = 10_000
# First digit of the distributed split, in bytes; each further one reaches four times as deep.
FIRST_DIGIT = 16

BLOCK_SCHEMA = "text binary, ids array<bigint>"
LINK_SCHEMA = "copy bigint, first bigint, keep_id bigint, members bigint, text binary"


def split_equal(texts: list[bytes], digit: int = 8) -> list[list[int]]:
    """The positions of ``texts`` in groups of equal texts.

    A group is split by its next bytes until it has one member, or until its
    texts have ended. Digits double in width, so long texts need few steps.
    """
    done, open_groups = [], [(list(range(len(texts))), 0, digit)]
    while open_groups:
        group, at, width = open_groups.pop()
        if len(group) == 1:
            done.append(group)
            continue
        parts: dict[bytes, list[int]] = {}
        for i in group:
            parts.setdefault(texts[i][at : at + width], []).append(i)
        for digits, part in parts.items():
            if len(part) == 1 or len(digits) < width:
                done.append(part)
            else:
                open_groups.append((part, at + width, width * 2))
    return done


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different text of a block, with the documents that hold it, largest first."""
    def split() -> pa.RecordBatch:
        groups = split_equal(texts)
        held = [sorted((ids[i] for i in g), key=lambda i: (i is not None, i), reverse=True) for g in groups]
        return pa.record_batch([pa.array([texts[g[0]] for g in groups], pa.binary()), pa.array(held, pa.list_(pa.int64()))],
                               names=["text", "ids"])

    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            ids.append(key.as_py())
            texts.append(text.as_py() or b"")
            size += len(texts[-1]) + 64
            if size >= BLOCK_BYTES:
                yield split()
                ids, texts, size = [], [], 0
    if ids:
        yield split()


def _prefix(depth: int) -> Column:
    return F.substring("text", 1, depth)


def _leading_bytes(copies: DataFrame, path: str, n_bytes: int, part_bytes: int) -> tuple[DataFrame, Column]:
    """The copies and the leading bytes to deal each one by.

    Every level lists the prefixes that hold too much text, counted over all
    copies. A list has less than ``LISTED`` entries, so it may be broadcast.
    """
    limit = max(part_bytes, n_bytes // LISTED)
    depth, route = FIRST_DIGIT, _prefix(FIRST_DIGIT)
    rows, crowded = copies, copies if n_bytes > limit else None
    while crowded is not None:
        size = F.octet_length("text")
        heavy = crowded.groupBy(_prefix(depth).alias("heavy")).agg(F.sum(size).alias("n"), F.max(size).alias("longest"))
        heavy = heavy.where((F.col("n") > limit) & (F.col("longest") > depth)).select("heavy")
        heavy.write.parquet(f"{path}/heavy-{depth}")
        heavy = copies.sparkSession.read.schema("heavy binary").parquet(f"{path}/heavy-{depth}")
        if heavy.isEmpty():
            break
        level, here = f"level_{depth}", _prefix(depth)
        listed = F.broadcast(heavy.withColumnRenamed("heavy", level))
        crowded = crowded.join(listed, here == F.col(level), "left_semi")
        rows = rows.join(listed, here == F.col(level), "left")
        depth *= 4
        route = F.when(F.col(level).isNotNull(), _prefix(depth)).otherwise(route)
    return rows, route


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every copy to the first of its equals in a sorted stream, which holds the largest document."""
    last, first, keep = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text")
        same = [last is not None and texts[0].as_py() == last]
        same += pc.equal(texts[1:], texts[:-1]).to_pylist()
        copies, keeps = batch.column("copy").to_pylist(), batch.column("keep_id").to_pylist()
        firsts, kept = [], []
        for again, copy, largest in zip(same, copies, keeps):
            if not again:
                first, keep = copy, largest
            firsts.append(first)
            kept.append(keep)
        last = texts[-1].as_py()
        yield pa.record_batch(
            [batch.column("copy"), pa.array(firsts, pa.int64()), pa.array(kept, pa.int64()), batch.column("members"),
             texts], names=["copy", "first", "keep_id", "members", "text"])


def group_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      part_bytes: int = PART_BYTES) -> DataFrame:
    """Find documents with identical texts; of each group the largest identifier stays.

    Returns one row per input row: ``id``, ``keep_id`` (the identifier that
    stays), ``group_size``, ``kept`` and ``text_sha256``. Texts are compared as
    UTF-8 bytes, unchanged; a null text is an empty one. A missing identifier
    counts as the smallest. Where rows share the identifier that stays, exactly
    one of them is kept.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "exact-copies")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows.mapInArrow(_blocks, BLOCK_SCHEMA).select(F.monotonically_increasing_id().alias("copy"), "text", "ids").write.option(
        "compression", "zstd").parquet(f"{work}/copies")
    stored = spark.read.schema("copy bigint, text binary, ids array<bigint>").parquet(f"{work}/copies")

    n_bytes = stored.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    copies = stored.select("copy", F.element_at("ids", 1).alias("keep_id"), F.size("ids").cast("bigint").alias("members"), "text")
    dealt, route = _leading_bytes(copies, work, n_bytes, part_bytes)
    n_parts = max(spark.sparkContext.defaultParallelism, -(-n_bytes // part_bytes))
    sorted_copies = dealt.select(*copies.columns, route.alias("route")).repartition(n_parts, "route").drop("route").sortWithinPartitions(
        "text", F.col("keep_id").desc_nulls_last())
    links = sorted_copies.mapInArrow(_join_neighbours, LINK_SCHEMA).select(
        "copy", "first", "keep_id", "members", F.sha2("text", 256).alias("text_sha256"))
    links.write.parquet(f"{work}/links")
    links = spark.read.schema("copy bigint, first bigint, keep_id bigint, members bigint, text_sha256 string").parquet(f"{work}/links")

    sizes = links.groupBy("first").agg(F.sum("members").alias("group_size"))
    found = links.drop("members").join(sizes, "first").join(stored.select("copy", "ids"), "copy")
    return found.select("copy", "first", "keep_id", "group_size", "text_sha256", F.posexplode("ids").alias("place", "id")).select(
        "id", "keep_id", "group_size", ((F.col("place") == 0) & (F.col("copy") == F.col("first"))).alias("kept"), "text_sha256")
