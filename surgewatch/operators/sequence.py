"""Order-dependent computations over log lines in file order.

A window partitioned only by file would put a whole file into one task, and a
single file may hold a large share of all lines. Lines are therefore cut into
chunks of ``chunk_rows`` consecutive positions per file. ``lag`` and running
sums run inside each (file, chunk) partition, and one small summary row per
non-empty chunk carries the state across chunk boundaries. A window over these
summaries per file is the only place a file is seen whole, and it sees one row
per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 20
# A gap of this many seconds leads past the last timestamp, the end of the year 9999.
FAR_SECONDS = 10**12
LAST_MICROS = 253_402_300_799_999_999


def _chunk(order_col: str, chunk_rows: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(chunk_rows)).cast("bigint")


def inter_arrival_times(
    df: DataFrame,
    time_col: str = "event_time",
    file_col: str = "file_name",
    order_col: str | list = "line_no",
    out: str = "delta_t",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Seconds since the previous row of the same file in ``order_col`` order,
    never negative, and 0 for a file's first row.

    ``order_col`` may be a list: rows are ordered by all of its columns and
    chunked by the first, which must be numeric. The previous time moves even
    when it goes backwards (14, 17, 15, 19 give 0, 3, 0, 4). Rows with a null
    file form one sequence of their own. Differences are in whole microseconds.
    """
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    t_us = F.unix_micros(F.col(time_col))
    rows = df.withColumn("_chunk", _chunk(order[0], chunk_rows)).withColumn("_t", t_us)
    in_chunk = Window.partitionBy(file_col, "_chunk").orderBy(*order)
    rows = rows.withColumn("_prev", F.lag("_t").over(in_chunk)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(in_chunk).isNull()
    )
    # The last row of each chunk, read off the windowed rows: both branches
    # share one shuffle and no aggregate runs over all rows.
    last = rows.where(F.col("_is_last")).select(file_col, "_chunk", F.col("_t").alias("_last"))
    carry = last.select(
        file_col, "_chunk", F.lag("_last").over(Window.partitionBy(file_col).orderBy("_chunk")).alias("_carry")
    )
    joined = _null_safe_join(rows, carry, [file_col, "_chunk"]).drop("_is_last")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    delta = F.when(prev.isNull(), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), (F.col("_t") - prev).cast("double") / F.lit(1e6))
    )
    return joined.withColumn(out, delta).drop("_chunk", "_t", "_prev", "_carry")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    return left.join(right, cond, "left").drop(*[right[c] for c in cols])


def rebase_timeline(
    df: DataFrame,
    start: str,
    speed_up: float = 2.0,
    delta_col: str = "delta_t",
    file_col: str = "file_name",
    order_col: str = "line_id",
    out: str = "event_time",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Re-stamp rows onto a new timeline: ``start + S / speed_up`` where ``S``
    is the running sum of gaps over this and earlier rows of the same file.

    A missing, non-numeric, infinite or negative gap counts 0. Gaps are summed
    as exact decimals (not doubles), so the result does not depend on how rows
    are split into tasks; the time is then rounded to the microsecond. A time
    after the year 9999 is null.
    """
    size = F.col(delta_col).try_cast("double")
    far = F.lit(FAR_SECONDS).cast("decimal(38,12)")
    gap = F.when((size >= 0) & (size < FAR_SECONDS), F.col(delta_col).try_cast("decimal(38,12)")).when(
        (size >= FAR_SECONDS) & (size < float("inf")), far)
    gap = F.coalesce(gap, F.lit(0).cast("decimal(38,12)"))
    rows = df.withColumn("_chunk", _chunk(order_col, chunk_rows)).withColumn("_gap", gap)
    ordered = Window.partitionBy(file_col, "_chunk").orderBy(order_col)
    rows = rows.withColumn("_run", F.sum("_gap").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_is_last", F.lead(F.lit(1)).over(ordered).isNull())
    totals = rows.where(F.col("_is_last")).select(file_col, "_chunk", F.col("_run").alias("_total"))
    before = Window.partitionBy(file_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(file_col, "_chunk", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carry"))
    joined = _null_safe_join(rows, carry, [file_col, "_chunk"])
    total = F.col("_run") + F.coalesce(F.col("_carry"), F.lit(0))
    offset_us = F.round(total * F.lit(1_000_000) / F.lit(speed_up))
    start_us = F.unix_micros(F.to_timestamp(F.lit(start)))
    moved = F.when(offset_us <= F.lit(LAST_MICROS) - start_us, F.timestamp_micros(start_us + offset_us.cast("bigint")))
    return joined.withColumn(out, moved).drop(
        "_chunk", "_gap", "_run", "_carry", "_is_last"
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number raw text lines per file from their scan position.

    Input columns: ``file_name``, ``block`` (start offset of the file split),
    ``mid`` (rises with line order inside a split) and ``value``. Adds a
    1-based ``line_no`` per file and a global ``line_id`` ordered by file name,
    then line number. Only per-split and per-file summary rows are ordered
    across tasks.
    """
    in_split = Window.partitionBy("file_name", "block").orderBy("mid")
    rows = lines.withColumn("_pos", F.row_number().over(in_split))
    splits = rows.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(per_file), F.lit(0)))
    file_sizes = splits.groupBy("file_name").agg(F.sum("_n").alias("_fn"))
    files_before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    file_sizes = file_sizes.withColumn("_fbefore", F.coalesce(F.sum("_fn").over(files_before), F.lit(0)))
    # Lines meet their offsets by split, so that a large file is not one join key.
    offsets = splits.join(file_sizes, "file_name").select("file_name", "block", "_before", "_fbefore")
    out = rows.join(offsets, ["file_name", "block"])
    line_no = (F.col("_pos") + F.col("_before")).cast("bigint")
    return out.select(
        (F.col("_fbefore") + line_no - 1).cast("bigint").alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "value",
    )


def previous_values(
    df: DataFrame,
    part_cols: list[str],
    order_col: str,
    value_col: str,
    k: int,
    chunk: Column,
    out: str = "previous",
) -> DataFrame:
    """Add ``out``: the ``k`` values of ``value_col`` before each row (most
    recent first, null where there are fewer) per partition in ``order_col``
    order, where ``order_col`` is unique within a partition.

    Rows are grouped into chunks by the ``chunk`` expression, which must rise
    with ``order_col``. The last ``k`` rows of each chunk are copied, as
    pseudo-rows, into the next ``k`` non-empty chunks; a window per chunk then
    sees every row it needs, so no partition is ordered whole. Only the
    per-chunk tails (``k`` rows per chunk) are ordered across chunks.
    """
    rows = df.withColumn("_chunk", chunk)
    tail_order = Window.partitionBy(*part_cols, "_chunk").orderBy(F.col(order_col).desc())
    tails = (
        rows.withColumn("_r", F.row_number().over(tail_order))
        .where(F.col("_r") <= F.lit(k))
        .select(*part_cols, "_chunk", order_col, value_col)
    )
    chunks = tails.select(*part_cols, "_chunk").distinct()
    following = Window.partitionBy(*part_cols).orderBy("_chunk")
    targets = chunks.select(
        *part_cols, "_chunk", F.array(*[F.lead("_chunk", i).over(following) for i in range(1, k + 1)]).alias("_to")
    )
    pseudo = tails.join(targets, [*part_cols, "_chunk"]).select(
        *part_cols,
        F.explode(F.filter(F.col("_to"), lambda c: c.isNotNull())).alias("_target"),
        order_col,
        value_col,
        F.lit(True).alias("_pseudo"),
    )
    real = rows.withColumn("_target", F.col("_chunk")).withColumn("_pseudo", F.lit(False)).drop("_chunk")
    both = real.unionByName(pseudo, allowMissingColumns=True)
    w = Window.partitionBy(*part_cols, "_target").orderBy(order_col)
    both = both.withColumn(out, F.array(*[F.lag(value_col, i).over(w) for i in range(1, k + 1)]))
    return both.where(~F.col("_pseudo")).drop("_target", "_pseudo")


def running_kth_smallest(
    df: DataFrame,
    part_cols: list[str],
    order: list[Column],
    value_col: str,
    k: int,
    chunk: Column,
    descending: bool = False,
    out: str = "kth_before",
) -> DataFrame:
    """Add ``out``: the k-th smallest ``value_col`` among the rows before each
    row of its partition in ``order`` (null while fewer than ``k`` precede).

    The j-th smallest of a prefix is the least of ``max(x_i, (j-1)-th
    smallest before i)`` over its rows, so ``k`` cascaded running minima give
    it exactly. Rows are grouped into chunks (``chunk``, which sorts like
    ``order``, or in reverse when ``descending``). Each chunk starts with
    pseudo-rows holding the ``k`` smallest values of all earlier chunks,
    taken from per-chunk summaries of ``k`` rows, so the window per chunk
    gives the partition-wide answer.
    """
    rows = df.withColumn("_chunk", chunk).withColumn("_chunk_key", F.col("_chunk"))
    key = F.col("_chunk_key").desc() if descending else F.col("_chunk_key")
    small = Window.partitionBy(*part_cols, "_chunk").orderBy(F.col(value_col))
    summary = (
        rows.withColumn("_r", F.row_number().over(small))
        .where(F.col("_r") <= F.lit(k))
        .select(*part_cols, "_chunk", "_chunk_key", "_r", value_col)
    )
    # k smallest of all earlier chunks: the cascade over the summaries, read
    # at the end of each chunk and handed to the next chunk.
    by_chunk = Window.partitionBy(*part_cols).orderBy(key, "_r")
    cascaded = _cascade(summary, by_chunk, value_col, k)
    ends = cascaded.withColumn(
        "_last", F.row_number().over(Window.partitionBy(*part_cols, "_chunk").orderBy(F.col("_r").desc()))
    ).where(F.col("_last") == 1)
    ends = ends.select(*part_cols, "_chunk", "_chunk_key", F.array(*[F.col(f"_p{j}") for j in range(1, k + 1)]).alias("_set"))
    carry = ends.select(
        *part_cols, "_chunk",
        F.lag("_set").over(Window.partitionBy(*part_cols).orderBy(key)).alias("_carry"),
    ).where(F.col("_carry").isNotNull())
    pseudo = carry.select(
        *part_cols, "_chunk", F.explode(F.filter("_carry", lambda v: v.isNotNull())).alias(value_col),
        F.lit(True).alias("_pseudo"),
    )
    real = rows.drop("_chunk_key").withColumn("_pseudo", F.lit(False))
    both = real.unionByName(pseudo, allowMissingColumns=True)
    w = Window.partitionBy(*part_cols, "_chunk").orderBy(F.col("_pseudo").desc(), *order)
    both = _cascade(both, w, value_col, k)
    both = both.withColumn(out, F.lag(f"_p{k}").over(w))
    return both.where(~F.col("_pseudo")).drop("_chunk", "_pseudo", *[f"_p{j}" for j in range(1, k + 1)], *[f"_c{j}" for j in range(2, k + 1)])


def _cascade(df: DataFrame, w, value_col: str, k: int) -> DataFrame:
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("_p1", F.min(value_col).over(upto))
    for j in range(2, k + 1):
        before = F.lag(f"_p{j - 1}").over(w)
        out = out.withColumn(f"_c{j}", F.when(before.isNotNull(), F.greatest(F.col(value_col), before)))
        out = out.withColumn(f"_p{j}", F.min(f"_c{j}").over(upto))
    return out
