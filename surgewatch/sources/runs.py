"""Tables written a little at a time, and merged while readers and writers go on.

Each write adds a run, a Parquet folder of its own. Once several runs of one size
have come together, they are merged into a larger one, so a table of any age
consists of few runs. Spark marks a run as complete in one step, when all its
files are there. A merged run names the runs it stands for, so the same mark puts
it in their place, and a reader sees every row once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Runs of one level that are merged into one of the next.
MERGE_AT = 10
REPLACES = "_replaces"
_NAME = re.compile(r"run-(\d{12})-(\d{2})-[0-9a-f]{8}")

# Runs written by this process; only these are ever removed.
_made: set[str] = set()


def _filesystem(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _runs_holding(spark: SparkSession, path: str, file: str) -> list[str]:
    """Names of the runs with a file of this name, found in one request."""
    exact = re.sub(r"([\\*?\[\]{}])", r"\\\1", path.rstrip("/"))
    fs, pattern = _filesystem(spark, f"{exact}/run-*/{file}")
    names = (str(s.getPath().toString()).split("/")[-2] for s in fs.globStatus(pattern) or ())
    return sorted(n for n in names if _NAME.fullmatch(n))


def _complete_runs(spark: SparkSession, path: str) -> list[str]:
    return _runs_holding(spark, path, "_SUCCESS")


def _replaced_by(spark: SparkSession, path: str, run: str) -> tuple[set[str], set[str]]:
    """The runs that a run was made from, and others that were replaced before it."""
    fs, note = _filesystem(spark, f"{path}/{run}/{REPLACES}")
    stream = fs.open(note)
    try:
        sources, _, earlier = bytes(stream.readAllBytes()).decode().partition("\n\n")
        return set(sources.split()), set(earlier.split())
    finally:
        stream.close()


def live_runs(spark: SparkSession, path: str) -> list[str]:
    """The complete runs that hold the table's rows now, oldest first."""
    runs = _complete_runs(spark, path)
    merged = set(_runs_holding(spark, path, REPLACES))
    gone: set[str] = set()
    for run in (r for r in runs if r in merged):
        sources, earlier = _replaced_by(spark, path, run)
        # If two merges took the same run, the first to be numbered counts.
        if sources & gone:
            gone.add(run)
        else:
            gone |= sources | earlier
    return [r for r in runs if r not in gone]


def is_run_table(spark: SparkSession, path: str) -> bool:
    return bool(_complete_runs(spark, path))


def add_run(rows: DataFrame, path: str, level: int = 0, replaces: set[str] = frozenset()) -> str:
    """Write rows as a new run, which takes the place of the runs it ``replaces``."""
    spark = rows.sparkSession
    runs = _complete_runs(spark, path)
    last = max((int(_NAME.fullmatch(n)[1]) for n in runs), default=-1)
    name = f"run-{last + 1:012d}-{level:02d}-{uuid.uuid4().hex[:8]}"
    if replaces:
        # Runs replaced earlier are named again, as the run that replaced them may be removed.
        earlier = set(runs) - set(live_runs(spark, path))
        fs, note = _filesystem(spark, f"{path}/{name}/{REPLACES}")
        out = fs.create(note)
        out.write(bytearray("\n\n".join("\n".join(sorted(part)) for part in (replaces, earlier)).encode()))
        out.close()
    _made.add(f"{path}/{name}")
    rows.write.mode("append").parquet(f"{path}/{name}")
    return name


def remove_run(spark: SparkSession, path: str, name: str) -> None:
    """Remove a run that this process wrote; any other is left alone."""
    if f"{path}/{name}" in _made:
        fs, run = _filesystem(spark, f"{path}/{name}")
        fs.delete(run, True)
        _made.discard(f"{path}/{name}")


def read_runs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the table."""
    runs = live_runs(spark, path)
    return spark.read.schema(schema).parquet(*[f"{path}/{r}" for r in runs]) if runs else spark.createDataFrame([], schema)


def runs_with(spark: SparkSession, path: str, schema: str, condition: Column) -> set[str]:
    """Names of the live runs that hold rows meeting a condition."""
    if not live_runs(spark, path):
        return set()
    name = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return {r[0] for r in read_runs(spark, path, schema).where(condition).select(name).distinct().collect()}


def merge_runs(spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> int:
    """Merge runs wherever ``MERGE_AT`` of one level have come together.

    ``merge`` turns their rows into those of the merged run. Replaced runs stay
    for readers that have already begun, and are removed at the next merge.
    Returns the number of merges.
    """
    merges, level = 0, 0
    while True:
        live = live_runs(spark, path)
        if level > max((int(_NAME.fullmatch(n)[2]) for n in live), default=-1):
            return merges
        found = [n for n in live if int(_NAME.fullmatch(n)[2]) == level]
        if len(found) >= MERGE_AT:
            before = set(_complete_runs(spark, path)) - set(live)
            rows = merge(spark.read.schema(schema).parquet(*[f"{path}/{n}" for n in found]))
            add_run(rows.hint("rebalance"), path, level + 1, set(found))
            for name in sorted(before):
                remove_run(spark, path, name)
            merges += 1
        level += 1
