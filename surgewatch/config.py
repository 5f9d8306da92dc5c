"""Session settings, parameter presets and the shared work folder.

Two presets describe the detector: ``tuned`` (the default) and ``initial``.
They differ in late-data delay, trigger, threshold, alert lookback, windows kept
and planted-burst size; window and slide are the same.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOPIC = "access-events"

# Suffixes of static-asset URLs that do not count as traffic (exact, case-sensitive).
STATIC_SUFFIXES = (".png", ".jpg")


@dataclass(frozen=True)
class Preset:
    name: str = "tuned"
    window_duration: str = "10 seconds"
    slide_duration: str = "2 seconds"
    watermark_delay: str = "30 seconds"
    trigger_interval: str = "5 seconds"
    threshold: int = 300
    alert_lookback: int = 3
    windows_kept: int = 40
    burst_size: int = 500
    burst_single_instant: bool = True
    static_suffixes: tuple = field(default=STATIC_SUFFIXES)


TUNED = Preset()
INITIAL = Preset(
    name="initial",
    watermark_delay="5 seconds",
    trigger_interval="2 seconds",
    threshold=500,
    alert_lookback=1,
    windows_kept=60,
    burst_size=1000,
    burst_single_instant=False,
)
PRESETS = {p.name: p for p in (TUNED, INITIAL)}

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


_PART = r"(\d+)\s*(microsecond|millisecond|second|minute|hour|day)s?"


def duration_micros(text: str) -> int:
    """Length of a duration such as ``"10 seconds"`` or ``"1 minute 30 seconds"``
    in microseconds. Text that is not wholly made of such parts is an error."""
    plain = text.strip().lower()
    if not re.fullmatch(rf"{_PART}(\s+{_PART})*", plain):
        raise ValueError(f"not a duration: {text!r}")
    return sum(int(amount) * _UNIT_MICROS[unit] for amount, unit in re.findall(_PART, plain))


def presets_from_table(df: DataFrame) -> list[Preset]:
    """Read a presets table (a handful of rows, one per named preset) into Presets."""
    rows = df.orderBy("preset").collect()
    return [
        Preset(
            name=r["preset"],
            window_duration=r["window_duration"],
            slide_duration=r["slide_duration"],
            watermark_delay=r["watermark_delay"],
            trigger_interval=r["trigger_interval"],
            threshold=int(r["threshold"]),
            alert_lookback=int(r["alert_lookback"]),
            windows_kept=int(r["windows_kept"]),
            burst_size=int(r["burst_size"]),
            burst_single_instant=bool(r["burst_single_instant"]),
            static_suffixes=tuple(r["static_suffixes"] or ()),
        )
        for r in rows
    ]


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: times without a zone are UTC and render as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` as the cluster names it. Only a local
    session without that setting gets a fresh folder of its own; on a cluster
    the setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="surgewatch-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


# Work folders made by this process; only these may be released.
_made: set[str] = set()


def filesystem(spark: SparkSession, path: str):
    """The file system that a path lies on, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the work root for one run of one job.

    The folder is made on the file system that the work root names, which is
    the one Spark writes to.
    """
    path = f"{work_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    fs, hpath = filesystem(spark, path)
    fs.mkdirs(hpath)
    _made.add(path)
    return path


def release_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_work_dir`` made in this process, once nothing
    reads it any more. Any other path is left alone."""
    if path in _made:
        fs, hpath = filesystem(spark, path)
        fs.delete(hpath, True)
        _made.discard(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a folder holding one Parquet table per name."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan whose rows arrive in too few tasks for the session's default
    parallelism before CPU-heavy per-row work such as regex parsing or JSON
    decoding.

    A file is split by bytes, but a row group is read whole by one task, so a
    scan can have many partitions with all its rows in a few. Their rows are
    counted without reading a column. An input that arrives evenly is returned
    unchanged, so no shuffle is added there.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    rows = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("partition")).count().collect()]
    return df.repartition(target) if max(rows, default=0) * target > 1.5 * sum(rows) else df


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the shared work area
    and return the table read back.

    Used where one costly intermediate (parsed lines, decoded records) feeds
    two branches of a plan: it is computed once, later scans prune columns,
    and the lineage is cut so a lost executor does not recompute the parse.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose) + "/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
