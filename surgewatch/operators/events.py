"""Event records: decode and encode payloads, derive event time, drop static
assets, union sources and plant bursts for backtests."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.config import STATIC_SUFFIXES
from surgewatch.functions.pinning import once, pinned
from surgewatch.functions.timefmt import event_time as _event_time
from surgewatch.schema import EVENT_FIELDS, EVENT_SCHEMA


# Text fields are read as VARIANT first so that a number or object in a text
# field is recognised as the wrong type (null) instead of becoming its JSON text.
_TEXT_FIELDS = ("ip", "timestamp_iso", "original_time", "method", "url")


def _decode_schema(fields: Iterable[str]) -> str:
    wanted = set(fields)
    return ", ".join(
        f"{f.name}: variant" if f.name in _TEXT_FIELDS else f"{f.name}: {f.dataType.simpleString()}"
        for f in EVENT_SCHEMA.fields
        if f.name in wanted
    )


_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def parsed_object(payload: Column, schema: str) -> Column:
    """The payload read with ``schema`` (fields of a struct) if it is exactly one
    JSON object; else null.

    Spark's parser stops at the end of the first value and ignores what follows.
    So the payload is read as the first of two elements of an array. The second
    holds the payload's own hash, which is lost if the payload closes the array.
    """
    def read(text: Column) -> Column:
        seal = F.xxhash64(text)
        both = F.concat(F.lit("["), text, F.lit(',{"seal":'), seal.cast("string"), F.lit("}]"))
        return once(F.from_json(both, f"array<struct<{schema}seal: bigint>>", _JSON_OPTIONS), lambda pair: F.when(
            (F.size(pair) == 2) & (F.get(pair, F.lit(1)).getField("seal") == seal), F.get(pair, F.lit(0))))

    return once(payload.cast("string"), lambda text: once(F.when(F.is_valid_utf8(text), text), read))


def decoded(payload: Column, fields: Iterable[str] = EVENT_FIELDS) -> Column:
    """Struct of event fields (all seven by default) read from JSON text or
    UTF-8 bytes.

    Fields are matched by exact name; a missing, null or mistyped field is null
    and extra fields are ignored. A payload that is not valid UTF-8 or not a
    JSON object gives nulls, never an error. Asking only for the fields a job
    reads keeps the parse cheap.
    """
    wanted = tuple(fields)

    def typed(parsed: Column) -> Column:
        out = []
        for f in EVENT_SCHEMA.fields:
            if f.name not in wanted:
                continue
            value = parsed.getField(f.name)
            if f.name in _TEXT_FIELDS:
                value = F.when(F.schema_of_variant(value) == F.lit("STRING"), value.cast("string"))
            out.append(value.alias(f.name))
        return F.struct(*out)

    return once(parsed_object(payload, _decode_schema(wanted) + ", "), typed)


def decode_events(
    df: DataFrame, col: str = "value", keep: Iterable[str] = (), fields: Iterable[str] = EVENT_FIELDS
) -> DataFrame:
    """Replace a payload column by typed event fields (all seven by default)."""
    keep, fields = list(keep), list(fields)
    return df.select(*keep, pinned(decoded(F.col(col), fields)).alias("_e")).select(
        *keep, *[F.col(f"_e.{f}").alias(f) for f in fields]
    )


def is_json_object(payload: Column) -> Column:
    """True when the payload is valid UTF-8 holding a well-formed JSON object."""
    return parsed_object(payload, "").isNotNull()


def encoded(fields: Iterable[Column] | None = None) -> Column:
    """JSON text of the seven event fields, writing nulls as JSON null."""
    cols = list(fields) if fields is not None else [F.col(f) for f in EVENT_FIELDS]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def encode_events(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One JSON text ``value`` per record, the payload of files and topic."""
    return df.select(*list(keep), encoded().alias("value"))


def with_event_time(df: DataFrame, col: str = "timestamp_iso", out: str = "event_time") -> DataFrame:
    """Add the event time read from ISO text; unreadable text gives null."""
    return df.withColumn(out, _event_time(F.col(col)))


def not_static(url: Column, suffixes: Iterable[str] = STATIC_SUFFIXES) -> Column:
    cond = url.isNotNull()
    for s in suffixes:
        cond = cond & ~url.endswith(F.lit(s))
    return cond


def filter_static_assets(df: DataFrame, suffixes: Iterable[str] = STATIC_SUFFIXES, col: str = "url") -> DataFrame:
    """Drop records without a URL and requests whose URL ends in a static suffix.

    The comparison is exact and case-sensitive on the whole URL, so ``/a.PNG``
    and ``/a.png?v=1`` are traffic. Spark pushes the test into Parquet scans.
    """
    return df.where(not_static(F.col(col), suffixes))


def union_events(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing on one side becomes null."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def inject_burst(df: DataFrame, at: str, n: int = 500, fields: dict | None = None) -> DataFrame:
    """Add ``n`` identical requests at instant ``at`` (ISO text).

    The rows are generated inside the JVM with ``range``; fields not given are
    null. This plants a known burst in real history to backtest a threshold.
    """
    spark = df.sparkSession
    values = {"timestamp_iso": at, "url": "/login-attack"}
    values.update(fields or {})
    types = {f.name: f.dataType for f in EVENT_SCHEMA.fields}
    cols = [
        (F.lit(values[f]) if f in values and values[f] is not None else F.lit(None)).cast(types[f]).alias(f)
        for f in EVENT_FIELDS
    ]
    burst = spark.range(n).select(*cols)
    return union_events(df, burst)


def drill_rows(
    drills: DataFrame,
    delta_t: Column | None = None,
    original_time: Column | None = None,
    time_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
) -> DataFrame:
    """Expand each planned drill into its ``n`` identical request rows.

    Columns: drill_id, the seven event fields and ``event_time`` (= ``at``).
    The expansion runs in the JVM (``explode(sequence)``) and is spread over
    tasks by drill, so one large drill is generated in parallel slices.
    """
    slices = 64
    per_slice = F.ceil(F.col("n") / F.lit(slices)).cast("int")
    base = drills.where(F.col("n") > 0).select(
        "drill_id", "at", "n", "ip", "method", "url", "status",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(slices), F.col("n")) - 1)).alias("slice"),
    )
    base = base.withColumn("lo", F.col("slice") * per_slice).withColumn(
        "hi", F.least(F.col("n"), F.col("lo") + per_slice)
    )
    base = base.where(F.col("hi") > F.col("lo")).repartition("drill_id", "slice")
    rows = base.select(
        "*", F.explode(F.sequence(F.col("lo"), F.col("hi") - 1)).alias("_k")
    )
    return rows.select(
        "drill_id",
        F.col("ip").cast("string").alias("ip"),
        F.date_format(F.col("at"), time_format).alias("timestamp_iso"),
        (original_time if original_time is not None else F.lit(None)).cast("string").alias("original_time"),
        F.col("method").cast("string").alias("method"),
        F.col("url").cast("string").alias("url"),
        F.col("status").cast("int").alias("status"),
        (delta_t if delta_t is not None else F.lit(None)).cast("double").alias("delta_t"),
        F.col("at").alias("event_time"),
    )


def _quoted(text: Column) -> Column:
    """A string as JSON."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def with_field(payload: Column, name: str, value: Column) -> Column:
    """JSON text of an object with one field set to a string; null for other payloads.

    The rest of the text stays as it is, so no number loses a digit. Only where
    the name also occurs elsewhere in the text, in a nested object for example,
    is the object written anew.
    """
    text = F.rtrim(payload.cast("string"), F.lit(" \t\r\n"))
    keys, new = F.json_object_keys(text), _quoted(value)
    key = rf'(?<!\\)"{re.escape(name)}"\s*:\s*'
    times = F.size(F.filter(keys, lambda k: k == name))
    in_place = (times == 1) & (F.regexp_count(text, F.lit(key)) == 1) & text.rlike(key + r'["\w.+-]')
    literal = F.replace(F.replace(new, F.lit("\\"), F.lit("\\\\")), F.lit("$"), F.lit("\\$"))
    replaced = F.regexp_replace(text, F.lit(rf'({key})("(?:[^"\\]|\\.)*+"|[\w.+-]+)'), F.concat(F.lit("$1"), literal))

    fields = F.from_json(text, "map<string,variant>")
    others = F.to_json(F.map_filter(fields, lambda k, v: k != F.lit(name)))
    rest = F.when(times == 0, text).otherwise(others)
    comma = F.when(F.size(keys) > times, ",").otherwise("")
    added = F.concat(F.substring(rest, F.lit(1), F.length(rest) - 1), comma, _quoted(F.lit(name)), F.lit(":"), new, F.lit("}"))
    return F.when(keys.isNotNull(), F.when(in_place, replaced).otherwise(added))
