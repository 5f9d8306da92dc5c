"""Coercion of the loosely typed metrics store."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_value(text: Column) -> Column:
    """Count text to a bigint: spaces ignored, decimals truncated toward zero,
    null, empty or non-numeric text gives 0."""
    as_text = F.trim(text.cast("string"))
    whole = as_text.try_cast("bigint")
    # 18 decimals leave room for every bigint; a count beyond that is not readable.
    fractional = F.regexp_replace(as_text, r"(\.\d{18})\d+$", "$1").try_cast("decimal(38,18)").try_cast("bigint")
    return F.coalesce(whole, fractional, F.lit(0).cast("bigint"))


def window_end_valid(text: Column) -> Column:
    """True when the text reads as a ``yyyy-MM-dd HH:mm:ss`` time."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
