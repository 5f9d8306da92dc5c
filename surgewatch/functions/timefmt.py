"""Event-time parsing and rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F


# A full date and time; a cast alone also takes a bare year or a time of today.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d*)?\s*(Z|UTC|[+-]\d{2}(:?\d{2})?)?$"


def event_time(iso_text: Column) -> Column:
    """Event time from ISO-8601 text: ``T`` or space separator, optional fraction
    and zone, white space around it ignored; text without a zone is read in the session zone (UTC). Unreadable
    text gives null instead of failing the job."""
    text = F.trim(iso_text, F.lit(" \t\n\x0b\f\r"))
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def text_seconds(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``, the metrics-store format."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def text_micros(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def micros_to_ts(micros: Column) -> Column:
    return F.timestamp_micros(micros)
