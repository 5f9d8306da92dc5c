"""Declared schemas shared by batch and streaming jobs.

Every reader uses these instead of schema inference, so a scan never pays an
extra pass over the data and a malformed record cannot change a column type.
"""

from pyspark.sql import types as T

# The seven fields of an event record, in the order the payload writes them.
EVENT_FIELDS = ("ip", "timestamp_iso", "original_time", "method", "url", "status", "delta_t")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("timestamp_iso", T.StringType()),
        T.StructField("original_time", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("delta_t", T.DoubleType()),
    ]
)

ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

EVENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Columns a stream source for a message topic delivers.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The window-metrics changelog as stored; count is text in loosely typed stores.
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("count", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

COMPACTED_SCHEMA = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
