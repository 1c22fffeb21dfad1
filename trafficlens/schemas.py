"""Table schemas.  Every input is read with an explicit schema, never inferred."""

from pyspark.sql import types as T

# The twelve request fields kept from each JSON log line, with their stored types.
ACCESS_LOG_FIELDS = [
    ("request_id", T.StringType()),
    ("connection", T.LongType()),
    ("connection_requests", T.LongType()),
    ("http_referer", T.StringType()),
    ("http_x_forwarded_for", T.StringType()),
    ("remote_addr", T.StringType()),
    ("request_method", T.StringType()),
    ("request_uri", T.StringType()),
    ("request_time", T.DoubleType()),
    ("body_bytes_sent", T.LongType()),
    ("status", T.IntegerType()),
    ("time_iso8601", T.TimestampNTZType()),
]

ACCESS_LOG = T.StructType([T.StructField(n, t) for n, t in ACCESS_LOG_FIELDS])
ACCESS_LOG_COLUMNS = [n for n, _ in ACCESS_LOG_FIELDS]

# JSON is decoded with every field as text: numbers may be quoted ("200") or
# bare (200), and a text schema keeps both; typing happens afterwards.
RAW_JSON = T.StructType([T.StructField(n, T.StringType()) for n, _ in ACCESS_LOG_FIELDS])

PAGES_LOG = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("addr", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("connection", T.LongType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("day", T.TimestampNTZType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("page_name", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_iso", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("local_time", T.TimestampNTZType()),
    ]
)
PAGES_LOG_COLUMNS = [f.name for f in PAGES_LOG.fields]

LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LOG_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

GEO_NETWORKS = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_iso", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)

SEGMENT_FILTERS = T.StructType(
    [
        T.StructField("filter_id", T.LongType()),
        T.StructField("request_no", T.LongType()),
        T.StructField("idx", T.IntegerType()),
        T.StructField("date_from", T.StringType()),
        T.StructField("date_to", T.StringType()),
        T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("continents", T.ArrayType(T.StringType())),
        T.StructField("page_names", T.ArrayType(T.StringType())),
        T.StructField("saved_at", T.TimestampType()),
    ]
)
