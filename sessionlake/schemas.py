"""Schemas of the tables the jobs read and write, and the fixed value lists."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a session row, in source-table order.
SESSION_COLUMNS = [
    "user_id", "session_id", "traffic_source", "session_start", "session_end",
    "device", "name_link", "action_type", "purchase_amount",
]
# The eight session columns carried as text on the wire and in the lake.
TEXT_COLUMNS = SESSION_COLUMNS[1:]

# Kafka record layout; change-log files use the same columns.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Row image inside a change envelope: user_id must be a JSON integer, every
# other field is kept as text (a JSON number keeps its number text).
AFTER_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in TEXT_COLUMNS]
)

CORRUPT_FIELD = "_corrupt"

# Only the parts of the envelope the jobs use; "before", "source" and "schema"
# are never decoded.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("after", AFTER_SCHEMA),
    ])),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

KEY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
])

LAKE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in TEXT_COLUMNS]
    + [T.StructField("event_date", T.DateType())]
)

# What lake files may hold beyond the lake's columns: the message that a row was repaired from.
ORIGIN = ["partition", "offset"]
LANDED_SCHEMA = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name in ORIGIN] + LAKE_SCHEMA.fields)

SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("device", T.StringType()),
    T.StructField("name_link", T.StringType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("purchase_amount", T.DecimalType(18, 2)),
])

BATCH_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
    + SESSION_SCHEMA.fields
    + [T.StructField("generated_at", T.TimestampType())]
)

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_day", T.DateType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("try_number", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("mart", T.StringType()),
    T.StructField("dim_value", T.StringType()),
    T.StructField("row_count", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
])

LAKE_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("price_factor", T.IntegerType()),
    T.StructField("min_price", T.DecimalType(18, 2)),
    T.StructField("max_price", T.DecimalType(18, 2)),
    T.StructField("draw_weight", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "change_messages": MESSAGE_SCHEMA,
    "lake_sessions": LAKE_SCHEMA,
    "session_batches": BATCH_SCHEMA,
    "ingest_runs": RUN_SCHEMA,
    "product_lines": PRODUCT_SCHEMA,
    "published_marts": PUBLISHED_SCHEMA,
    "lake_files": LAKE_FILE_SCHEMA,
}

# Source-table limits, in characters: column -> maximum length.
TEXT_LIMITS = {"session_id": 255, "traffic_source": 100, "device": 100, "action_type": 50}
# Source-table columns declared NOT NULL.
REQUIRED_COLUMNS = ["user_id", "session_id", "session_start", "session_end"]

# Mart table names as the publishing database defines them ("acton" is the
# existing table's spelling) and the lake column each one groups by.
MART_DIMENSIONS = {
    "data_mart_device": "device",
    "data_mart_acton": "action_type",
    "data_mart_traffic": "traffic_source",
    "data_mart_purchases": "name_link",
}
COUNT_MARTS = ["data_mart_device", "data_mart_acton", "data_mart_traffic"]
PURCHASES_MART = "data_mart_purchases"

MART_ROWS_SCHEMA = T.StructType([
    T.StructField("mart", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("dim_value", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("amount", T.DoubleType()),
])
