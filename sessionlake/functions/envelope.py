"""Decode and encode change envelopes with Spark's JSON functions.

A message value is UTF-8 JSON ``{"payload": {"op": ..., "after": {...}}}``.
One ``from_json`` pass with a fixed partial schema reads every message.  The
text is parsed as a member of a wrapping object that a closing member follows:
the closing member is read only if the text is one whole JSON value, with
nothing after it.  A field that doesn't fit the schema is flagged in the
corrupt-record field while the fields that did parse are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.schemas import (
    CORRUPT_FIELD, ENVELOPE_SCHEMA, KEY_SCHEMA, SESSION_COLUMNS, TEXT_COLUMNS,
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRAPPED_SCHEMA = T.StructType([
    T.StructField("message", T.StructType([f for f in ENVELOPE_SCHEMA.fields if f.name != CORRUPT_FIELD])),
    T.StructField("whole", T.BooleanType()),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# Row images wherever they may stand, without the field that must be a number.
_TEXT_IMAGE = T.StructType([T.StructField(name, T.StringType()) for name in TEXT_COLUMNS])
_IMAGES_SCHEMA = T.StructType([
    T.StructField("payload", T.StructType([T.StructField("after", _TEXT_IMAGE)])),
    T.StructField("after", _TEXT_IMAGE),
])

_VERSIONS_SCHEMA = T.StructType([
    T.StructField("payload", T.StructType([T.StructField("before", _TEXT_IMAGE), T.StructField("after", _TEXT_IMAGE)])),
])

# A text field that holds a JSON number: quoted before parsing, so that the
# number keeps its spelling (1.10, 12345678.90).
_NUMBER_FIELD = (r'("(?:' + "|".join(TEXT_COLUMNS) + r')"\s*:\s*)'
                 r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])')

# Change kinds that carry a row image or remove one.
UPSERT_OPS = ["c", "r", "u"]
CHANGE_OPS = ["c", "r", "u", "d"]


def message_text(value: Column) -> Column:
    """The message bytes as UTF-8 text."""
    return value.cast("string")


def decode_envelope(text: Column) -> Column:
    """Parse envelope text into ``struct<message: struct<payload>, whole, _corrupt>``.

    ``whole`` is true only if nothing follows the JSON value.
    """
    quoted = F.regexp_replace(text, _NUMBER_FIELD, '$1"$2"')
    return F.from_json(F.concat(F.lit('{"message":'), quoted, F.lit(',"whole":true}')), _WRAPPED_SCHEMA, _JSON_OPTIONS)


def decode_text_images(text: Column) -> Column:
    """The text fields of the row image, in the payload and beside it, as ``struct<payload, after>``."""
    return F.from_json(F.regexp_replace(text, _NUMBER_FIELD, '$1"$2"'), _IMAGES_SCHEMA, _JSON_OPTIONS)


def decode_row_versions(text: Column) -> Column:
    """The text fields of a change's old and new row, as ``struct<payload: struct<before, after>>``."""
    return F.from_json(F.regexp_replace(text, _NUMBER_FIELD, '$1"$2"'), _VERSIONS_SCHEMA, _JSON_OPTIONS)


def decode_key(key: Column) -> Column:
    """Parse the message key ``{"user_id": N, "session_id": "..."}``."""
    return F.from_json(key.cast("string"), KEY_SCHEMA)


def with_decoded(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded envelope and its flags to each message.

    Added columns: ``op``, the nine row-image columns, and the flags
    ``valid_json`` (value present and parses as JSON), ``has_payload``
    (a payload object), ``has_after`` (payload.after is an object),
    ``bad_field`` (after.user_id present but not a JSON integer),
    ``is_empty`` (no row image) and ``is_corrupt``.
    """
    text = message_text(F.col(value_col))
    df = messages.withColumn("_text", text).withColumn("_env", decode_envelope(text))
    present = F.col(value_col).isNotNull()
    flagged = F.col(f"_env.{CORRUPT_FIELD}").isNotNull()
    # The parser may go on after a broken token, so flagged rows are parsed once more.
    valid = (present & F.coalesce(F.col("_env.whole"), F.lit(False)) & F.is_valid_utf8("_text")
             & (~flagged | F.get_json_object(F.col("_text"), "$").isNotNull()))
    df = df.withColumn("_valid", valid)
    has_payload = F.col("_valid") & F.col("_env.message.payload").isNotNull()
    has_after = has_payload & F.col("_env.message.payload.after").isNotNull()
    bad_field = F.coalesce(
        has_after & flagged & F.col("_env.message.payload.after.user_id").isNull()
        & F.get_json_object(F.col("_text"), "$.payload.after.user_id").isNotNull(), F.lit(False))
    df = df.withColumn("_bad", bad_field)
    image = [
        F.when(has_after, F.col(f"_env.message.payload.after.{name}")).alias(name)
        for name in SESSION_COLUMNS
    ]
    decoded = F.struct(
        F.when(has_payload, F.col("_env.message.payload.op")).alias("op"),
        F.col("_valid").alias("valid_json"),
        has_payload.alias("has_payload"),
        has_after.alias("has_after"),
        F.col("_bad").alias("bad_field"),
        *image,
        (~has_after).alias("is_empty"),
        (present & (~F.col("_valid") | F.col("_bad"))).alias("is_corrupt"),
    )
    # Filters on decoded columns can't pass the generator, which would put a
    # copy of the JSON parse into each of them.
    return df.select(*messages.columns, "_text", F.inline(F.array(decoded)))


def failure_reason() -> Column:
    """Why a non-tombstone message cannot be read as intended, or NULL."""
    return (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(~F.col("valid_json"), F.lit("invalid_json"))
        .when(~F.col("has_payload"), F.lit("no_payload"))
        .when(F.col("bad_field"), F.lit("bad_field"))
    )


def with_identity(messages: DataFrame) -> DataFrame:
    """Add ``key_user_id`` and ``key_session_id`` from the message key JSON."""
    k = decode_key(F.col("key"))
    return messages.withColumn("_k", k).select(
        "*", F.col("_k.user_id").alias("key_user_id"),
        F.col("_k.session_id").alias("key_session_id"),
    ).drop("_k")


def row_image(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nine row-image columns of each message, plus ``keep`` columns."""
    return decoded.select(*keep, *SESSION_COLUMNS)


# ---------------------------------------------------------------- encoding

def iso_instant(ts: Column) -> Column:
    """ISO-8601 UTC text with six fractional digits and 'Z'."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def encode_key(user_id: Column, session_id: Column) -> Column:
    return F.to_json(F.struct(user_id.alias("user_id"), session_id.alias("session_id")),
                     {"ignoreNullFields": "false"}).cast("binary")


def encode_envelope(sessions: DataFrame, op: str | Column = "c") -> Column:
    """The change envelope of each session row as UTF-8 JSON bytes.

    Timestamps become ISO-8601 UTC text, the amount decimal text with two
    places; NULL fields are written as ``null``.
    """
    op_col = op if isinstance(op, Column) else F.lit(op)
    after = F.struct(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("session_id").alias("session_id"),
        F.col("traffic_source").alias("traffic_source"),
        iso_instant(F.col("session_start")).alias("session_start"),
        iso_instant(F.col("session_end")).alias("session_end"),
        F.col("device").alias("device"),
        F.col("name_link").alias("name_link"),
        F.col("action_type").alias("action_type"),
        F.col("purchase_amount").cast("decimal(38,2)").cast("string").alias("purchase_amount"),
    )
    envelope = F.struct(
        F.struct(op_col.alias("op"), F.lit(None).cast("string").alias("before"), after.alias("after"))
        .alias("payload")
    )
    return F.to_json(envelope, {"ignoreNullFields": "false"}).cast("binary")


__all__ = [
    "CHANGE_OPS", "TEXT_COLUMNS", "UPSERT_OPS", "decode_envelope", "decode_key",
    "encode_envelope", "encode_key", "failure_reason", "iso_instant",
    "message_text", "row_image", "with_decoded", "with_identity",
]
