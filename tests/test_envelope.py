"""Decoding of single change messages, and encode/decode round trips."""

import os

from pyspark.sql import functions as F

from sessionlake.functions.envelope import failure_reason, with_decoded
from sessionlake.operators.operations import encode_changes
from sessionlake.schemas import MESSAGE_SCHEMA, SESSION_COLUMNS
from sessionlake.sources.tables import read_table

# Envelopes made up for the test, one per kind of message the decoder meets.
AFTER = ('{"user_id": 7, "session_id": "0000000a", "traffic_source": "email", '
         '"session_start": "2024-03-01T10:00:00.000000Z", "session_end": "2024-03-01T10:02:00.000000Z", '
         '"device": "phone", "name_link": "ПОЕЗДКА", "action_type": "calculation", "purchase_amount": "1000.10"')
CASES = {
    "insert": '{"schema": null, "payload": {"op": "c", "before": null, "after": ' + AFTER + '}}}',
    "unknown_field": '{"payload": {"op": "r", "after": ' + AFTER + ', "extra": 1}}}',
    "numeric_amount": '{"payload": {"op": "c", "after": {"user_id": 7, "purchase_amount": 2.5}}}',
    "mistyped_user": '{"payload": {"op": "c", "after": {"user_id": "x", "device": "tv"}}}',
    "delete": '{"payload": {"op": "d", "before": ' + AFTER + '}, "after": null}}',
    "tombstone": None,
    "no_wrapper": '{"op": "c", "after": ' + AFTER + '}}',
    "truncated": '{"payload":',
}
# kind: (is_empty, is_corrupt, reason, user_id, device, purchase_amount)
EXPECTED = {
    "insert": (False, False, None, 7, "phone", "1000.10"),
    "unknown_field": (False, False, None, 7, "phone", "1000.10"),
    "numeric_amount": (False, False, None, 7, None, "2.5"),
    "mistyped_user": (False, True, "bad_field", None, "tv", None),
    "delete": (True, False, None, None, None, None),
    "tombstone": (True, False, None, None, None, None),
    "no_wrapper": (True, False, "no_payload", None, None, None),
    "truncated": (True, True, "invalid_json", None, None, None),
}


def _messages(spark):
    rows = [(b"k", None if v is None else v.encode(), "t", 0, i, None, 0) for i, v in enumerate(CASES.values())]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_each_kind_of_message(spark):
    d = with_decoded(_messages(spark)).withColumn("reason", failure_reason()).orderBy("offset").collect()
    for kind, row in zip(CASES, d):
        got = (row.is_empty, row.is_corrupt, row.reason, row.user_id, row.device, row.purchase_amount)
        assert got == EXPECTED[kind], kind


def test_text_is_kept_exactly(spark):
    row = with_decoded(_messages(spark)).where("offset = 0").first()
    assert row.name_link == "ПОЕЗДКА" and row.session_start == "2024-03-01T10:00:00.000000Z"


def test_encode_then_decode_returns_the_rows(spark):
    batches = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "session_batches")
    enc = encode_changes(batches).select("batch_id", "row_no", "value")
    dec = with_decoded(enc).select(
        "batch_id", "row_no", *[F.col(c).alias(f"d_{c}") for c in SESSION_COLUMNS])
    typed = dec.select(
        "batch_id", "row_no", "d_user_id", "d_session_id", "d_traffic_source",
        F.col("d_session_start").cast("timestamp").alias("s"), F.col("d_session_end").cast("timestamp").alias("e"),
        "d_device", "d_name_link", "d_action_type", F.col("d_purchase_amount").cast("decimal(18,2)").alias("p"))
    original = batches.select("batch_id", "row_no", *SESSION_COLUMNS)
    back = typed.toDF("batch_id", "row_no", *SESSION_COLUMNS)
    assert original.exceptAll(back).count() == 0
    assert back.exceptAll(original).count() == 0


def test_encoded_envelope_shape(spark):
    batches = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "session_batches")
    enc = encode_changes(batches, op="u")
    text = enc.select(F.col("value").cast("string").alias("v"), F.col("key").cast("string").alias("k")).first()
    assert '"op":"u"' in text.v and '"before":null' in text.v and text.k.startswith('{"user_id":')
