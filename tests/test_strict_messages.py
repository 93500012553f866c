"""Messages that are nearly JSON, and numbers in text fields (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from sessionlake.functions.envelope import failure_reason, with_decoded
from sessionlake.functions.values import parse_amount, parse_instant

GOOD = '{"payload": {"op": "c", "after": {"user_id": 5, "purchase_amount": %s}}}'


def decoded(spark, value):
    df = spark.createDataFrame([(value,)], "value binary")
    return with_decoded(df).withColumn("reason", failure_reason()).first()


@pytest.mark.parametrize("value", [
    (GOOD % "1" + " xyz").encode(), (GOOD % "1" + "}").encode(), (GOOD % "1").replace('"', "'").encode(), b"", b" ",
    (GOOD % '"a?b"').encode().replace(b"?", b"\xff\xfe"), (GOOD % "NaN").encode(), (GOOD % "1")[:40].encode()])
def test_not_json(spark, value):
    row = decoded(spark, value)
    assert (row.reason, row.is_corrupt, row.is_empty, row.user_id) == ("invalid_json", True, True, None)


@pytest.mark.parametrize("number", ["1.10", "12345678.90", "0.000001", "1E-7", "-3", '"1.10"'])
def test_numbers_keep_their_text(spark, number):
    row = decoded(spark, (GOOD % number).encode())
    assert (row.reason, row.user_id, row.purchase_amount) == (None, 5, number.strip('"'))


def test_text_that_looks_like_a_number_field(spark):
    text = r'{"payload": {"after": {"user_id": "x", "name_link": "\"device\": 5, é", "device": null}}}'
    row = decoded(spark, text.encode())
    assert (row.reason, row.name_link, row.device) == ("bad_field", '"device": 5, é', None)


def test_valid_json_without_a_payload(spark):
    for value in (b"null", b"5", b'{"op": "c"}', b'  {"payload": null}  '):
        row = decoded(spark, value)
        assert (row.reason, row.is_empty, row.is_corrupt) == ("no_payload", True, False)


def test_large_price_and_clock_text(spark):
    df = spark.createDataFrame([("12345678.90", "10:15", "2024-03-05T10:15:00+02:00")], "a string, b string, c string")
    row = df.select(parse_amount(F.col("a")).alias("a"), parse_instant(F.col("b")).alias("b"),
                    F.unix_seconds(parse_instant(F.col("c"))).alias("c")).first()
    assert (str(row.a), row.b, row.c) == ("12345678.90", None, 1709626500)
