"""Single-row edge cases of typing and source-table checks."""

import datetime as dt

from sessionlake.operators.batches import constraint_violations, duplicate_keys
from sessionlake.schemas import BATCH_SCHEMA

DAY = dt.date(2024, 3, 1)


def _batch(i, user, sid, source="email", device="phone", action="view", start=dt.datetime(2024, 3, 1)):
    return (1, i, user, sid, source, start, start, device, None, action, None, start)


def test_limits_count_characters_not_bytes(spark):
    # Cyrillic text at the limit and one over, made up for the test.
    rows = [_batch(0, 1, "a", source="д" * 100), _batch(1, 2, "b", source="д" * 101),
            _batch(2, 3, "c", action="п" * 50), _batch(3, 4, "d", action="п" * 51),
            _batch(4, None, None, device="т" * 101)]
    got = {r.row_no: r.violations for r in constraint_violations(spark.createDataFrame(rows, BATCH_SCHEMA)).collect()}
    assert got == {1: ["traffic_source_too_long"], 3: ["action_type_too_long"],
                   4: ["device_too_long", "session_id_null", "user_id_null"]}


def test_duplicate_keys_are_per_user(spark):
    # One key twice with other content; one session id under two users.
    rows = [_batch(0, 1, "k"), _batch(1, 1, "k", device="tv"), _batch(2, 1, "k"),
            _batch(3, 2, "z"), _batch(4, 3, "z"), _batch(5, None, "k"), _batch(6, None, "k")]
    got = [(r.user_id, r.session_id, r.copies, r.versions)
           for r in duplicate_keys(spark.createDataFrame(rows, BATCH_SCHEMA)).collect()]
    assert got == [(1, "k", 3, 2)]


def test_month_key_across_a_month_boundary(spark):
    from sessionlake.functions.values import month_key
    df = spark.createDataFrame([(dt.date(2024, 1, 31),), (dt.date(2024, 2, 1),), (dt.date(2023, 12, 31),)], "d date")
    assert [r.k for r in df.select(month_key(df.d).alias("k")).collect()] == [202401, 202402, 202312]
