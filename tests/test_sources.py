"""Readers: the change-log time window and the typed price bounds."""

import datetime as dt
import os

import pytest
from sessionlake.sources.change_log import change_log_window
from sessionlake.sources.tables import read_table
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("since,until", [("2024-03-20", "2024-03-21"), (None, "2024-03-15 12:00:00"),
                                         ("2024-03-30T06:00:00Z", None)])
def test_change_log_window_is_half_open(spark, since, until):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = change_log_window(read_table(spark, path, "change_messages"), since, until)
    lo = "TRUE" if since is None else f"\"timestamp\" >= CAST('{since}' AS TIMESTAMPTZ)"
    hi = "TRUE" if until is None else f"\"timestamp\" < CAST('{until}' AS TIMESTAMPTZ)"
    assert_same_rows(got, duck(path), f"SELECT * FROM change_messages WHERE {lo} AND {hi}")
