"""Marts over hand-made lake rows, both overflow modes, and the marts' laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sessionlake.operators.marts import (
    action_mart, all_marts, conform_marts, device_mart, lake_day, purchases_mart, traffic_mart,
)
from sessionlake.schemas import LAKE_SCHEMA
from sessionlake.sources.tables import read_table

DAY = dt.date(2024, 3, 5)
# Lake rows made up for the test: repeated users, odd amounts, a decoded delete.
ROWS = [
    (1, "a1", "paid", None, None, "mobil", "ОСАГО", "calculation", "1000.10", DAY),
    (1, "a2", "paid", None, None, "mobil", "ОСАГО", "calculation", "2000.2", DAY),
    (2, "a3", "email", None, None, "desktop", "ДОМ", "add to cart", None, DAY),
    (3, "a4", "direct", None, None, "Tablet", None, "view", None, DAY),
    (4, "a5", "paid", None, None, "desktop", "КАСКО", "calculation", "99999999.99", DAY),
    (5, "a6", "paid", None, None, "desktop", "КАСКО", "calculation", "0.01", DAY),
    (6, "a7", "email", None, None, "desktop", "ДМС", "calculation", "abc", DAY),
    (None, None, None, None, None, None, None, None, None, DAY),
    (9, "b1", "paid", None, None, "desktop", "ДМС", "calculation", "5.00", DAY + dt.timedelta(days=1)),
]


@pytest.fixture()
def rows(spark):
    return lake_day(spark.createDataFrame(ROWS, LAKE_SCHEMA), DAY)


def _dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_count_marts(rows):
    assert _dict(device_mart(rows, DAY), "device", "users_amount") == {"desktop": 4, "mobil": 2, "Tablet": 1, None: 1}
    assert _dict(action_mart(rows, DAY), "action_type", "users_amount") == {
        "calculation": 5, "add to cart": 1, "view": 1, None: 1}
    assert _dict(traffic_mart(rows, DAY), "traffic_source", "users_amount") == {
        "paid": 4, "email": 2, "direct": 1, None: 1}


def test_purchases_widen_and_zero(rows):
    wide = {r.name_product: (r.product_count, r.product_amount) for r in purchases_mart(rows, DAY).collect()}
    assert wide == {"ОСАГО": (2, 3000.30), "ДОМ": (0, 0.0), "ДМС": (1, 0.0), "КАСКО": (2, 100000000.0)}
    zero = {r.name_product: r.product_amount for r in purchases_mart(rows, DAY, overflow="zero").collect()}
    assert zero == {"ОСАГО": 3000.30, "ДОМ": 0.0, "ДМС": 0.0, "КАСКО": 0.0}


def test_load_date_is_the_given_day(rows):
    assert {r.load_date for r in device_mart(rows, DAY).collect()} == {DAY}


def test_one_pass_equals_single_marts(rows):
    one = {(r.mart, r.dim_value): (r.row_count, r.amount) for r in all_marts(rows, DAY).collect()}
    singles = {}
    for name, mart, col in [("data_mart_device", device_mart, "device"), ("data_mart_acton", action_mart, "action_type"),
                            ("data_mart_traffic", traffic_mart, "traffic_source")]:
        for r in mart(rows, DAY).collect():
            singles[(name, r[col])] = (r.users_amount, None)
    for r in purchases_mart(rows, DAY).collect():
        singles[("data_mart_purchases", r.name_product)] = (r.product_count, r.product_amount)
    assert one == singles


def test_conformed_rows_merge_null_and_empty(spark):
    rows = spark.createDataFrame(
        [(1, "s", "x", None, None, "", None, "view", None, DAY), (2, "t", "x", None, None, None, None, "view", None, DAY)],
        LAKE_SCHEMA)
    conformed = conform_marts(all_marts(rows, DAY)).where("mart = 'data_mart_device'").collect()
    assert [(r.dim_value, r.row_count) for r in conformed] == [("", 2)]
    assert dict(conform_marts(all_marts(rows, DAY)).dtypes)["row_count"] == "int"


def test_missing_day_gives_no_rows(spark):
    lake = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "lake_sessions")
    assert all_marts(lake_day(lake, "1999-01-01"), "1999-01-01").count() == 0


def test_count_marts_sum_to_day_rows(spark):
    lake = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "lake_sessions")
    for day in ["2024-03-04", "2024-03-10"]:
        rows = lake_day(lake, day)
        n = rows.count()
        for mart in (device_mart, action_mart, traffic_mart):
            assert mart(rows, day).agg(F.sum("users_amount")).first()[0] == n
