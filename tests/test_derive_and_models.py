"""Derived sessions follow the site's rules; models learn something held out."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sessionlake.operators.batches import rule_breaks
from sessionlake.operators.derive import derive_sessions_job
from sessionlake.operators.models import (
    calculation_propensity_model_job, daily_device_counts, daily_volume_forecast, daily_volume_forecast_job,
    holdout_auc, user_segments_job,
)
from sessionlake.sources.tables import read_table


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_derived_sessions_are_reproducible_and_keyed(spark, odd_dir):
    a = derive_sessions_job(spark, odd_dir)
    b = derive_sessions_job(spark, odd_dir).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    keys = read_table(spark, odd_dir, "session_batches").select("batch_id", "row_no").distinct().count()
    assert a.count() == keys == a.select("batch_id", "row_no").distinct().count()


def test_derived_sessions_break_no_rule(spark, odd_dir):
    derived = derive_sessions_job(spark, odd_dir)
    assert rule_breaks(derived, read_table(spark, odd_dir, "product_lines")).count() == 0
    short = derived.where((F.unix_millis("session_end") - F.unix_millis("session_start")) < 16000)
    assert short.where(F.col("name_link").isNotNull()).count() == 0


def test_propensity_beats_chance_on_held_out_rows(spark, odd_dir):
    scored = calculation_propensity_model_job(spark, odd_dir)
    assert scored.count() > 0
    assert holdout_auc(scored) > 0.6


def test_every_visitor_gets_one_segment(spark, odd_dir):
    seg = user_segments_job(spark, odd_dir)
    users = read_table(spark, odd_dir, "session_batches").where("user_id is not null").select("user_id").distinct()
    assert seg.count() == users.count() == seg.select("user_id").distinct().count()
    assert seg.select("segment").distinct().count() <= 6


def test_forecast_covers_seven_days_per_device(spark, odd_dir):
    f = daily_volume_forecast_job(spark, odd_dir)
    per_device = f.groupBy("device").agg(F.count(F.lit(1)).alias("n"), F.min("forecast_sessions").alias("lo"))
    assert all(r.n == 7 and r.lo >= 0 for r in per_device.collect())


def test_forecast_of_a_held_out_week(spark):
    """Forecast the last complete week from the weeks before it."""
    batches = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "session_batches")
    counts = daily_device_counts(batches)
    last = counts.agg(F.max("day")).first()[0]
    start = last - dt.timedelta(days=7)
    forecast = daily_volume_forecast(batches, start=start)
    actual = counts.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(last)))
    j = forecast.join(actual, ["device", "day"]).where(F.col("device").isin("desktop", "phone"))
    rows = j.collect()
    assert len(rows) == 14
    error = sum(abs(r.forecast_sessions - r.sessions) for r in rows) / sum(r.sessions for r in rows)
    assert error < 0.25, error
