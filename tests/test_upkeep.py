"""Purging and compacting lake days, also when a rewrite stops midway."""

import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionlake.plans import upkeep
from sessionlake.schemas import LAKE_SCHEMA
from sessionlake.sources import rewrite
from sessionlake.sources.lake import lake_scan, lake_write
from sessionlake.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, sf_dir

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]


def made_lake(spark, root, files=6):
    """Three days of made-up rows, with repeats and empty rows, in ``files`` files each but the last."""
    rows = [(i % 40 or None, f"s{i % 90}" if i % 7 else None, *["x"] * 7, DAYS[i % 3]) for i in range(900)]
    df = spark.createDataFrame(rows, LAKE_SCHEMA)
    lake_write(df.where(F.col("event_date") < DAYS[2]).repartition(files), root, mode="append")
    lake_write(df.where(F.col("event_date") == DAYS[2]).coalesce(1), root, mode="append")
    return Counter(map(tuple, rows))


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def files_of(root, day):
    folder = f"{root}/event_date={day}"
    return {f for f in os.listdir(folder) if f.endswith(".parquet")}


def test_compaction_keeps_rows_and_settles(spark, tmp_path):
    root = str(tmp_path / "lake")
    rows, untouched = made_lake(spark, root), files_of(root, DAYS[2])
    assert sorted(upkeep.compact_lake_days(spark, root)) == DAYS[:2]
    assert [len(files_of(root, d)) for d in DAYS] == [1, 1, 1] and files_of(root, DAYS[2]) == untouched
    assert rows_of(lake_scan(spark, root)) == rows
    assert upkeep.compact_lake_days(spark, root) == []
    assert not [f for f in os.listdir(root) if f.startswith("_rewrite")]


def test_compaction_makes_several_files_of_a_large_day(spark, tmp_path):
    root = str(tmp_path / "lake")
    df = spark.range(40_000).select(*(F.sha2(F.concat("id", F.lit(c)), 256).alias(c) if c != "user_id" else
                                      F.col("id").alias(c) for c in LAKE_SCHEMA.names[:-1]),
                                    F.lit(DAYS[0]).alias("event_date"))
    lake_write(df.repartition(40), root, mode="append")
    size = rewrite.day_files(spark, root).first().bytes
    upkeep.compact_lake_days(spark, root, target_bytes=size // 5)
    assert 4 <= len(files_of(root, DAYS[0])) <= 6
    assert upkeep.compact_lake_days(spark, root, target_bytes=size // 5) == []
    assert lake_scan(spark, root).distinct().count() == 40_000


@pytest.mark.parametrize("lost_day", [False, True])
def test_a_stop_leaves_every_day_complete(spark, tmp_path, monkeypatch, lost_day):
    root = str(tmp_path / "lake")
    rows = made_lake(spark, root)

    def stop(*args):
        if lost_day:
            shutil.rmtree(f"{root}/event_date={DAYS[0]}")
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(rewrite, "_put_in_place", stop)
        with pytest.raises(KeyboardInterrupt):
            upkeep.compact_lake_days(spark, root)
    assert rows_of(lake_scan(spark, root)) == rows
    with pytest.raises(RuntimeError, match="stopped"):
        lake_write(lake_scan(spark, root).limit(1), root, mode="append")
    upkeep.compact_lake_days(spark, root)
    assert rows_of(lake_scan(spark, root)) == rows
    assert [len(files_of(root, d)) for d in DAYS] == [1, 1, 1]


def test_a_stop_before_the_copy_is_complete_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    rows = made_lake(spark, root)
    with pytest.raises(ZeroDivisionError):
        rewrite.rewrite_days(spark, root, DAYS[:1], lambda df: 1 / 0)
    assert rows_of(lake_scan(spark, root)) == rows


def test_a_purge_leaves_no_row_in_any_file(spark, tmp_path):
    root = str(tmp_path / "lake")
    made_lake(spark, root)
    lake_write(spark.createDataFrame([(1, "gone", *["x"] * 7, dt.date(2024, 3, 9))], LAKE_SCHEMA), root, mode="append")
    day3 = files_of(root, DAYS[2])
    key = F.concat(F.lit('{"user_id":'), F.col("u"), F.lit(',"session_id":"'), F.col("s"), F.lit('"}')).cast("binary")
    value = F.concat(F.lit('{"payload":{"op":"'), F.col("op"), F.lit('","after":null}}')).cast("binary")
    log = spark.createDataFrame([(1, "gone", "d", 1), (1, "s1", "d", 2), (1, "s1", None, 3), (2, "s3", "d", 4),
                                 (2, "s3", "c", 5)], "u int, s string, op string, offset long").select(
        key.alias("key"), value.alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    before = rows_of(lake_scan(spark, root))
    days = upkeep.purge_deleted_sessions(spark, log, root)
    gone = {r for r in before if r[1] == "gone" or (r[1] == "s1" and r[0] in (1, None))}
    assert gone and set(days) == {r[-1] for r in gone}
    assert rows_of(lake_scan(spark, root)) == Counter({r: n for r, n in before.items() if r not in gone})
    every_file = spark.read.schema(LAKE_SCHEMA).option("recursiveFileLookup", "true").parquet(root)
    assert every_file.where("session_id = 'gone'").count() == 0
    if DAYS[2] not in days:
        assert files_of(root, DAYS[2]) == day3
    assert upkeep.purge_deleted_sessions(spark, log, root) == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_purge_matches_its_sql(spark, tables):
    path = sf_dir(tables)
    assert_same_rows(upkeep.lake_purge_deleted_sessions_job(spark, path), duck(path),
                     upkeep.LAKE_PURGE_DELETED_SESSIONS_SQL)
