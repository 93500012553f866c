"""Upkeep of the lake: removing erased sessions and merging small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.operators.changes import RELEVANT_SQL, removed_keys
from sessionlake.session import work_dir
from sessionlake.sources.lake import lake_scan, lake_write
from sessionlake.sources.rewrite import SLACK, TARGET_BYTES, day_files, files_needed, finish_rewrites, rewrite_days
from sessionlake.sources.tables import read_table, stored


def _is_removed(rows: DataFrame, removed: DataFrame):
    """A row belongs to a removed session of its visitor, or of any if its visitor is lost."""
    return (rows["session_id"] == removed["session_id"]) & (
        rows["user_id"].isNull() | (rows["user_id"] == removed["user_id"]))


def without_sessions(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Lake rows except those of ``removed`` sessions; rows without a session_id stay."""
    named = rows.where("session_id is not null")
    return named.join(removed, _is_removed(named, removed), "left_anti").unionByName(rows.where("session_id is null"))


def purge_deleted_sessions(spark: SparkSession, messages: DataFrame, lake_root: str) -> list:
    """Remove from the lake all rows of sessions that the source has deleted since.

    Only days with such rows are rewritten; returns them.  A session that was
    inserted again after its delete stays.
    """
    removed = stored(removed_keys(messages), "removed-sessions")
    lake = lake_scan(spark, lake_root).select("user_id", "session_id", "event_date")
    held = lake.join(removed, _is_removed(lake, removed), "left_semi").select("event_date").distinct()
    days = [r.event_date for r in held.collect()]
    if days:
        rewrite_days(spark, lake_root, days, lambda rows: without_sessions(rows, removed))
    return days


def compact_lake_days(spark: SparkSession, lake_root: str, target_bytes: int = TARGET_BYTES) -> list:
    """Rewrite days that have more files than their bytes need; returns them."""
    finish_rewrites(spark, lake_root, target_bytes)
    due = day_files(spark, lake_root).where(F.col("files") > files_needed(F.col("bytes") * SLACK, target_bytes))
    days = [r.event_date for r in due.select("event_date").collect()]
    if days:
        rewrite_days(spark, lake_root, days, lambda rows: rows, target_bytes)
    return days


def lake_purge_deleted_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake after the sessions deleted in the change log were purged from it."""
    root = f"{work_dir(spark, 'lake-purge')}/lake"
    lake_write(read_table(spark, data_dir, "lake_sessions"), root, mode="append")
    purge_deleted_sessions(spark, read_table(spark, data_dir, "change_messages"), root)
    return lake_scan(spark, root)


LAKE_PURGE_DELETED_SESSIONS_SQL = f"""
WITH last AS (SELECT key_user_id, key_session_id, value IS NULL OR op = 'd' AS removed,
                     row_number() OVER (PARTITION BY key_user_id, key_session_id
                                        ORDER BY "offset" DESC, "partition" DESC) AS rn
              FROM ({RELEVANT_SQL}))
SELECT * FROM lake_sessions l
WHERE NOT EXISTS (SELECT 1 FROM last
                  WHERE rn = 1 AND removed AND key_session_id = l.session_id
                    AND (l.user_id IS NULL OR key_user_id = l.user_id))
"""
