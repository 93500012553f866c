"""A keyed table of the source's current rows, kept up to date from the change log.

Rows keep the offset of the change that produced them and removed keys stay as
``deleted`` markers, so merging the same changes again, or older ones, changes
nothing: a merge that was interrupted is repaired by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.operators.changes import CHANGE_LOG_CURRENT_STATE_SQL, RELEVANT_SQL, change_states, current_rows
from sessionlake.schemas import TEXT_COLUMNS
from sessionlake.session import work_dir
from sessionlake.sources.keyed import KeyedTable
from sessionlake.sources.tables import read_table, stored

STATE_SCHEMA = ("user_id long, session_id string, traffic_source string, session_start string, "
                "session_end string, device string, name_link string, action_type string, "
                "purchase_amount string, last_offset long, last_partition int, last_timestamp timestamp, "
                "deleted boolean")


def state_table(root: str) -> KeyedTable:
    return KeyedTable(root, STATE_SCHEMA, ("user_id", "session_id"), ("last_offset", "last_partition"))


def upsert_current_table(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Merge a batch of messages into the keyed table at ``root``; returns the
    current rows."""
    table = state_table(root)
    table.append(change_states(messages))
    return current_rows(table.rows(spark))


def rebuild_session_table(messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Every session that the source holds: from the change log, else from its newest lake row.

    A session whose key the log knows is taken from there alone, so one that
    was deleted doesn't come back from older lake rows.
    """
    states = stored(change_states(messages), "session-states")
    names = ["user_id", "session_id", *TEXT_COLUMNS[1:]]
    newest = F.max(F.struct("event_date", *TEXT_COLUMNS[1:])).alias("last")
    older = (lake.where("user_id is not null and session_id is not null")
             .join(states.select("user_id", "session_id"), ["user_id", "session_id"], "left_anti")
             .groupBy("user_id", "session_id").agg(newest).select("user_id", "session_id", "last.*"))
    return (current_rows(states).select(*names, F.lit("log").alias("origin"))
            .union(older.select(*names, F.lit("lake").alias("origin"))))


def session_table_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebuilt session table, written in place of any earlier one and read back."""
    root = f"{work_dir(spark, 'session-table')}/sessions"
    rows = rebuild_session_table(read_table(spark, data_dir, "change_messages"), read_table(spark, data_dir, "lake_sessions"))
    rows.write.mode("overwrite").parquet(root)
    return spark.read.schema(rows.schema).parquet(root)


SESSION_TABLE_REBUILD_SQL = f"""
WITH k AS (SELECT DISTINCT key_user_id, key_session_id FROM ({RELEVANT_SQL})),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id, session_id ORDER BY event_date DESC,
               {", ".join(f"{c} DESC NULLS LAST" for c in TEXT_COLUMNS[1:])}) AS n
      FROM lake_sessions WHERE user_id IS NOT NULL AND session_id IS NOT NULL
        AND (user_id, session_id) NOT IN (SELECT (key_user_id, key_session_id) FROM k))
SELECT user_id, session_id, {", ".join(TEXT_COLUMNS[1:])}, 'log' AS origin FROM ({CHANGE_LOG_CURRENT_STATE_SQL})
UNION ALL SELECT user_id, session_id, {", ".join(TEXT_COLUMNS[1:])}, 'lake' FROM l WHERE n = 1
"""


def change_log_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_current_table(spark, read_table(spark, data_dir, "change_messages"),
                                f"{work_dir(spark, 'current-state')}/sessions")
