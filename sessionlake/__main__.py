"""Command line: ``python -m sessionlake <job> ...``.

Jobs:
  ingest-day     decode one day's change messages into the lake
  marts-day      compute and publish the four marts of one lake day
  daily          ingest-day, then marts-day, for one day
  backfill-lake  every retained message under the day it was written
  backfill-marts the four marts of every lake day, in one pass
  load-batches   validate session batches into the source table, quarantine the rest
  load-database  append the valid rows of session batches to a source table in a database
  snapshot-day   land a database's source table as one lake day
  purge-deleted  remove the rows of sessions that the change log has deleted
  compact-lake   rewrite lake days that many small files make up
  session-marts  the four marts by the day sessions started, replacing changed days
  stream-ingest  drain a change-log landing folder into the lake (resumable)

Paths may be any Hadoop URI (local, HDFS, s3a://...).  Instead of
``--messages`` (change-log files in Kafka's record layout) the change log can
be read from a broker with ``--kafka BOOTSTRAP --topic TOPIC``.  With
``--jdbc-url`` the daily marts are also appended to a database; its user,
password and driver are given as ``--jdbc-option KEY=VALUE``.  Session settings come
from spark-submit; the shared folder for checkpoints is spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse

from sessionlake.session import build_session
from sessionlake.sources.change_log import change_log_files, change_log_kafka
from sessionlake.sources.lake import lake_scan


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="sessionlake", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)
    def change_log_args(parser):
        src = parser.add_mutually_exclusive_group(required=True)
        src.add_argument("--messages", help="folder or file of change-log Parquet")
        src.add_argument("--kafka", help="bootstrap servers of the broker")
        parser.add_argument("--topic", help="topic, with --kafka")

    def database_args(parser, required=False):
        parser.add_argument("--jdbc-url", required=required, help="database to write to or read from")
        parser.add_argument("--jdbc-option", action="append", default=[], metavar="KEY=VALUE",
                            type=lambda o: o.split("=", 1), help="option of the JDBC connector; may be repeated")

    for name in ("ingest-day", "daily"):
        s = sub.add_parser(name)
        change_log_args(s)
        s.add_argument("--lake", required=True)
        s.add_argument("--day", required=True)
        if name == "daily":
            s.add_argument("--marts", required=True)
            database_args(s)
    s = sub.add_parser("marts-day")
    database_args(s)
    s.add_argument("--lake", required=True)
    s.add_argument("--marts", required=True)
    s.add_argument("--day", required=True)
    s = sub.add_parser("backfill-lake")
    change_log_args(s)
    s.add_argument("--lake", required=True)
    s.add_argument("--files-per-day", type=int, default=None, help="files written per lake day")
    s = sub.add_parser("backfill-marts")
    s.add_argument("--lake", required=True)
    s.add_argument("--marts", required=True)
    s = sub.add_parser("load-batches")
    s.add_argument("--batches", required=True)
    s.add_argument("--source", required=True)
    s.add_argument("--quarantine", required=True)
    s = sub.add_parser("load-database")
    s.add_argument("--batches", required=True)
    s.add_argument("--table", required=True)
    database_args(s, required=True)
    s = sub.add_parser("snapshot-day")
    s.add_argument("--table", required=True)
    s.add_argument("--lake", required=True)
    s.add_argument("--day", required=True)
    s.add_argument("--split-column", help="whole-number column whose ranges are read in parallel")
    s.add_argument("--partitions", type=int, default=8, help="ranges, each over its own connection")
    database_args(s, required=True)
    s = sub.add_parser("purge-deleted")
    change_log_args(s)
    s.add_argument("--lake", required=True)
    s = sub.add_parser("compact-lake")
    s.add_argument("--lake", required=True)
    s.add_argument("--target-mb", type=int, default=128, help="size of a file")
    s = sub.add_parser("session-marts")
    change_log_args(s)
    s.add_argument("--marts", required=True, help="folder of these marts alone")
    s = sub.add_parser("stream-ingest")
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--landing", help="folder where change-log files arrive")
    src.add_argument("--kafka", help="bootstrap servers of the broker")
    s.add_argument("--topic", help="topic, with --kafka")
    s.add_argument("--lake", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--continuous", action="store_true", help="keep running instead of draining and stopping")
    args = p.parse_args(argv)

    spark = build_session(app_name=f"sessionlake-{args.job}")
    from sessionlake.plans import daily, loads, session_days, upkeep
    from sessionlake.schemas import BATCH_SCHEMA
    from sessionlake.sources.jdbc import table_snapshot_scan
    database = dict(getattr(args, "jdbc_option", []))

    def messages(since=None, until=None):
        if getattr(args, "kafka", None):
            if not args.topic:
                p.error("--kafka needs --topic")
            return change_log_kafka(spark, args.kafka, args.topic, since, until)
        return change_log_files(spark, args.messages)

    if args.job in ("ingest-day", "daily"):
        since, until = daily.day_bounds(args.day)
        msgs = messages(since, until)
        if args.job == "ingest-day":
            daily.change_log_to_lake(spark, msgs, args.lake, args.day)
        else:
            marts = daily.daily_chain(spark, msgs, args.lake, args.marts, args.day)
    elif args.job == "marts-day":
        marts = daily.lake_to_marts(spark, args.lake, args.marts, args.day)
    elif args.job == "backfill-lake":
        daily.lake_backfill(spark, messages(), args.lake, files_per_day=args.files_per_day)
    elif args.job == "backfill-marts":
        daily.marts_backfill(spark, lake_scan(spark, args.lake), args.marts)
    elif args.job == "load-batches":
        batches = spark.read.schema(BATCH_SCHEMA).parquet(args.batches)
        loads.session_batch_load(spark, batches, args.source, args.quarantine)
    elif args.job == "load-database":
        batches = spark.read.schema(BATCH_SCHEMA).parquet(args.batches)
        loads.database_load(spark, batches, args.jdbc_url, args.table, **database)
    elif args.job == "snapshot-day":
        source = table_snapshot_scan(spark, args.jdbc_url, args.table, args.split_column, partitions=args.partitions,
                                     **database)
        daily.snapshot_to_lake(spark, source, args.lake, args.day)
    elif args.job == "purge-deleted":
        upkeep.purge_deleted_sessions(spark, messages(), args.lake)
    elif args.job == "compact-lake":
        upkeep.compact_lake_days(spark, args.lake, args.target_mb << 20)
    elif args.job == "session-marts":
        session_days.update_session_day_marts(spark, messages(), args.marts)
    elif args.job == "stream-ingest":
        from sessionlake.streaming.jobs import incremental_ingest
        from sessionlake.streaming.source import change_stream, kafka_change_stream
        if args.kafka:
            if not args.topic:
                p.error("--kafka needs --topic")
            stream = kafka_change_stream(spark, args.kafka, args.topic)
        else:
            stream = change_stream(spark, args.landing)
        q = incremental_ingest(stream, args.lake, args.checkpoint, available_now=not args.continuous)
        if args.continuous:
            q.awaitTermination()
    if args.job in ("daily", "marts-day") and args.jdbc_url:
        daily.marts_to_database(marts, args.jdbc_url, **database)


if __name__ == "__main__":
    main()
