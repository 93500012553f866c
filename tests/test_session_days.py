"""Marts by session day and the replay of quarantined messages."""

import pytest

from sessionlake.plans import quarantine, session_days
from sessionlake.plans.upkeep import compact_lake_days
from sessionlake.schemas import LANDED_SCHEMA
from sessionlake.sources.lake import lake_scan
from sessionlake.sources.tables import read_table
from tests.helpers import assert_same_rows, duck, sf_dir


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return sf_dir(request.param)


def test_marts_match_their_sql(spark, tables):
    assert_same_rows(session_days.session_day_marts_job(spark, tables), duck(tables), session_days.SESSION_DAY_MARTS_SQL)


def test_only_changed_days_are_replaced(spark, tmp_path):
    root, messages = str(tmp_path / "marts"), read_table(spark, sf_dir("sf0.001"), "change_messages")
    earlier = messages.where("offset < 60")
    first, days = session_days.update_session_day_marts(spark, earlier, root)
    assert {r.load_date for r in first.collect()} == set(days)
    assert session_days.update_session_day_marts(spark, earlier, root)[1] == []
    stamps = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("load_date=*/*.parquet")}
    marts, changed = session_days.update_session_day_marts(spark, messages, root)
    for path, stamp in stamps.items():
        kept = path.parent.name.split("=")[1] not in map(str, changed)
        assert (path.exists() and path.stat().st_mtime_ns == stamp) == kept
    assert session_days.changed_days(marts, session_days.published_rows(spark, root)) == []
    # Without any session, every day is left empty.
    assert session_days.update_session_day_marts(spark, messages.limit(0), root)[0].count() == 0
    assert session_days.published_rows(spark, root).count() == 0


def test_replay_matches_its_sql(spark, tables):
    assert_same_rows(quarantine.quarantine_replay_job(spark, tables), duck(tables), quarantine.QUARANTINE_REPLAY_SQL)


def test_replay_adds_each_message_once(spark, tmp_path):
    lake, held = str(tmp_path / "lake"), str(tmp_path / "held")
    quarantine.ingest_with_quarantine(read_table(spark, sf_dir("odd"), "change_messages"), lake, held)
    before, open_before = lake_scan(spark, lake).count(), quarantine.open_quarantine(spark, held, lake).count()
    quarantine.replay_quarantine(spark, held, lake)
    added = quarantine.replayed_rows(spark, lake).count()
    assert added > 0 and lake_scan(spark, lake).count() == before + added
    assert quarantine.open_quarantine(spark, held, lake).count() == open_before - added > 0
    # A stop may lose some of the written files; the next replay adds those rows only.
    lost = next(f for f in tmp_path.rglob("lake/event_date=*/*.parquet")
                if spark.read.schema(LANDED_SCHEMA).parquet(str(f)).where("offset is not null").count())
    lost.unlink()
    quarantine.replay_quarantine(spark, held, lake)
    assert quarantine.replayed_rows(spark, lake).count() == added
    assert compact_lake_days(spark, lake)
    quarantine.replay_quarantine(spark, held, lake)
    assert lake_scan(spark, lake).count() == before + added
