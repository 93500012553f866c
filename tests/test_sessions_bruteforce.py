"""Per-visitor jobs against brute-force Python on small hand-made rows."""

import datetime as dt
import itertools
import random

import pytest

from sessionlake.operators.sessions import identity_components, overlapping_sessions, top_users, visits
from sessionlake.schemas import BATCH_SCHEMA

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _rows(sessions):
    """(user, sid, start_s, end_s) tuples as batch rows; the rest is made up."""
    out = []
    for u, sid, s, e in sessions:
        i = sessions.index((u, sid, s, e))  # an exact repeat is the same row
        start = None if s is None else T0 + dt.timedelta(seconds=s)
        end = None if e is None else T0 + dt.timedelta(seconds=e)
        out.append((1, i, u, sid, "email", start, end, "phone", None, "view", None, T0))
    return out


def _random_sessions(seed, users=4, n=120, span=4 * 3600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        u = rnd.choice([0, 0, 0] + list(range(1, users)))
        s = rnd.randrange(span)
        e = s + rnd.choice([0, 5, 60, 600, 3000])
        rows.append((u, f"s{rnd.randrange(n // 2)}", s, e))
    rows += [(0, "tie", 100, 100), (0, "tie", 100, 200), (1, "z", 7200, 7100), (None, "n", 0, 10)]
    rows += rows[:5]  # exact repeats count once
    return rows


def _clean(sessions):
    seen = set()
    out = []
    for r in sessions:
        if r[0] is None or r[1] is None or r[2] is None or r[3] is None or r[3] < r[2]:
            continue
        if r not in seen:
            seen.add(r)
            out.append(r)
    return out


def _visits_brute(sessions, gap=1800):
    out = {}
    by_user = {}
    for r in _clean(sessions):
        by_user.setdefault(r[0], []).append(r)
    for u, rs in by_user.items():
        rs.sort(key=lambda r: (r[2], r[1], r[3]))
        latest, no = None, 0
        for r in rs:
            if latest is None or r[2] > latest + gap:
                no += 1
                out[(u, no)] = [r[2], r[3], 0]
            v = out[(u, no)]
            v[1] = max(v[1], r[3])
            v[2] += 1
            latest = r[3] if latest is None else max(latest, r[3])
    return {k: (T0 + dt.timedelta(seconds=v[0]), T0 + dt.timedelta(seconds=v[1]), v[2]) for k, v in out.items()}


def _overlaps_brute(sessions):
    rs = _clean(sessions)
    out = {}
    for u in {r[0] for r in rs}:
        mine = [r for r in rs if r[0] == u]
        hit = sum(1 for i, a in enumerate(mine)
                  if any(a[2] < b[3] and b[2] < a[3] for j, b in enumerate(mine) if i != j))
        if hit:
            out[u] = (hit, len(mine))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk", [60, 3600])
def test_visits_match_brute_force(spark, seed, chunk):
    sessions = _random_sessions(seed)
    df = spark.createDataFrame(_rows(sessions), BATCH_SCHEMA)
    got = {(r.user_id, r.visit_no): (r.visit_start, r.visit_end, r.sessions)
           for r in visits(df, chunk_seconds=chunk).collect()}
    assert got == _visits_brute(sessions)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk", [60, 3600])
def test_overlaps_match_brute_force(spark, seed, chunk):
    sessions = _random_sessions(seed)
    df = spark.createDataFrame(_rows(sessions), BATCH_SCHEMA)
    got = {r.user_id: (r.overlapping, r.sessions) for r in overlapping_sessions(df, chunk_seconds=chunk).collect()}
    assert got == _overlaps_brute(sessions)


def test_components_match_brute_force(spark):
    # Session ids shared between visitors, made up: 1-2-3 chain, 7-8 pair, loners.
    pairs = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (7, "x"), (8, "x"), (8, "x"), (9, "y"), (None, "a"),
             (4, None), (5, "q"), (6, "r")]
    df = spark.createDataFrame(_rows([(u, s, 0, 1) for u, s in pairs]), BATCH_SCHEMA)
    got = {r.user_id: (r.component, r.size) for r in identity_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 7: (7, 2), 8: (7, 2)}


def test_top_users_keep_ties(spark):
    # Visitors with 3, 2, 2, 1 distinct sessions, made up.
    rows = [(10, "a", 0, 1), (10, "b", 0, 1), (10, "c", 0, 1), (10, "c", 0, 1), (20, "d", 0, 1), (20, "e", 0, 1),
            (30, "f", 0, 1), (30, "g", 0, 1), (40, "h", 0, 1), (None, "i", 0, 1)]
    df = spark.createDataFrame(_rows(rows), BATCH_SCHEMA)
    got = sorted((r.user_id, r.sessions, r.rank) for r in top_users(df, k=2).collect())
    assert got == [(10, 3, 1), (20, 2, 2), (30, 2, 2)]


def test_components_of_a_long_chain(spark):
    # A chain of 300 visitors, each sharing one made-up session id with the next.
    pairs = [(u, f"c{u}") for u in range(1, 301)] + [(u + 1, f"c{u}") for u in range(1, 300)]
    df = spark.createDataFrame(_rows([(u, s, 0, 1) for u, s in pairs]), BATCH_SCHEMA)
    got = {(r.component, r.size) for r in identity_components(df).collect()}
    assert got == {(1, 300)}


@pytest.mark.parametrize("seed, width", [(1, 1.0), (2, 0.01), (3, 100.0)])
def test_lower_median_with_heavy_ties(spark, seed, width):
    from sessionlake.operators.sessions import lower_median
    rnd = random.Random(seed)
    # Made-up values: a few groups, most values tied on a handful of numbers.
    rows = [(rnd.choice(["a", "b", None]), float(rnd.choice([1, 2, 2, 2, 3, 5, 8]) if rnd.random() < 0.9
                                                   else rnd.random() * 10)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in lower_median(df, "g", "v", width).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        expected[g] = vals[(len(vals) + 1) // 2 - 1]
    assert got == expected


def test_components_when_no_session_is_shared(spark):
    # Made-up visitors, each with their own session ids.
    df = spark.createDataFrame(_rows([(1, "a", 0, 1), (2, "b", 0, 1), (3, "c", 0, 1)]), BATCH_SCHEMA)
    assert identity_components(df).count() == 0
