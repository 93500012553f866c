"""Approximate answers stay within their promised error."""

import math
import os

import pytest

from sessionlake.operators import changes, sessions
from tests.helpers import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return path, duck(path)


def _rank_ok(values, v, q):
    """v is a member, and its rank is within n*(q -+ 0.01), widened to whole
    ranks: a group of three has no rank inside [1.47, 1.53]."""
    n = len(values)
    rank = sum(1 for x in values if x <= v + 1e-9)
    member = any(abs(x - v) < 1e-6 for x in values)
    return member, math.floor(n * (q - 0.01) + 1e-9) <= rank <= math.ceil(n * (q + 0.01) - 1e-9)


def test_duration_quantiles(spark, data):
    path, con = data
    groups = {}
    for device, d in con.execute(
            "SELECT device, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 FROM session_batches "
            "WHERE session_start IS NOT NULL AND session_end IS NOT NULL AND session_end >= session_start").fetchall():
        groups.setdefault(device, []).append(d)
    for r in sessions.approx_duration_quantiles_by_device_job(spark, path).collect():
        vals = sorted(groups[r.device])
        assert r.sessions == len(vals)
        for q, v in [(0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)]:
            member, ranked = _rank_ok(vals, v, q)
            assert member and ranked, (r.device, q, v)


def test_price_quantiles(spark, data):
    path, con = data
    groups = {}
    for link, p in con.execute("SELECT name_link, CAST(purchase_amount AS DOUBLE) FROM session_batches "
                               "WHERE name_link IS NOT NULL AND purchase_amount IS NOT NULL").fetchall():
        groups.setdefault(link, []).append(p)
    for r in sessions.approx_price_quantiles_by_product_job(spark, path).collect():
        vals = sorted(groups[r.name_link])
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)]:
            member, ranked = _rank_ok(vals, v, q)
            assert member and ranked, (r.name_link, q, v)


def test_frequent_users_bounds(spark, data):
    path, con = data
    total = con.execute("SELECT count(*) FROM change_messages").fetchone()[0]
    counts = dict(con.execute("SELECT json_extract(decode(key), '$.user_id')::BIGINT, count(*) "
                              "FROM change_messages GROUP BY 1").fetchall())
    got = {r.user_id: r for r in changes.frequent_users_job(spark, path).collect()}
    for user, c in counts.items():
        if c >= 0.01 * total:
            assert user in got
        if c < 0.005 * total:
            assert user not in got
    for user, r in got.items():
        assert abs(r.approx_messages - counts[user]) <= 0.001 * total
        assert math.isclose(r.share, r.approx_messages / total)
