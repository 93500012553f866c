"""The run-log audit against a plain count per offset."""

import random
from itertools import groupby

import pytest

from sessionlake.operators.operations import offset_audit

RUNS = "topic string, partition int, status string, from_offset long, until_offset long"


def plain_audit(runs, offsets):
    rows = []
    for partition in {p for p, _ in offsets}:
        def kind(offset):
            cover = sum(s == "success" and p == partition and u is not None and f <= offset < u for _, p, s, f, u in runs)
            return "unread" if cover == 0 else "reread" if cover > 1 else "ok"
        for name, group in groupby(sorted({o for p, o in offsets if p == partition}), kind):
            group = list(group)
            if name != "ok":
                rows.append(("t", partition, name, group[0], group[-1], len(group)))
    return sorted(rows)


@pytest.mark.parametrize("chunk_offsets", [3, 100_000])
def test_far_apart_offsets(spark, chunk_offsets):
    """Gaps of many billions of offsets, as after a topic was moved, cost nothing."""
    rng = random.Random(5)
    far = [0, 4 * 10**14, 9 * 10**17]
    offsets = [(rng.randrange(2), base + rng.randrange(40)) for base in far for _ in range(60)]
    runs = [("t", rng.randrange(2), rng.choice(["success", "success", "failed"]), base + start,
             rng.choice([base + start + rng.randrange(-2, 15), None])) for base in far for start in range(0, 40, 4)]
    runs += [("t", 1, "success", 30, far[1] + 5), ("t", 7, "success", 0, 9)]
    messages = spark.createDataFrame([("t", *o) for o in offsets], "topic string, partition int, offset long")
    got = offset_audit(spark.createDataFrame(runs, RUNS), messages, chunk_offsets)
    assert got.columns == ["topic", "partition", "kind", "first_offset", "last_offset", "messages"]
    assert sorted(map(tuple, got.collect())) == plain_audit(runs, offsets)
