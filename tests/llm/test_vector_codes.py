"""Vector codes against a plain version in integers, over vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import types as T

from sessionlake.llm import vector_codes
from sessionlake.llm.vector_codes import nearest_entries, vector_codes as encode

SCHEMA = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
                       T.StructField("label", T.IntegerType()), T.StructField("code", T.StringType())])


def plain_codes(rows):
    """Codes and errors by comparing every part with every entry."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    size = len(kept[0][1]) // 4
    parts = {i: [v[p * size:(p + 1) * size] for p in range(4)] for i, v in kept}
    books = [[parts[i][p] for i in sorted(parts)[:256]] for p in range(4)]

    def near(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(4):
        for p in range(4):
            members = {}
            for own in parts.values():
                members.setdefault(near(p, own[p])[1], []).append(own[p])
            for k, xs in members.items():
                books[p][k] = [sum(c) // len(xs) for c in zip(*xs)]
    out = {}
    for i, own in parts.items():
        found = [near(p, own[p]) for p in range(4)]
        out[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found))
    return out, books


def made_vectors(n, size, scale=1.0, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, scale, (9, size))
    return [(i, (centres[i % 9] + rng.normal(0, scale / 4, size)).astype(np.float32).tolist()) for i in range(n)]


@pytest.mark.parametrize("n,size,scale", [(320, 8, 1.0), (40, 16, 0.2), (270, 4, 4000.0)])
def test_codes_equal_the_plain_version(spark, n, size, scale):
    rows = made_vectors(n, size, scale)
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(i, v, i % 3, "x") for i, v in rows], SCHEMA).repartition(5)
    coded, books = encode(df)
    expected, expected_books = plain_codes(sorted(rows))
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert books.tolist() == expected_books


def test_odd_rows_are_left_out_and_repeats_stay(spark):
    good = [0.5, -0.25, 1.0, 0.125]
    rows = [(1, good, 1, "a"), (1, good, None, "b"), (None, good, None, None), (2, None, 1, ""),
            (3, [0.5, None, 1.0, 1.0], 1, ""), (4, [0.5, math.nan, 1.0, 1.0], 1, ""), (5, [math.inf] * 4, 1, ""),
            (6, [0.5] * 5, 1, ""), (7, [], 1, ""), (8, [1e30] * 4, 1, "")]
    coded, _ = encode(spark.createDataFrame(rows, SCHEMA))
    got = coded.collect()
    assert sorted((r.vec_id or 0) for r in got) == [0, 1, 1]
    assert {(r.code, r.error) for r in got} == {("00000000", 0)}


def test_a_length_that_four_does_not_divide_and_an_empty_table(spark):
    coded, books = encode(spark.createDataFrame([(i, [i / 8] * 6, 0, "") for i in range(5)], SCHEMA))
    assert {r.error for r in coded.collect()} == {0} and books.shape == (4, 5, 2)
    coded, _ = encode(spark.createDataFrame([], SCHEMA))
    assert coded.columns == ["vec_id", "label", "code", "error"] and coded.count() == 0


def test_bounds_spare_groups_without_changing_the_answer():
    rng = np.random.default_rng(5)
    centres = np.repeat(np.arange(8) * 5000, vector_codes.GROUP)[:, None] + rng.integers(0, 200, (256, 4))
    x = (centres[rng.integers(0, 256, 500)] + rng.integers(0, 50, (500, 4))).astype(float)
    history = np.stack([centres, centres + 3, centres - 2]).astype(float)
    code, nearest, measured = np.zeros(500, int), np.full((500, 8), -1, np.float32), np.zeros((500, 8), np.uint8)
    scans = []
    for upto in (1, 2, 3):
        code, best, n = nearest_entries(x, history[:upto], code, nearest, measured)
        every = ((x[:, None] - history[upto - 1]) ** 2).sum(axis=2)
        assert (code == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
        scans.append(n)
    assert scans[0] == 8 * 500 and max(scans[1:]) < 600
