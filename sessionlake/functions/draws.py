"""Reproducible draws from a row key.

``key_hash(salt, key)`` is the first 15 hex digits of MD5("<salt>:<key>") read
as an integer: the same key gives the same draw on any cluster, in any
partitioning, and in any SQL engine with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*cols: Column) -> Column:
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def key_hash(salt: str, key: Column) -> Column:
    """A non-negative 60-bit integer drawn from ``key`` under ``salt``."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def uniform_pick(values: list[str], draw: Column) -> Column:
    """``values[draw % len(values)]``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(draw, F.lit(len(values))) + 1).cast("int"))


def weighted_pick(choices: list[tuple[str, int]], draw: Column) -> Column:
    """Pick by integer weights: ``draw % total`` against cumulative weights."""
    total = sum(w for _, w in choices)
    u = F.pmod(draw, F.lit(total))
    expr = None
    cumulative = 0
    for value, weight in choices[:-1]:
        cumulative += weight
        expr = F.when(u < cumulative, F.lit(value)) if expr is None else expr.when(u < cumulative, F.lit(value))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)
