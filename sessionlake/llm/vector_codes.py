"""Compression of vectors to one byte per part, by codebooks of nearest entries.

Components become integers, so every result is exact whatever the order of the
work.  Vectors are cut into equal parts; each part has a codebook that rounds of
assignment and averaging refine.

For every group of entries a vector part keeps the distance to the nearest one
and the round in which it was measured.  All earlier codebooks are kept, so how
far an entry has moved since then is the length of one difference, the norm of
the sum of its steps; adding up the lengths of the steps would give more.  A
group is measured again only if its distance less that movement could beat the
entry at hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.tables import stored

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
GROUP = 32              # entries that share one bound
LARGEST = 16_384.0      # components up to here keep distances within 64 bits
STATE = "vec_id long, label int, vector binary, codes binary, nearest binary, measured binary, error long"


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label, vector: the rows whose vector is whole, as integers."""
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.coalesce(whole, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"),
        F.transform(vector, lambda x: F.floor(x * SCALE).cast("int")).alias("vector"))


def _parts(flat: np.ndarray, rows: int) -> np.ndarray:
    """Vectors as (part, row, position); a length that parts don't divide is filled with zeros."""
    whole = flat.reshape(rows, -1)
    short = -whole.shape[1] % PARTS
    return np.pad(whole, ((0, 0), (0, short))).reshape(rows, PARTS, -1).transpose(1, 0, 2)


def _starting_state(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, groups = len(batch), -(-ENTRIES // GROUP)
            vectors = [np.array(v, kind).tobytes() for v in batch.column("vector").to_pylist()]
            # A distance below zero has never been measured.
            never = np.full(PARTS * groups, -1, np.float32).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(vectors, pa.binary()),
                 pa.array([bytes(PARTS)] * n, pa.binary()), pa.array([never] * n, pa.binary()),
                 pa.array([bytes(PARTS * groups)] * n, pa.binary()), pa.array([0] * n, pa.int64())],
                [c.split()[0] for c in STATE.split(", ")])
    return run


def _joined(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def nearest_entries(x: np.ndarray, history: np.ndarray, code: np.ndarray, nearest: np.ndarray,
                    measured: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of the newest codebook for each row of ``x``.

    ``history`` has the part's codebooks of all rounds.  ``nearest`` (a distance
    for each group) and ``measured`` (its round) are brought up to date in place.
    Returns codes, squared distances and the number of groups measured.
    """
    book, now = history[-1], len(history) - 1
    best = ((x - book[code]) ** 2).sum(axis=1)
    moved = np.sqrt(((history - book) ** 2).sum(axis=2))
    lengths, own, scans = (book ** 2).sum(axis=1), (x ** 2).sum(axis=1), 0
    for g, start in enumerate(range(0, len(book), GROUP)):
        entries = slice(start, start + GROUP)
        least = nearest[:, g] - moved[:, entries].max(axis=1)[measured[:, g]]
        # Roots are rounded, so a bound has to win clearly.
        rows = np.flatnonzero(least <= np.sqrt(best) * (1 + 1e-6) + 1e-2)
        if not len(rows):
            continue
        scans += len(rows)
        distance = own[rows, None] - 2 * (x[rows] @ book[entries].T) + lengths[entries]
        at = distance.argmin(axis=1)
        distance = distance[np.arange(len(rows)), at]
        nearest[rows, g], measured[rows, g] = np.sqrt(distance), now
        closer = (distance < best[rows]) | ((distance == best[rows]) & (at + start < code[rows]))
        best[rows[closer]], code[rows[closer]] = distance[closer], at[closer] + start
    return code, best, scans


def _assigned(history: np.ndarray, kind: str):
    """State -> state, with codes, distances and bounds for the newest codebooks."""
    size = history.shape[3]
    exact = np.float64 if 4 * size * float(np.iinfo(kind).max) ** 2 < 2 ** 53 else np.longdouble
    books = history.astype(exact)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            x = _parts(_joined(batch.column("vector"), kind), n).astype(exact)
            codes = _joined(batch.column("codes"), "u1").reshape(n, PARTS).astype(np.int64)
            nearest = _joined(batch.column("nearest"), "<f4").reshape(n, PARTS, -1).copy()
            measured = _joined(batch.column("measured"), "u1").reshape(n, PARTS, -1).copy()
            error = np.zeros(n, np.int64)
            for p in range(PARTS):
                codes[:, p], best, _ = nearest_entries(x[p], books[:, p], codes[:, p], nearest[:, p], measured[:, p])
                error += best.astype(np.int64)
            rows = lambda a: pa.array([r.tobytes() for r in a], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"), rows(codes.astype("u1")),
                 rows(nearest), rows(measured), pa.array(error)], [c.split()[0] for c in STATE.split(", ")])
    return run


def _entry_sums(shape: tuple[int, int, int], kind: str):
    """State -> part, entry, n, total: what a task's vector parts add to each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            if not len(batch):
                continue
            x = _parts(_joined(batch.column("vector"), kind), len(batch)).astype(np.int64)
            codes = _joined(batch.column("codes"), "u1").reshape(-1, PARTS)
            for p in range(PARTS):
                np.add.at(total[p], codes[:, p], x[p])
                count[p] += np.bincount(codes[:, p], minlength=shape[1])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])
    return run


def _averaged(state: DataFrame, books: np.ndarray, kind: str) -> np.ndarray:
    """Codebooks whose entries are the mean of their parts, rounded down; unused ones stay."""
    sums = (state.select("vector", "codes").mapInArrow(
        _entry_sums(books.shape, kind), "part int, entry int, n long, total array<long>")
        .select("part", "entry", "n", F.posexplode("total").alias("at", "total"))
        .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))).toArrow()
    part, entry, at, total, n = (sums.column(c).to_numpy() for c in ("part", "entry", "at", "total", "n"))
    new = books.copy()
    new[part, entry, at] = total // n
    return new


def vector_codes(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code (two hex digits a part) and error of every whole vector; and the codebooks.

    Left out are null vectors, those with a null, non-finite or very large
    component (beyond LARGEST), and those of another length than the vector of
    the smallest vec_id.  Codebooks, as (part, entry, position), start from the
    smallest vec_ids; with fewer than 256 vectors they have that many entries.
    Rows that repeat a vec_id, or have none, are vectors like any other, and
    those without one are the last to start an entry.
    """
    rows = _usable(vectors)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    length = len(first[0].vector) if first else 0
    start = [r.vector for r in first if len(r.vector) == length]
    if not length:
        none = rows.limit(0).select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((PARTS, 0, 0), np.int64)
    rows = rows.where(F.size("vector") == length)
    peak = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    kind = "<i2" if peak < 2 ** 15 else "<i4"
    history = _parts(np.array(start, np.int64).ravel(), len(start))[None]

    # A state is needed until the next one exists.  Spark keeps it on its
    # executors' disks and makes lost parts again, in ROUNDS steps at most.
    state = rows.mapInArrow(_starting_state(kind), STATE)
    for _ in range(ROUNDS):
        before, state = state, state.mapInArrow(_assigned(history, kind), STATE).persist(StorageLevel.DISK_ONLY)
        history = np.concatenate([history, _averaged(state, history[-1], kind)[None]])
        before.unpersist()
    coded = stored(state.mapInArrow(_assigned(history, kind), STATE).select(
        "vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error"), "vector-codes")
    state.unpersist()
    return coded, history[-1]


def vector_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code and error, its label's total error and a checksum of the codebooks."""
    coded, books = vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
