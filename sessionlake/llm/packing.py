"""Harmonic packing of tokenized documents into sequences of a fixed length.

A document gives whole sequences first.  From its rest come pieces of capacity
/ 2, / 3, ... / 16; a class's bin takes exactly as many pieces as its divisor,
so every task fills its own bins without looking at the others.  What is
smaller, and the bins still open at a task's end, is packed end to end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.tokens import word_ids

CLASSES = 16
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:at]), self._replace(ids=self.ids[at:], start=self.start + at))


class Packer:
    """The bins of one task; ``done`` holds the rows of finished sequences."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.bins = {capacity // n: (n, []) for n in range(CLASSES, 0, -1) if capacity >= n}
        self.sizes = sorted(self.bins, reverse=True)
        self.rest: list[Piece] = []
        self.rest_tokens = 0
        self.done: list[tuple] = []

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for p in pieces:
            self.done.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, self.sequence, offset))
            offset += len(p.ids)
        self.sequence += 1

    def add(self, piece: Piece) -> None:
        for size in self.sizes:
            count, held = self.bins[size]
            while len(piece.ids) >= size:
                own, piece = piece.cut(size)
                held.append(own)
                if len(held) == count:
                    self.close(held)
                    held.clear()
        if len(piece.ids):
            self.add_to_rest(piece)

    def add_to_rest(self, piece: Piece) -> None:
        self.rest.append(piece)
        self.rest_tokens += len(piece.ids)
        while self.rest_tokens >= self.capacity:
            self.close_rest(self.capacity)

    def close_rest(self, tokens: int) -> None:
        """One sequence of exactly ``tokens`` from the rest, cutting its last piece."""
        self.rest_tokens -= tokens
        own = []
        while tokens:
            piece = self.rest.pop(0)
            if len(piece.ids) > tokens:
                piece, later = piece.cut(tokens)
                self.rest.insert(0, later)
            own.append(piece)
            tokens -= len(piece.ids)
        self.close(own)

    def finish(self) -> None:
        """Close everything; the last sequences are powers of two and need no padding."""
        for _, held in self.bins.values():
            for piece in held:
                self.add_to_rest(piece)
            held.clear()
        while self.rest_tokens:
            self.close_rest(1 << (self.rest_tokens.bit_length() - 1))

    def take_done(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [()] * 7
        self.done = []
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def _packed(tokenizer_path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequence ids of a task stay below the next task's.
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        words, end = word_ids(tokenizer_path), np.array([end_id], "<u4")
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.concatenate([words.of_text(text.as_py()), end])
                packer.add(Piece(doc.as_py(), 0, ids, len(ids)))
                if len(packer.done) >= 2000:
                    yield packer.take_done()
        packer.finish()
        yield packer.take_done()
    return run


def packed_sequences(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are little-endian 32-bit integers.  Every document ends with
    ``end_id``; a null or empty text is that id alone.  Each row of
    ``documents`` is packed, also if its doc_id is null or repeated.  Sequences
    are full but for fewer than CLASSES ids, or a power of two long.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _packed(tokenizer_path, capacity, end_id), PIECES)


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
