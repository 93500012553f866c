"""Token ids in compressed binary files, in order of doc_id.

A file is a run of segments.  Each has a table of its documents and blocks of
range-coded ids with their checksums; segments can be read in any order and by
any task.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.llm.files import new_file, shared_file
from sessionlake.llm.range_coder import decode_blocks, encode_blocks
from sessionlake.llm.tables import stored
from sessionlake.llm.tokens import spaced_word_ids
from sessionlake.session import work_dir

BLOCK_IDS = 512
SEGMENT_IDS = 16384 * BLOCK_IDS
SEGMENTS = "part int, segment int, file string, at long, bytes long, n_ids long"
MAGIC = b"TOKIDS5\n"


def pack_segment(docs: list[int | None], ids: list[np.ndarray]) -> bytes:
    """Header, document table (id, whether it has one, ids), block table (bytes, checksum), blocks.

    The first block has the segment's most frequent ids.
    """
    every = np.concatenate(ids)
    blocks = np.zeros((-(-len(every) // BLOCK_IDS), BLOCK_IDS), np.uint32)
    blocks.reshape(-1)[:len(every)] = every
    packed = encode_blocks(blocks)
    table = b"".join(struct.pack("<q?q", d or 0, d is not None, len(i)) for d, i in zip(docs, ids))
    contents = [packed[0], *blocks.astype("<u4", copy=False)]
    sizes = b"".join(struct.pack("<II", len(p), zlib.crc32(c)) for p, c in zip(packed, contents, strict=True))
    return b"".join([MAGIC, struct.pack("<II", len(docs), len(packed)), table, sizes, *packed])


def unpack_segment(data: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    """The documents and ids of a segment; a block that fails its checksum is an error."""
    if data[:8] != MAGIC:
        raise ValueError("not a segment of token ids")
    n_docs, n_blocks = struct.unpack_from("<II", data, 8)
    at = 16 + 17 * n_docs
    table = list(struct.iter_unpack("<q?q", data[16:at]))
    sizes = list(struct.iter_unpack("<II", data[at:at + 8 * n_blocks]))
    at, packed = at + 8 * n_blocks, []
    for size, _ in sizes:
        packed.append(data[at:at + size])
        at += size
    blocks = decode_blocks(packed, BLOCK_IDS)
    for content, (_, checksum) in zip([packed[0], *blocks.astype("<u4", copy=False)], sizes, strict=True):
        if zlib.crc32(content) != checksum:
            raise ValueError("a block of token ids doesn't match its checksum")
    cuts = np.cumsum([n for _, _, n in table])
    return [d if known else None for d, known, _ in table], np.split(blocks.reshape(-1)[:cuts[-1]], cuts[:-1])


def _written(folder: str, tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = spaced_word_ids(tokenizer_path), np.array([end_id], np.uint32)
        part, name, file, at, rows = TaskContext.get().partitionId(), None, None, 0, []
        docs, ids, held = [], [], 0

        def flush():
            nonlocal name, file, at, docs, ids, held
            if file is None:
                name = new_file(folder, ".ids")
                filesystem, path = shared_file(name)
                file = filesystem.open_output_stream(path, compression=None)
            data = pack_segment(docs, ids)
            file.write(data)
            rows.append((part, len(rows), name, at, len(data), held))
            at, docs, ids, held = at + len(data), [], [], 0

        for batch in batches:
            for doc, own in zip(batch.column("doc_id").to_pylist(), words.of_texts(batch.column("text"))):
                docs.append(doc)
                ids.append(np.concatenate([own, end]))
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    flush()
        if docs:
            flush()
        if file:
            file.close()
        columns = list(zip(*rows)) or [()] * 6
        kinds = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         [c.split()[0] for c in SEGMENTS.split(", ")])
    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write the ids of all documents, each with ``end_id`` after it; returns the list of segments.

    Rows without a doc_id come first.  A null text is the end id alone.
    """
    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(_written(folder, tokenizer_path, end_id), SEGMENTS), "token-segments")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, path = shared_file(row["file"])
            with filesystem.open_input_file(path) as file:
                docs, ids = unpack_segment(file.read_at(row["bytes"], row["at"]))
            starts = row["first"] + np.cumsum([0, *map(len, ids[:-1])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())], ["doc_id", "start", "ids"])


def read_token_files(segments: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian, 32 bits) from the files."""
    # One small row per segment of about eight million ids.
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    placed = segments.withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    # A fixed number, or these few small rows would end up in one task.
    return placed.repartition(max(segments.count(), 1)).mapInArrow(_read, "doc_id long, start long, ids binary")


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files, read back from them."""
    segments = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "token-files"),
                                 os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(segments).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
