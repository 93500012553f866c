"""Search for benchmark items inside documents, to keep test data out of training.

A document contains an item if it has at least ``containment`` of the item's
distinct five-word shingles.  Such a document has one of any (n - needed + 1)
of the item's n shingles, so each item is searched by that many of its lowest
hashes only, its sketch.  Items are partitioned by size; a partition's highest
sketch hash limits which of a document's hashes are looked up in it.  What the
sketches find is verified by counting all shared shingles.

An item of three or four words is one shingle of its own length, looked up among
the runs of as many words in every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.llm.shingles import PUNCTUATION, SPACES, mix, shingle_hashes, word_hashes
from sessionlake.llm.tables import stored

SHINGLE_WORDS = 5
LEAST_WORDS = 3   # shorter items are no evidence inside a longer text
FILTER_BITS = 24
SEPARATORS = bytes({*SPACES, *PUNCTUATION})
ALL_SIZES = 63


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, words in zip(batch.column("item_id").to_pylist(), word_hashes(batch.column("text"), SEPARATORS)):
            own = np.unique(shingle_hashes(words, SHINGLE_WORDS)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(own), pa.int64()), pa.array(own), pa.array([len(own)] * len(own), pa.int64()),
                 pa.array([min(len(words), SHINGLE_WORDS)] * len(own), pa.int32())],
                ["item_id", "shingle", "n_shingles", "words"])


def item_index(benchmark: DataFrame, containment: tuple[int, int]) -> DataFrame:
    """item_id, shingle, n_shingles, words (of a shingle), part (size class), place, in_sketch, same (ids).

    Equal items are one, under their smallest id, with all their ids in
    ``same``.  Shingles that several items share rank last, so that a common
    phrase leads to few candidates.
    """
    num, den = containment
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _item_shingles, "item_id long, shingle long, n_shingles long, words int").where("item_id is not null").distinct()
    sets = rows.groupBy("item_id", "n_shingles").agg(F.sum(F.xxhash64("shingle").cast("decimal(38,0)")).alias("all"))
    first = sets.groupBy("n_shingles", "all").agg(F.min("item_id").alias("item_id"), F.collect_set("item_id").alias("same")).select(
        "item_id", "n_shingles", "same")
    rows = rows.join(first, ["item_id", "n_shingles"])
    common = rows.groupBy("shingle").count().where("count > 1").select("shingle", F.lit(True).alias("common"))
    # The place in an unsigned order of hashes; common shingles come after all others.
    place = F.shiftrightunsigned("shingle", 2) + F.when(F.col("common"), 1 << 62).otherwise(0)
    order = Window.partitionBy("item_id", "n_shingles").orderBy("place")
    needed = F.expr(f"(n_shingles * {num} + {den - 1}) div {den}")
    return (rows.join(common, "shingle", "left").withColumn("place", place)
            .withColumn("in_sketch", F.row_number().over(order) <= F.col("n_shingles") - needed + 1)
            .withColumn("part", F.floor(F.log2("n_shingles")).cast("int")).drop("common"))


def _slots(shingles: np.ndarray, part: int) -> np.ndarray:
    return mix(shingles + np.full(1, part + 1, np.uint64)) >> np.uint64(64 - FILTER_BITS)


def _filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """shingle, part -> the filter's word and bit that stand for it."""
    for batch in batches:
        shingles = batch.column("shingle").to_numpy().view(np.uint64)
        parts = batch.column("part").to_numpy()
        slots = mix(shingles + (parts + 1).astype(np.uint64)) >> np.uint64(64 - FILTER_BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array((slots >> np.uint64(6)).astype(np.int64)),
             pa.array((np.uint64(1) << (slots & np.uint64(63))).view(np.int64))], ["word", "bit"])


def _bit_filter(index: DataFrame) -> np.ndarray:
    """A bitmap of fixed size over all items' shingles and, by size class, their sketches."""
    keys = index.where("in_sketch").select("shingle", "part").union(
        index.select("shingle", F.lit(ALL_SIZES).alias("part")))
    words = (keys.mapInArrow(_filter_words, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits"))
             .toArrow())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def _found_shingles(bitmap: np.ndarray, limits: list[tuple[int, int]], lengths: list[int]):
    """doc_id, text -> the shingles of documents with a sketch hit that any item may have."""
    def hits(shingles, part):
        slots = _slots(shingles, part)
        return (bitmap[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for doc, words in zip(batch.column("doc_id").to_pylist(), word_hashes(batch.column("text"), SEPARATORS)):
                if doc is None or not len(words):
                    continue
                shingles = np.concatenate([shingle_hashes(words, n) for n in lengths])
                shingles = shingles[hits(shingles, ALL_SIZES)]
                if any(hits(shingles[shingles >> np.uint64(2) <= np.uint64(limit)], part).any()
                       for part, limit in limits):
                    own = np.unique(shingles)
                    docs.append(np.full(len(own), doc, np.int64))
                    found.append(own)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(docs)),
                                              pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "shingle"])
    return run


def contained_items(documents: DataFrame, benchmark: DataFrame, containment: tuple[int, int] = (4, 5)) -> DataFrame:
    """doc_id, item_id, n_shared, n_shingles: the items that each document contains.

    Words are runs of letters and digits (and all beyond ASCII), A-Z lowered.
    An item of three or four words is found wherever they stand together; one
    of fewer only in a text of just these words.  Items and documents without
    words, and rows without an id, match nothing; rows that share a doc_id
    count as one document.  Equal items are all reported.
    """
    num, den = containment
    index = stored(item_index(benchmark, containment), "benchmark-index")
    limits = [tuple(r) for r in index.where("in_sketch").groupBy("part").agg(F.max("place")).collect()]
    lengths = [r.words for r in index.select("words").distinct().collect() if LEAST_WORDS <= r.words < SHINGLE_WORDS]
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(docs.mapInArrow(_found_shingles(_bit_filter(index), limits, [SHINGLE_WORDS, *lengths]), "doc_id long, shingle long")
                   .distinct(), "found-shingles")
    candidates = found.join(index.where("in_sketch"), "shingle").select("doc_id", "item_id").distinct()
    shared = (candidates.join(index.select("item_id", "shingle", "n_shingles"), "item_id")
              .join(found, ["doc_id", "shingle"])
              .groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_shared")))
    same = index.select(F.col("item_id").alias("_first"), F.col("n_shingles").alias("_n"), "same").distinct()
    return (shared.where(F.col("n_shared") * den >= F.col("n_shingles") * num)
            .join(same, (F.col("item_id") == F.col("_first")) & (F.col("n_shingles") == F.col("_n")))
            .select("doc_id", F.explode("same").alias("item_id"), "n_shared", "n_shingles"))


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no item, columns unchanged."""
    leaks = contained_items(documents, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return documents.join(leaks, F.col("doc_id") == F.col("_leak"), "left_anti")


def decontamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return contained_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
