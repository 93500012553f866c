"""The best documents for each query text, by exact integer relevance scores.

A document is a vector with one impact for each query term that it has; a
query's score of it is their inner product.  Every task orders its vectors by
length and goes through them in buckets:

1. A bucket's longest vector bounds all its scores (Cauchy-Schwarz).  A query
   whose tenth best score is beyond that is done, as later buckets are shorter.
2. Inside a bucket the query's rarest terms are added up exactly; the other
   coordinates are bounded by the length that is left, and by the bucket's
   largest impact of each.
3. What may still be among the best is scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.llm.shingles import PUNCTUATION, word_hashes
from sessionlake.llm.tables import stored

BLOCK_CHARACTERS = 4_000_000   # of query texts that are searched for at once
BUCKET_DOCUMENTS = 4096
EXACT_TERMS = 8
RESULT = "item_id long, rank int, doc_id long, score long"


class Query(NamedTuple):
    """Places of its terms in the vocabulary, rarest first, and how often it has each."""

    terms: np.ndarray
    times: np.ndarray


def _vocabulary(texts: pa.Array) -> tuple[np.ndarray, list[Query]]:
    """The sorted term hashes of all ``texts``, and each text's terms."""
    own = [np.unique(h, return_counts=True) for h in word_hashes(texts, PUNCTUATION)]
    every = np.unique(np.concatenate([np.zeros(0, np.uint64), *(terms for terms, _ in own)]))
    return every, [Query(np.searchsorted(every, terms), times) for terms, times in own]


def _term_counts(vocabulary: np.ndarray):
    """doc_id, text -> n_terms and how often the document has each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, words in zip(batch.column("doc_id").to_pylist(), word_hashes(batch.column("text"), PUNCTUATION)):
                if len(words):
                    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                    terms, times = np.unique(at[vocabulary[at] == words], return_counts=True)
                    rows.append((doc, len(words), terms.astype("<u4").tobytes(), times.astype("<u4").tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "n_terms", "terms", "times"])
    return run


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """terms -> for each term, how many of a task's documents have it."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<u4"))
        total = np.pad(total, (0, max(0, len(found) - len(total))))
        total[:len(found)] += found
    term = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "documents"])


def _impacts(weights: np.ndarray, n_documents: int, n_terms: int):
    """Term counts -> impact vectors (64-bit integers) and their length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            impacts, lengths = [], []
            for n, terms, times in zip(*(batch.column(c).to_pylist() for c in ("n_terms", "terms", "times"))):
                times = np.frombuffer(times, "<u4").astype(np.int64)
                m = 25 + 75 * n * n_documents // n_terms
                own = weights[np.frombuffer(terms, "<u4")] * (1_000_000_000 * times // (1000 * times + 8 * m))
                impacts.append(own.tobytes())
                lengths.append(math.sqrt(float((own.astype(float) ** 2).sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.float64()), batch.column("terms"),
                 pa.array(impacts, pa.binary())], ["doc_id", "length", "terms", "impacts"])
    return run


class Bucket:
    """Impact vectors of similar length, also by term."""

    def __init__(self, batch: pa.RecordBatch):
        self.docs = batch.column("doc_id").to_numpy()
        self.lengths = batch.column("length").to_numpy()
        terms = batch.column("terms").to_pylist()
        self.sizes = np.array([len(t) // 4 for t in terms])
        self.ends = np.cumsum(self.sizes)
        self.terms = np.frombuffer(b"".join(terms), "<u4").astype(np.int64)
        self.impacts = np.frombuffer(b"".join(batch.column("impacts").to_pylist()), np.int64)
        order = np.argsort(self.terms, kind="stable")
        self.by_term = self.terms[order]
        self.rows = np.repeat(np.arange(len(self.docs)), self.sizes)[order]
        self.values = self.impacts[order]

    def scores(self, query: Query, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may score ``least`` or more, and their exact scores."""
        starts, ends = (np.searchsorted(self.by_term, query.terms, side) for side in ("left", "right"))
        held = ends > starts
        if not held.any():
            return np.zeros(0, int), np.zeros(0, np.int64)
        known, left = np.zeros(len(self.docs)), self.lengths ** 2
        for start, end, times in list(zip(starts, ends, query.times))[:EXACT_TERMS]:
            known[self.rows[start:end]] += times * self.values[start:end]
            left[self.rows[start:end]] -= self.values[start:end].astype(float) ** 2
        rest = slice(EXACT_TERMS, None)
        most = sum(times * int(self.values[start:end].max())
                   for start, end, times in zip(starts[rest], ends[rest], query.times[rest]) if end > start)
        by_length = math.sqrt(float((query.times[rest].astype(float) ** 2).sum())) * np.sqrt(np.maximum(left, 0))
        bound = known + np.minimum(by_length * (1 + 1e-6) + 1, most)
        rows = np.flatnonzero(bound * (1 + 1e-9) >= max(least, 1))
        # The rows' own vectors, end to end.
        sizes = self.sizes[rows]
        at = np.repeat(self.ends[rows] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        order = np.argsort(query.terms)
        place = order[np.minimum(np.searchsorted(query.terms, self.terms[at], sorter=order), len(order) - 1)]
        value = np.where(query.terms[place] == self.terms[at], query.times[place] * self.impacts[at], 0)
        total = np.concatenate([[0], np.cumsum(value)])
        return rows, total[np.cumsum(sizes)] - total[np.cumsum(sizes) - sizes]


def _searched(queries: list[Query], top: int):
    """Impact vectors, longest first -> place of the query, doc_id, score of each task's best."""
    reach = [math.sqrt(float((q.times.astype(float) ** 2).sum())) for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        open_queries = list(range(len(queries)))
        for batch in batches:
            for start in range(0, len(batch), BUCKET_DOCUMENTS):
                if not open_queries:
                    break
                bucket, still = Bucket(batch.slice(start, BUCKET_DOCUMENTS)), []
                for q in open_queries:
                    scores, docs = best[q]
                    least = float(scores[-1]) if len(scores) == top else 0.0
                    if reach[q] * bucket.lengths[0] * (1 + 1e-9) < least:
                        continue
                    still.append(q)
                    rows, found = bucket.scores(queries[q], least)
                    scores = np.concatenate([scores, found[found > 0]])
                    docs = np.concatenate([docs, bucket.docs[rows[found > 0]]])
                    order = np.lexsort((docs, -scores))[:top]
                    best[q] = scores[order], docs[order]
                open_queries = still
        place = np.repeat(np.arange(len(queries)), [len(s) for s, _ in best])
        scores, docs = (np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(docs), pa.array(scores)],
                                         ["query", "doc_id", "score"])
    return run


def _search(documents: DataFrame, items: pa.Table, top: int) -> DataFrame:
    """The best documents of one block of items."""
    spark = documents.sparkSession
    vocabulary, queries = _vocabulary(items.column("text").combine_chunks())
    if not len(vocabulary):
        return spark.createDataFrame([], RESULT)
    counts = stored(documents.mapInArrow(_term_counts(vocabulary),
                                         "doc_id long, n_terms long, terms binary, times binary"), "term-counts")
    n_documents, n_terms = counts.agg(F.count("*"), F.sum("n_terms")).first()
    held = (counts.select("terms").mapInArrow(_holders, "term long, documents long")
            .groupBy("term").agg(F.sum("documents").alias("documents"))).toArrow()
    holders = np.zeros(len(vocabulary), np.int64)
    holders[held.column("term").to_numpy()] = held.column("documents").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holders.tolist()])
    queries = [Query(q.terms[order], q.times[order]) for q in queries
               for order in [np.argsort(-weights[q.terms], kind="stable")]]
    vectors = counts.where("doc_id is not null").mapInArrow(
        _impacts(weights, n_documents, n_terms), "doc_id long, length double, terms binary, impacts binary")
    found = (vectors.where("length > 0").sortWithinPartitions(F.desc("length"))
             .mapInArrow(_searched(queries, top), "query long, doc_id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ids = spark.createDataFrame(pa.table({"query": pa.array(range(len(items)), pa.int64()),
                                          "item_id": items.column("item_id")}))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each item's ``top`` best documents.

    Terms are runs of letters and digits (and all beyond ASCII), A-Z lowered.
    Documents need a score above 0; equal scores go by doc_id.  Equal items
    count once, and one without terms finds nothing.  Rows of ``documents``
    without a doc_id count in the statistics but are never found; rows that
    repeat one are ranked each on its own.  Items are searched in blocks, so
    that what every task is given has a bound, whatever their number.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-characters // BLOCK_CHARACTERS)
    out = documents.sparkSession.createDataFrame([], RESULT)
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow()
        out = out.union(_search(docs, own, top))
    return out


def ranked_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
