"""Token counts of whole texts by byte-pair merging, without making any ids.

A heap holds the adjacent pairs of a linked list of symbols by merge rank.
Every merge removes one symbol, so the count is symbols minus merges.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlake.llm.tokens import CACHED_WORDS


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging the lowest-ranked adjacent pair again and again."""
    n = len(symbols)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if j < 0 or symbols[i] != left or symbols[j] != right:
            continue
        merges += 1
        symbols[i], symbols[j] = left + right, ""
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (rank := ranks.get((symbols[a], symbols[b]))) is not None:
                heapq.heappush(heap, (rank, a, symbols[a], symbols[b]))
    return n - merges


class WordCounts(dict):
    """Word -> its number of tokens, for tokenizers that drop white space.

    The tokenizer file's own rules split and normalize a word; its special
    strings count as one token each.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i
                      for i, m in enumerate(settings["model"]["merges"])}
        self.suffix = settings["model"].get("end_of_word_suffix") or ""
        self.specials = re.compile("|".join(re.escape(t["content"]) for t in settings["added_tokens"]) or "(?!)")
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = len(self.specials.findall(word))
        for part in self.specials.split(word) if count else [word]:
            plain = self.tokenizer.normalizer.normalize_str(part)
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
                if piece:
                    count += merged_length([*piece[:-1], piece[-1] + self.suffix], self.ranks)
        self[word] = count
        return count


@functools.cache
def word_counts(path: str) -> WordCounts:
    """This worker's cache for the tokenizer file at ``path``."""
    return WordCounts(path)


def _counted(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(path)
        for batch in batches:
            tokens = [sum([counts[w] for w in (t.as_py() or "").split(" ")]) for t in batch.column("text")]
            sizes = [len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row; a null text has none of either."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _counted(tokenizer_path), "doc_id long, n_bytes long, n_tokens long")


def token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counts = token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
