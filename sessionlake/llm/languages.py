"""Language of texts, by the probability of their words over all segmentations.

The pieces of a public tokenizer's vocabulary get a probability in each language.
A word's probability is the sum over all ways to cut it into pieces, by a forward
pass over its bytes.  Probabilities are learned from labelled texts by
expectation maximisation: every round counts the pieces of all segmentations,
each weighted by its share, and takes the counts as the new probabilities.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sessionlake.llm.tables import stored

SAMPLE_TEXTS = 1000        # different labelled texts to learn a language from, by lowest hash
ROUNDS = 3
SLICE_BYTES = 32           # a longer word is scored in slices, so that no probability vanishes
SMALLEST = 1e-9
CACHED_WORDS = 500_000
CHUNK_CHARACTERS = 1 << 20


class Pieces:
    """A vocabulary's pieces as a prefix tree over UTF-8 bytes; every single byte is one too."""

    def __init__(self, path: str):
        vocabulary = SentencePieceProcessor(model_file=path)
        every = {vocabulary.id_to_piece(i).replace("▁", " ").lower() for i in range(vocabulary.get_piece_size())}
        own = {p.encode() for p in every if p.removeprefix(" ").isalpha()}
        self.pieces = sorted(own | {bytes([b]) for b in range(256)})
        inner = sorted({p[:i] for p in self.pieces for i in range(len(p))})
        # Nodes with children come first, the root at 0.
        leaves = sorted(set(self.pieces) - set(inner))
        node = {prefix: i for i, prefix in enumerate(inner + leaves)}
        self.n_inner = len(inner)
        self.next = np.full((len(inner), 256), -1, np.int32)
        for prefix, i in node.items():
            if prefix:
                self.next[node[prefix[:-1]], prefix[-1]] = i
        self.piece_at = np.full(len(node), -1, np.int32)
        self.piece_at[[node[p] for p in self.pieces]] = np.arange(len(self.pieces))


class Segmentations:
    """Every place where a piece fits into ``words``, for all of them side by side.

    Words are cut into slices.  A slice has one slot before each of its bytes
    and one at its end; a piece leads from one slot to a later one.
    """

    def __init__(self, pieces: Pieces, words: list[str]):
        texts = [f" {w}".encode() for w in words]
        data = np.frombuffer(b"".join(texts), np.uint8)
        lengths = np.array([len(t) for t in texts])
        slices = -(-lengths // SLICE_BYTES)
        self.first_slice = np.cumsum(slices) - slices
        sizes = np.full(slices.sum(), SLICE_BYTES)
        sizes[self.first_slice + slices - 1] = lengths - (slices - 1) * SLICE_BYTES
        of = np.repeat(np.arange(len(sizes)), sizes)
        begins = np.cumsum(sizes) - sizes
        stop = (begins + sizes)[of]
        place, node, found = np.arange(len(data)), np.zeros(len(data), np.int64), []
        for length in range(1, SLICE_BYTES + 1):
            node = pieces.next[node, data[place + length - 1]]
            place, node = place[node >= 0], node[node >= 0]
            whole = pieces.piece_at[node] >= 0
            found.append((place[whole], np.full(whole.sum(), length), pieces.piece_at[node[whole]]))
            on = (node < pieces.n_inner) & (place + length < stop[place])
            place, node = place[on], node[on]
            if not len(place):
                break
        place, length, self.piece = (np.concatenate(c) for c in zip(*found))
        self.start = place + of[place]
        self.end = self.start + length
        self.slots = len(data) + len(sizes)
        self.first = begins + np.arange(len(sizes))
        self.last = self.first + sizes
        # Pieces with equal starts (or ends) in their slices lead to different slots.
        self.offset = (place - begins[of[place]]).astype(np.uint8)
        self.end_offset = (self.offset + length).astype(np.uint8)

    @staticmethod
    def _steps(offset: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(offset, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(offset[order])) + 1)

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Per slot and language, the probability of a slice up to there."""
        total = np.zeros((self.slots, probability.shape[1]))
        total[self.first] = 1
        for step in self._steps(self.offset):
            total[self.end[step]] += total[self.start[step]] * probability[self.piece[step]]
        return total

    def log_scores(self, probability: np.ndarray) -> np.ndarray:
        """Per word and language, the logarithm of its probability."""
        return np.add.reduceat(np.log(self.forward(probability)[self.last]), self.first_slice)

    def piece_counts(self, probability: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in one language, for words that occur ``times`` each."""
        before, after = self.forward(probability)[:, 0], np.zeros(self.slots)
        slices = np.diff(np.append(self.first_slice, len(self.first)))
        after[self.last] = np.repeat(times, slices) / before[self.last]
        own = probability[self.piece, 0]
        for step in reversed(self._steps(self.end_offset)):
            after[self.start[step]] += after[self.end[step]] * own[step]
        return np.bincount(self.piece, before[self.start] * own * after[self.end], len(probability))


@functools.cache
def vocabulary_pieces(path: str) -> Pieces:
    """This worker's prefix tree of the vocabulary file at ``path``."""
    return Pieces(path)


def letters(text: Column) -> Column:
    """The words of a text in lower case with one space between them; NULL without a letter."""
    return F.when(text.rlike(r"\p{L}"), F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def _counted(path: str, learned: dict[str, np.ndarray]):
    """lang, word, times -> lang, piece, times"""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, totals = vocabulary_pieces(path), {}
        for batch in batches:
            langs, times = np.array(batch.column("lang").to_pylist()), batch.column("times").to_numpy()
            words = batch.column("word").to_pylist()
            for lang in set(langs.tolist()):
                own = np.flatnonzero(langs == lang)
                found = Segmentations(pieces, [words[i] for i in own])
                even = np.full(len(pieces.pieces), 1 / len(pieces.pieces))
                totals[lang] = totals.get(lang, 0) + found.piece_counts(learned.get(lang, even)[:, None], times[own])
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(total[used])], ["lang", "piece", "times"])
    return run


def labelled_words(labelled: DataFrame) -> DataFrame:
    """lang, word, times in at most SAMPLE_TEXTS different texts of each language."""
    texts = labelled.where("lang is not null and text is not null").select(
        F.col("lang").cast("string"), F.col("text").cast("string"), F.xxhash64("text").alias("hash"))
    chosen = texts.select("lang", "hash").distinct()
    # A frequent language is reduced in parts first.
    for keys in (["lang", F.pmod("hash", F.lit(64))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= SAMPLE_TEXTS).select("lang", "hash")
    # At most SAMPLE_TEXTS small rows a language.
    sample = texts.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    return (sample.select("lang", F.explode(F.split(letters(F.col("text")), " ")).alias("word"))
            .where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("times")))


def learned_languages(labelled: DataFrame, vocabulary_path: str) -> dict[str, np.ndarray]:
    """Language -> the probability of every piece, from rows with ``text`` and ``lang``."""
    words, learned = stored(labelled_words(labelled), "labelled-words"), {}
    for _ in range(ROUNDS):
        counts = words.mapInArrow(_counted(vocabulary_path, learned), "lang string, piece long, times double").groupBy(
            "lang", "piece").agg(F.sum("times").alias("times")).toArrow()
        langs, piece, times = (counts.column(c).to_numpy() for c in ("lang", "piece", "times"))
        for lang in sorted(set(langs.tolist())):
            total = np.full(len(vocabulary_pieces(vocabulary_path).pieces), 0.1)
            total[piece[langs == lang]] += times[langs == lang]
            learned[lang] = np.maximum(total / total.sum(), SMALLEST)
    return learned


class WordScores:
    """Log probabilities of words in every language, kept for a worker's later texts."""

    def __init__(self, path: str, probability: np.ndarray):
        self.pieces, self.probability = vocabulary_pieces(path), probability
        self.clear()

    def clear(self) -> None:
        self.place, self.scores = {"": 0}, np.zeros((1, self.probability.shape[1]))

    def of_texts(self, texts: list[str]) -> np.ndarray:
        """Per text and language, the sum over its words."""
        words = [t.split(" ") for t in texts]
        if len(self.place) > CACHED_WORDS:
            self.clear()
        new = sorted(set(chain.from_iterable(words)) - self.place.keys())
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.scores = np.concatenate([self.scores, Segmentations(self.pieces, new).log_scores(self.probability)])
        sizes = np.array([len(w) for w in words])
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        return np.add.reduceat(self.scores[at], np.cumsum(sizes) - sizes)


@functools.lru_cache(maxsize=1)
def word_scores(path: str, probability: bytes, n_langs: int) -> WordScores:
    """This worker's scores for one set of learned probabilities."""
    return WordScores(path, np.frombuffer(probability).reshape(-1, n_langs))


def _chunks(texts: list[str | None]) -> Iterator[list[int]]:
    """Places of the texts that aren't null, in runs of about CHUNK_CHARACTERS."""
    held, size = [], 0
    for i, text in enumerate(texts):
        if text is not None:
            held.append(i)
            size += len(text)
            if size >= CHUNK_CHARACTERS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _predicted(path: str, langs: list[str], probability: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found, sure = ["und"] * len(texts), np.zeros(len(texts))
            for chunk in _chunks(texts) if langs else ():
                scores = word_scores(path, probability, len(langs)).of_texts([texts[i] for i in chunk])
                best = scores.argmax(axis=1)
                sure[chunk] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                for i, lang in zip(chunk, best):
                    found[i] = langs[lang]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(sure)],
                                             ["doc_id", "lang_pred", "score"])
    return run


def predicted_languages(documents: DataFrame, learned: dict[str, np.ndarray], vocabulary_path: str) -> DataFrame:
    """doc_id, lang_pred and score (its probability among the learned languages) of every row.

    The whole text counts.  A text that is null or has no letter is ``und``
    with score 0, as is every text if no language was learned.  Equal scores go
    to the first language by name.
    """
    langs = sorted(learned)
    probability = np.stack([learned[lang] for lang in langs], axis=1).tobytes() if langs else b""
    return documents.select(F.col("doc_id").cast("long"), letters(F.col("text").cast("string")).alias("text")).mapInArrow(
        _predicted(vocabulary_path, langs, probability), "doc_id long, lang_pred string, score double")


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them are held out from learning."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    learned = learned_languages(documents.where(~held_out), path)
    return predicted_languages(documents, learned, path).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
