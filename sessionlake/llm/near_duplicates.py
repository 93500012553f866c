"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets are at least ``similarity`` alike;
a group is everything that links connect.  No link is lost and no pair of
documents is written out:

1. Each set is cut by hash range into more parts than two similar sets can
   differ in, so similar sets agree on a whole part.  Each part that several
   sets have puts them in the star of the smallest document with that part.
2. In a star, bit counts of hashed bitmaps bound each pair's overlap from above.
   What the bound leaves connects the candidate clusters.  Sets that merely share
   a passage with the same document therefore don't chain into one cluster, and
   no text is moved for them.
3. The texts of a cluster are compared: the same bound first, then exactly.
   Pairs already connected are skipped.  These links give the groups.

Large stars and clusters are laid out in tiles of two slices of similar size.

Documents with equal sets count as one throughout, so large groups of copies
cost no more than one document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.components import connected_components
from sessionlake.llm.shingles import mix, shingle_hashes, word_hashes
from sessionlake.llm.tables import stored

BAND_RATIO = 1.5
FLUSH_KEYS = 1 << 21
KEYS_PER_BUCKET = 1 << 21
UNIT_SHINGLES = 500_000
UNIT_BITMAPS = 8_000_000   # shingles, of which only bitmaps are held
_PART = np.uint64(0x9FB21C651E98DF25)
_BAND = np.uint64(0xD6E8FEB86659FD93)


def _band_floor(band: int) -> int:
    return math.ceil(BAND_RATIO ** band)


def _band_of(size: int) -> int:
    band = int(math.log(size, BAND_RATIO))
    while _band_floor(band + 1) <= size:
        band += 1
    while _band_floor(band) > size:
        band -= 1
    return band


def _band_parts(band: int, num: int, den: int) -> tuple[int, int]:
    """Parts to cut a set of this band into, and how many of them may be empty.

    The smaller set of a similar pair has at most ``small`` shingles and the
    larger ``small * den / num``, which bounds how many shingles they differ in.
    """
    small = _band_floor(band + 1) - 1
    differ = (den - num) * (small + small * den // num) // (den + num)
    if not differ:
        return 1, 0
    empty = math.exp(-_band_floor(band) / (differ + 1)) * differ
    spare = 1 + math.ceil(empty + 3 * math.sqrt(empty))
    return differ + 1 + spare, spare


def part_keys(hashes: np.ndarray, num: int, den: int) -> np.ndarray:
    """Keys of a sorted shingle set; sets with Jaccard >= num/den share at least one.

    A pair differs in fewer parts than there are, less the spare ones, so it
    agrees on a part that is not empty unless both sets have more empty parts
    than spare.  Such sets also get the keys of a prefix filter.
    """
    n = len(hashes)
    keys = []
    for band in range(_band_of(-(-n * num // den)), _band_of(n) + 1):
        parts, spare = _band_parts(band, num, den)
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.add.reduceat(mix(hashes + _BAND), starts)
        keys.append(mix(sums + part[starts] * _PART + np.full(1, band + 1, np.uint64) * _BAND))
        if parts - len(starts) > spare:
            prefix = n - -(-n * num // den) + 1
            keys.append(mix(hashes[:prefix] ^ _PART))
    return np.concatenate(keys)


def _stars(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents that share a key with others, each with the key's smallest document."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    counts = np.diff(starts, append=len(keys))
    leader, shared = np.repeat(docs[starts], counts), np.repeat(docs[starts] != docs[starts + counts - 1], counts)
    return tuple(np.unique(np.stack([docs[shared], leader[shared]]), axis=1))


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """A set's low hash bits as positions in a bitmap of four to eight bits a shingle, in bytes."""
    width = 1 << max(6, (4 * len(hashes)).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits)


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """The bitmap that the same set has at a smaller width."""
    return np.bitwise_or.reduce(bits.reshape(-1, width), axis=0)


def _shingle_sets(size: int):
    """doc_id, text -> doc_id, n_shingles, digest and bitmap of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bits = [], [], []
            for words in word_hashes(batch.column("text")):
                own = np.unique(shingle_hashes(words, size))
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                bits.append(bitmap(own).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bits, pa.binary())], ["doc_id", "n_shingles", "digest", "bits"])
    return run


KEY_BLOCKS = "bucket int, keys binary, docs binary"


def _key_blocks(size: int, num: int, den: int, bits: int):
    """Part keys of all documents of a task, in blocks by their first ``bits`` bits.

    A block is in order of its documents and holds the steps between them, which
    compress well.
    """
    def blocks(keys, docs):
        keys, docs = np.concatenate(keys), np.concatenate(docs)
        bucket = (keys >> np.uint64(64 - bits)).astype(np.int32)
        order = np.lexsort((docs, bucket))
        keys, docs, bucket = keys[order], docs[order], bucket[order]
        cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        ends = [*cuts[1:], len(keys)]
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts]), pa.array([keys[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary()),
             pa.array([np.diff(docs[i:j], prepend=0).tobytes() for i, j in zip(cuts, ends)], pa.binary())],
            ["bucket", "keys", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, held = [], [], 0
        for batch in batches:
            for doc, words in zip(batch.column("doc_id").to_pylist(), word_hashes(batch.column("text"))):
                if doc is None or not len(words):
                    continue
                own = part_keys(np.unique(shingle_hashes(words, size)), num, den)
                keys.append(own)
                docs.append(np.full(len(own), doc, np.int64))
                held += len(own)
                if held >= FLUSH_KEYS:
                    yield blocks(keys, docs)
                    keys, docs, held = [], [], 0
        if keys:
            yield blocks(keys, docs)
    return run


def _bucket_stars(table: pa.Table) -> pa.Table:
    """The key blocks of one bucket -> documents that share a key, and the stars that this puts them in."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
    docs = [np.cumsum(np.frombuffer(steps, np.int64)) for steps in table.column("docs").to_pylist()]
    doc, star = _stars(keys, np.concatenate(docs))
    return pa.table({"doc_id": doc, "cluster": star})


def _possible_pairs(sizes: np.ndarray, bits: list[np.ndarray], sides: np.ndarray, group: np.ndarray,
                    num: int, den: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set, in order of size, with the larger ones that its bitmap doesn't rule out.

    Sets of one ``group`` are connected already; the caller updates it meanwhile.
    """
    across = len(set(sides.tolist())) > 1
    upto = np.searchsorted(sizes, sizes * den // num, "right")
    widths = np.array([len(b) for b in bits])
    for width in np.unique(widths):
        first, last = np.searchsorted(widths, width), np.searchsorted(widths, width, "right")
        maps = np.stack([_folded(b, width) for b in bits[first:upto[last - 1]]]).view(np.uint64)
        for i in range(first, last):
            near = np.arange(i + 1, upto[i])
            near = near[group[near] != group[i]]
            if across:
                near = near[sides[near] != sides[i]]
            if not len(near):
                continue
            own, others = maps[i - first], maps[near - first]
            only_i = np.bitwise_count(own & ~others).sum(axis=1, dtype=np.int64)
            only_j = np.bitwise_count(others & ~own).sum(axis=1, dtype=np.int64)
            least = -(-num * (sizes[i] + sizes[near]) // (num + den))
            near = near[np.minimum(sizes[i] - only_i, sizes[near] - only_j) >= least]
            if len(near):
                yield i, near


def _sides(table: pa.Table) -> np.ndarray:
    """Which of its tile's slices each document is from."""
    return np.array(table.column("band").to_pylist()) * (1 << 32) + np.array(table.column("salt").to_pylist())


def _links(pairs: list[tuple[int, int]]) -> pa.Table:
    links = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _possible_links(num: int, den: int):
    """Bitmaps of one tile -> links that connect what may be similar in it."""
    def run(table: pa.Table) -> pa.Table:
        if len(table) < 2:
            return _links([])
        table = table.sort_by("n_shingles")
        docs, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
        bits = [np.frombuffer(b, np.uint8) for b in table.column("bits").to_pylist()]
        group, links = np.arange(len(docs)), []
        for i, near in _possible_pairs(sizes, bits, _sides(table), group, num, den):
            joined = np.unique(group[near], return_index=True)
            links += [(docs[i], docs[j]) for j in near[joined[1]]]
            group[np.isin(group, joined[0])] = group[i]
        return _links(links)
    return run


def _tile_links(size: int, num: int, den: int):
    """One tile's documents -> links that connect what is similar in it."""
    def run(table: pa.Table) -> pa.Table:
        if len(table) < 2:
            return _links([])
        sets = [np.unique(shingle_hashes(w, size)) for w in word_hashes(table.column("text").combine_chunks())]
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] > 0]
        docs, sides, sizes = table.column("doc_id").to_numpy()[order], _sides(table)[order], sizes[order]
        sets = [sets[i] for i in order]
        group, links = np.arange(len(docs)), []
        for i, near in _possible_pairs(sizes, [bitmap(s) for s in sets], sides, group, num, den):
            for j in near:
                if group[j] == group[i]:
                    continue
                at = np.searchsorted(sets[i], sets[j])
                both = int((sets[i][np.minimum(at, len(sets[i]) - 1)] == sets[j]).sum())
                if den * both >= num * (sizes[i] + sizes[j] - both):
                    group[group == group[j]] = group[i]
                    links.append((docs[i], docs[j]))
        return _links(links)
    return run


def _tiles(members: DataFrame, num: int, den: int, unit: int) -> DataFrame:
    """doc_id, n_shingles, cluster -> one row for each tile that a document is in.

    A cluster of at most ``unit`` shingles is one tile.  Of a larger one, a slice
    of one size band has about ``unit`` shingles, and every pair of slices whose
    sizes can be similar makes a tile.
    """
    large = members.groupBy("cluster").agg((F.sum("n_shingles") > unit).alias("large"))
    band = F.floor(F.log("n_shingles") / math.log(1.001 * den / num)).cast("int")
    banded = members.join(large, "cluster").withColumn("band", F.when(F.col("large"), band).otherwise(0)).drop("large")
    units = banded.groupBy("cluster", "band").agg(F.ceil(F.sum("n_shingles") / unit).cast("int").alias("slices"))
    own = banded.join(units, ["cluster", "band"]).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")).drop("slices")
    other = units.select("cluster", F.col("band").alias("band2"), "slices")
    one, two = F.struct("band", "salt"), F.struct(F.col("band2").alias("band"), F.col("salt2").alias("salt"))
    return (own.withColumn("band2", F.explode(F.expr("array(band - 1, band, band + 1)")))
            .join(other, ["cluster", "band2"])
            .withColumn("salt2", F.explode(F.expr("sequence(0, slices - 1)")))
            .select("doc_id", "band", "salt", F.struct("cluster", F.least(one, two).alias("low"),
                                                       F.greatest(one, two).alias("high")).alias("tile")))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5,
                          similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """doc_id, n_shingles and component_id (the group's smallest doc_id) of every row.

    ``similarity`` is the least Jaccard similarity of a link, as a fraction.
    A text without words (or null) links with nothing.  Rows that share a
    doc_id count as one document with all of their texts; rows without one
    take the group of the documents with an equal set, else none.
    """
    num, den = similarity
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stored(docs.mapInArrow(_shingle_sets(shingle_words),
                                  "doc_id long, n_shingles long, digest binary, bits binary"), "shingle-sets")
    first = sets.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    # A set has fewer keys than shingles, but for very small ones.
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    bits = max(4, min(30, (total // KEYS_PER_BUCKET).bit_length()))
    stars = (docs.mapInArrow(_key_blocks(shingle_words, num, den, bits), KEY_BLOCKS)
             .groupBy("bucket").applyInArrow(_bucket_stars, "doc_id long, cluster long").distinct())
    # Of documents with equal sets, the first stands for all.
    firsts = first.select(F.col("first_id").alias("doc_id")).distinct()
    sizes = sets.where("n_shingles > 0").select("doc_id", "n_shingles").distinct().join(firsts, "doc_id", "left_semi")
    # The lists of tiles grow with the corpus, so they are never broadcast.
    star_tiles = _tiles(stored(stars.join(sizes, "doc_id"), "stars"), num, den, UNIT_BITMAPS)
    possible = (sets.where("n_shingles > 0").select("doc_id", "n_shingles", "bits")
                .join(star_tiles.hint("merge"), "doc_id").groupBy("tile")
                .applyInArrow(_possible_links(num, den), "a long, b long"))
    members = sizes.join(connected_components(possible), F.col("doc_id") == F.col("node")).select(
        "doc_id", "n_shingles", F.col("component").alias("cluster"))
    tiles = _tiles(stored(members, "candidates"), num, den, UNIT_SHINGLES)
    links = docs.join(tiles.hint("merge"), "doc_id").groupBy("tile").applyInArrow(
        _tile_links(shingle_words, num, den), "a long, b long")
    groups = connected_components(links)
    ids = first.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "digest", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    out = sets.join(ids, ["digest", "n_shingles"], "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", alone.alias("component_id"))


def without_near_duplicates(documents: DataFrame, shingle_words: int = 5,
                            similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """The rows of ``documents`` that stand first in their group, columns unchanged.

    Rows without a doc_id stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, similarity)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_later")).distinct()
    return documents.join(later, F.col("doc_id") == F.col("_later"), "left_anti")


def near_duplicate_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are 90 % alike."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(documents, shingle_words=3, similarity=(9, 10))
