"""Token files read back, and blocks of the range coder."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlake.llm import range_coder
from sessionlake.llm.range_coder import decode_blocks, encode_blocks
from sessionlake.llm.token_files import pack_segment, read_token_files, unpack_segment, write_token_files
from sessionlake.session import work_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_blocks_round_trip():
    rng = np.random.default_rng(9)
    for ids in (rng.integers(0, 65536, (5, 300)), np.zeros((3, 700), int), rng.zipf(1.3, (40, 500)) % 50_000,
                np.full((2, 50), 65535), np.zeros((0, 9), int)):
        assert (decode_blocks(encode_blocks(ids), ids.shape[1]) == ids).all()


def test_contexts_are_learned():
    rng = np.random.default_rng(4)
    after = rng.integers(0, 50_000, (30, 2))
    chain = np.zeros((20, 4096), int)
    for i in range(1, 4096):
        chain[:, i] = after[chain[:, i - 1] % 30, rng.integers(0, 2, 20)]
    packed = encode_blocks(chain)
    assert (decode_blocks(packed, 4096) == chain).all()
    shuffled = encode_blocks(rng.permuted(chain, axis=1))
    assert sum(map(len, packed)) < 0.6 * sum(map(len, shuffled))


def test_blocks_learn_from_each_other():
    rng = np.random.default_rng(5)
    after = rng.integers(0, 50_000, 30)
    chain = np.zeros((300, 64), int)
    chain[:, 0] = rng.integers(0, 50_000, 300)
    for i in range(1, 64):
        chain[:, i] = after[chain[:, i - 1] % 30]
    packed = encode_blocks(chain)
    assert (decode_blocks(packed, 64) == chain).all()
    assert sum(map(len, packed)) < 0.3 * chain.size


def test_most_frequent_ids_take_two_digits(monkeypatch):
    coded, frequencies = [], range_coder._Model.frequencies

    def counted(model, context, prefix):
        coded.append(len(prefix))
        return frequencies(model, context, prefix)

    monkeypatch.setattr(range_coder._Model, "frequencies", counted)
    ids = np.random.default_rng(6).integers(0, 150, (20, 100)) * 300
    packed = encode_blocks(ids)
    assert sum(coded) == 2 * ids.size
    assert (decode_blocks(packed, 100) == ids).all()
    assert sum(coded) == 4 * ids.size


def test_too_large_ids_are_refused():
    with pytest.raises(ValueError, match="70000"):
        pack_segment([1], [np.array([5, 70_000], np.uint32)])


def test_damaged_block_is_an_error():
    data = bytearray(pack_segment([1], [np.arange(5000, dtype=np.uint32)]))
    data[-900] ^= 1  # corrupted on purpose
    with pytest.raises(ValueError, match="checksum"):
        unpack_segment(bytes(data))


def test_documents_round_trip(spark):
    rng = random.Random(2)
    parts = ["The tree", " ", "  ", "\n", "\n ", " \n", "it's", "x12", "é", "\t", "😀", "!!", "<|endoftext|>", "\xa0", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(250)] + [None, "", " ", "word " * 9000]
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "again", None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = read_token_files(write_token_files(df, work_dir(spark, "ids-test"), PATH)).collect()
    tokenizer, start = Tokenizer.from_file(PATH), 0
    got.sort(key=lambda r: r.start)
    assert len(got) == len(rows)
    for row, (doc, text, _) in zip(got, sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or ""))):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.doc_id, row.start) == (doc, start)
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        start += len(ids)
    assert read_token_files(write_token_files(df.limit(0), work_dir(spark, "ids-test"), PATH)).count() == 0


def test_each_segment_has_its_own_task(spark):
    df = spark.createDataFrame([(1, "one"), (2, "two words")], "doc_id long, text string")
    segments = write_token_files(df, work_dir(spark, "ids-test"), PATH)
    both = segments.unionByName(segments.withColumn("part", F.col("part") + 1000))
    tasks = read_token_files(both).select("start", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 4 and len({t.task for t in tasks}) == both.count()
