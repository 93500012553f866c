"""Packed sequences read back into the documents they came from."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from sessionlake.llm.packing import packed_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_lies_in_one_piece(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["Ünder", "the  tree", "it's\n\nso", "x1234,", "𝒳 é", "<|endoftext|>"])
                      for _ in range(rng.choice([0, 3, 40, 300, 3000]))) for _ in range(120)]
    texts += [None, "", " ", "́ a\xa0b\x1cc\x85 d", "long" * 5000]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    got = packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, start int"), PATH).toPandas()
    tokenizer = Tokenizer.from_file(PATH)
    for doc, pieces in got.sort_values(["doc_id", "start"]).groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert (pieces.doc_tokens == len(ids)).all()
    assert got.doc_id.nunique() == len(texts)
    padding = 0
    for _, pieces in got.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        total = pieces.length.sum()
        assert total <= 2048
        padding += 0 if total & (total - 1) == 0 else 2048 - total
    assert padding < 0.01 * got.length.sum()


def test_rows_without_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    assert packed_sequences(df, PATH).groupBy().sum("length").first()[0] == 7
    assert packed_sequences(df.limit(0), PATH).count() == 0
