"""Token counts against the tokenizers library."""

import os
import random

from tokenizers import Tokenizer

from sessionlake.llm.token_counts import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library(spark):
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyzABCéßøİſ'’1239.,!#|<>  \n\t\xa0́世界😀\x1c\x85Σς"
    texts = ["".join(rng.choices(letters, k=rng.randrange(400))) for _ in range(300)]
    texts += [None, "", " ", "aaaa" * 3000, "it's we'll <|endoftext|>x<|startoftext|> <|endoftext|", "é ́e"]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(None, "a", None)]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), PATH).collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
