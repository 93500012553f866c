"""Ids from cached pieces equal those that the tokenizers library gives whole texts."""

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from sessionlake.llm import tokens
from sessionlake.llm.tokens import WordIds


def test_ids_equal_the_library(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 500)
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(1)
    # Made-up texts of characters that normalization, lowering or splitting treat in special ways.
    alphabet = "aBsTrRvVeElLmMdD'’ .\n\t1²İſßé́ÅΣσЖ<|>_-😀한\x00\x1f\xa0"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += ["The the THE, don't DON'T <|endoftext|>x a<|startoftext|> <|ENDOFTEXT|>", "ΟΔΟΣ ΑΣ. İstanbul'S", None]
    for text in texts:
        expected = words.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert words.of_text(text).tolist() == expected, ascii(text)


def test_spaced_words_don_t_depend_on_what_is_kept(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words, tokenizer, rng = tokens.SpacedWordIds(path), Tokenizer.from_file(path), random.Random(8)
    # Made-up texts with white space of all kinds.
    parts = ["The", "tree", " ", " ", " ", "\n", "it's", "12", "\u00e9", "<|endoftext|>", "\xa0", "\x85", "\u3000", "\u0120a"]
    texts = [None, "", " ", *["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]]
    for kept in (1_000_000, 20):
        monkeypatch.setattr(tokens, "CACHED_WORDS", kept)
        for k in (0, 700, 1400, 2000):
            some = texts[k:k + 700]
            assert [i.tolist() for i in words.of_texts(pa.array(some))] == [
                tokenizer.encode(t or "", add_special_tokens=False).ids for t in some]


def test_words_that_differ_in_an_end_mark_are_encoded_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words, text = tokens.SpacedWordIds(path), "A tree, tree. tree Tree! 12: 12 café; café x., it's -."
    assert [i.tolist() for i in words.of_texts(pa.array([text]))] == [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids]
    assert {"tree", "Tree", "12", "café", "x.,"} <= set(words.words.to_pylist())
    assert not {"tree,", "tree.", "Tree!", "12:", "café;"} & set(words.words.to_pylist())
