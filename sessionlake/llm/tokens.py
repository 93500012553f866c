"""Token ids of whole texts by the tokenizers library, each distinct word encoded once."""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000
JOINED_WORDS = 1000
TEXT_BYTES = 16 << 20
# White space before a space, and how byte-level tokenizers write a space.
WIDE_SPACES, SPACE = r"[\x09-\x0D\x1C-\x20\x{85}\p{Z}] ", "\u0120"
# A mark after a letter or digit, where byte-level tokenizers cut.
MARKED = r"[0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}][.,;:!?]$"
# How the tokenizers that drop white space split their text, before letters are lowered.
PIECES = regex.compile(r"'[sStTmMdD]|'[rR][eE]|'[vV][eE]|'[lL][lL]|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
# Byte-level tokenizers write printable bytes as themselves, all others as the characters from 256 on.
_OTHERS = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(_OTHERS)}


class WordIds(dict):
    """Word -> its ids as little-endian 32-bit integers; kept for a worker's later tasks.

    For byte-level tokenizers that drop white space, so that a text's ids are those of its
    space-separated parts.  A new word is cut where the tokenizer cuts it, so
    that words with other punctuation or capitals share what they have in common.
    Ids don't depend on what is cached.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            for old in list(islice(self, CACHED_WORDS // 2)):
                del self[old]
        if "<|" in word:
            pieces = None
        elif word.isascii():
            pieces = ASCII_PIECES.findall(word.lower())
        elif "\u0130" not in word and unicodedata.is_normalized("NFC", word):
            pieces = [p.lower() if p.isascii() else p for p in PIECES.findall(word)]
        else:
            pieces = None
        if pieces is None:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        elif pieces == [word]:
            ids = self.of_piece(word)
        else:
            ids = b"".join([self[p] for p in pieces])
        self[word] = ids
        return ids

    def of_piece(self, piece: str) -> bytes:
        """Ids of what the tokenizer takes as one piece: no need to look for others in it."""
        if not piece.isascii():
            piece = self.tokenizer.normalizer.normalize_str(piece).encode().decode("latin-1")
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.translate(BYTE_SYMBOLS)
        return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()

    def of_text(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join([self[word] for word in (text or "").split(" ")]), "<u4")


@functools.cache
def word_ids(path: str) -> WordIds:
    """This worker's cache for the tokenizer file at ``path``."""
    return WordIds(path)


class SpacedWordIds:
    """Ids of texts, for byte-level tokenizers that join a space to the word after it.

    Distinct words that a space comes before are encoded once and kept for a worker's
    later tasks.  New ones are encoded as one text, which is cut at the ids that start
    with a space.  Ids don't depend on what is kept.
    """

    def __init__(self, path: str):
        # Spark's tasks fill the cores already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def encode(self, text: str) -> np.ndarray:
        # Only the function for several texts leaves out the places of tokens, which take as long as the ids.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def of_new(self, words: pa.Array) -> pa.Array:
        """Ids of each word after a space, as bytes."""
        ids, sizes = [], []
        # White space at a word's end would be split together with the next word's space.
        alone = pc.or_(pc.equal(words, ""), pc.not_equal(words, pc.utf8_rtrim_whitespace(words))).to_numpy(False)
        words, cuts = words.to_pylist(), np.flatnonzero(alone).tolist()
        for start, end in zip([0, *[c + 1 for c in cuts]], [*cuts, len(words)]):
            for at in range(start, end, JOINED_WORDS):
                some = words[at:min(at + JOINED_WORDS, end)]
                own = self.encode(" " + " ".join(some))
                firsts = np.flatnonzero(self.spaced[own])
                if len(firsts) == len(some) and firsts[0] == 0:
                    sizes.append(np.diff(firsts, append=len(own)))
                    ids.append(own)
                else:
                    each = [self.encode(" " + word) for word in some]
                    sizes.append(np.array([*map(len, each)]))
                    ids += each
            if end < len(words):
                ids.append(self.encode(" " + words[end]))
                sizes.append(np.array([len(ids[-1])]))
        return _as_bytes(ids, sizes)

    def of_words(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words after a space, as bytes."""
        if 32 * len(words) < len(self.words):
            # A search among all kept words would take longer.
            return self.of_new(words)
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        at = at.fill_null(-1).to_numpy().copy()
        at[at < 0] = np.arange(len(self.words), len(self.words) + len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, self.of_new(new)])
        found = self.ids.take(pa.array(at))
        if len(self.words) > CACHED_WORDS:
            # The words of the latest texts stay.
            self.words, self.ids = words, found
        return found

    def of_marked(self, words: pa.Array) -> pa.Array:
        """As of_words; words that differ only in a mark at their end are encoded once."""
        marked = pc.match_substring_regex(words, MARKED)
        bare = pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        marks = pc.if_else(marked, pc.utf8_slice_codeunits(words, -1), "").dictionary_encode()
        own = [self.encode(mark) for mark in marks.dictionary.to_pylist()]
        return pc.binary_join_element_wise(
            self.of_words(bare.dictionary).take(bare.indices),
            _as_bytes(own, [[*map(len, own)]]).take(marks.indices), pa.scalar(b"", pa.large_binary()))

    def of_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids; a null text has none."""
        texts = texts.cast(pa.string()).fill_null("")
        size = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // TEXT_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(texts)]):
            yield from self._of_some(texts[start:end])

    def _of_some(self, texts: pa.Array) -> list[np.ndarray]:
        if not len(texts):
            return []
        # A run of white space is split as a whole, so it mustn't be cut at a space.
        whole = pc.match_substring_regex(texts, WIDE_SPACES)
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds, words = parts.offsets.to_numpy(), parts.values
        heads = pc.if_else(whole, texts, words.take(parts.offsets[:-1]))
        coded = words.dictionary_encode()
        heads = [self.encode(head) for head in heads.to_pylist()]
        ids = pa.concat_arrays([self.of_marked(coded.dictionary), _as_bytes(heads, [[*map(len, heads)]])])
        at = coded.indices.to_numpy().copy()
        at[bounds[:-1]] = np.arange(len(ids) - len(heads), len(ids))
        joined = ids.take(pa.array(at))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[bounds] // 4
        return np.split(np.frombuffer(joined.buffers()[2], "<u4")[:ends[-1]], ends[1:-1])


def _as_bytes(ids: list[np.ndarray], sizes: list) -> pa.Array:
    """Ids, one after the other, as an array of bytes with ``sizes`` ids each."""
    ends = 4 * np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int64)
    every = np.concatenate([np.zeros(0, "<u4"), *ids]).astype("<u4", copy=False)
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(every)])


@functools.cache
def spaced_word_ids(path: str) -> SpacedWordIds:
    """This worker's cache for the tokenizer file at ``path``."""
    return SpacedWordIds(path)
