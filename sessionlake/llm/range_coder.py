"""Adaptive range coding of token ids, for many blocks side by side.

An id is coded in digits of four bits: two for the most frequent ids, three for
other frequent ones, five for the rest.  Each digit's frequencies are mixed from
three adaptive tables: by the digits before it alone, with the last id, and with the
last two ids.  A table weighs more the better it foretold the digits so far.  All
blocks share tables and weights, which learn from the ids coded so far at the columns
in LEARN_AT.  Blocks are the rows of arrays that advance together.
"""

from __future__ import annotations

import numpy as np

TABLE_BITS = 15
LEARN_AT = [1, 4, *(1 << k for k in range(4, 32, 3))]
# Codes have five digits, the highest first; those from these on use the third, and all five.
THREE_DIGITS, FIVE_DIGITS = 12 << 16, 15 << 16
# Codes of frequent ids by rank.  The digits they don't use are zero.
FREQUENT = np.concatenate([np.arange(0, THREE_DIGITS, 1 << 12), np.arange(THREE_DIGITS, FIVE_DIGITS, 1 << 8)])
# The frequencies of a row add up to less than 2**15, so an interval outlasts two digits.
MOST, LEAST_WEIGHT = 32_000, 0.01
# A context counts for half its weight when it was seen this often.
HALF_SURE = np.array([1, 4, 2], np.float32)[:, None, None]
ROW = np.dtype("V32")
FIRST_ROWS = (np.arange(3) << TABLE_BITS)[:, None]
HASHES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
ROW_SHIFT = np.uint32(32 - TABLE_BITS)
# Intervals are whole numbers below 2**53, which doubles hold exactly and divide faster than integers.
WORD, TWO_WORDS, WHOLE = 2.0 ** 16, 2.0 ** 32, 2.0 ** 48
DIGIT = np.uint32(15)
# The digits after the first two, by the least code that uses them.
LATER_DIGITS = [(np.uint32(THREE_DIGITS), (2,)), (np.uint32(FIVE_DIGITS), (3, 4))]


def _contexts(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hashes of no code, the last one and the last two."""
    out = np.zeros((3, len(last)), np.uint32)
    np.multiply(last + np.uint32(1), HASHES[1], out=out[1])
    np.multiply((out[1] ^ (out[1] >> np.uint32(15))) + before + np.uint32(7), HASHES[2], out=out[2])
    return out


def _prefix(codes: np.ndarray, place: int) -> np.ndarray:
    """A number for the digits before ``place``."""
    return (codes >> np.uint32(20 - 4 * place)) + np.uint32(1 << 4 * place)


class _Model:
    """The mixed digit frequencies, for all blocks."""

    def __init__(self):
        # By table, row and digit.
        self.seen = np.zeros((3, 1 << TABLE_BITS, 16), np.int32)
        self.weights = np.array([1, 2, 4]) / 7
        self._weigh()

    def _weigh(self) -> None:
        sums = self.seen.cumsum(axis=2, dtype=np.float32)
        sums *= (self.weights * MOST).astype(np.float32)[:, None, None] / (sums[:, :, 15:] + HALF_SURE)
        self.table = sums.astype(np.uint16)
        self.table[0] += np.arange(1, 17, dtype=np.uint16)
        self.whole_rows = self.table.view(ROW)[:, :, 0]

    def frequencies(self, context: np.ndarray, prefix: np.ndarray) -> np.ndarray:
        """Cumulative frequencies of the digit after ``prefix``, per block."""
        rows = context + prefix * HASHES[0]
        rows >>= ROW_SHIFT
        self.rows = rows.astype(np.int64)
        mixed, *others = [table.take(own, mode="clip").view(np.uint16) for table, own in zip(self.whole_rows, self.rows)]
        for other in others:
            mixed += other
        return mixed.reshape(-1, 16)

    def learn(self, digit: np.ndarray) -> None:
        """Count the digits that the last frequencies were for."""
        if self.counting:
            at = (self.rows + FIRST_ROWS) * 16 + digit
            np.add.at(self.seen.reshape(-1), at.reshape(-1), np.int32(1))
        if self.judging:
            flat = self.table.reshape(-1)
            share = flat.take(at).astype(np.int64) - flat.take(at - 1, mode="clip") * (digit > 0)
            total = flat.take(at | 15).astype(np.int64)
            self.foretold += ((share << 16) // share.sum(axis=0)).sum(axis=1)
            self.expected += ((total << 16) // total.sum(axis=0)).sum(axis=1)

    def start_column(self, k: int, length: int) -> None:
        if k in LEARN_AT:
            weights = self.weights * self.foretold / self.expected
            weights = np.maximum(weights / (weights[0] + weights[1] + weights[2]), LEAST_WEIGHT)
            self.weights = weights / (weights[0] + weights[1] + weights[2])
            self._weigh()
        # The column before the tables change shows how well each foretells.
        self.counting = any(k < change < length for change in LEARN_AT)
        self.judging = self.counting and k + 1 in LEARN_AT
        if self.judging:
            self.foretold, self.expected = np.ones(3), np.ones(3)


def _part(mixed: np.ndarray, digit: np.ndarray, row_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Frequencies below a digit and its own."""
    flat, at = mixed.reshape(-1), row_at[:len(digit)] + digit
    below = flat.take(at - 1, mode="clip")
    below *= digit > 0
    return below, flat.take(at, mode="clip") - below


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The most frequent ids, then each row of ``ids``, as bytes; an id of 65,536 or more is an error."""
    if ids.size and ids.max() >= 1 << 16:
        raise ValueError(f"token id {ids.max()} is too large for 16 bits")
    blocks, length = ids.shape
    counts = np.bincount(ids.reshape(-1), minlength=1 << 16)
    frequent = np.argsort(-counts, kind="stable")[:min(len(FREQUENT), np.count_nonzero(counts))]
    code_of = np.arange(FIVE_DIGITS, FIVE_DIGITS + (1 << 16), dtype=np.uint32)
    code_of[frequent] = FREQUENT[:len(frequent)]
    columns = np.ascontiguousarray(code_of.take(ids).T)
    last = before = np.zeros(blocks, np.uint32)
    model, row_at = _Model(), np.arange(blocks) * 16
    low, width = np.zeros(blocks), np.full(blocks, WHOLE)
    # Words of 16 bits, a column per block; a bit above them is carried to the word before at the end.
    words = np.zeros((5 * length + 2, blocks), np.uint32)
    flat, at = words.reshape(-1), np.arange(blocks)

    def settle():
        while len(ready := (width < TWO_WORDS).nonzero()[0]):
            own, place = low.take(ready), at.take(ready)
            word = np.floor(own / TWO_WORDS)
            flat[place] = word
            at[ready] = place + blocks
            low[ready] = (own - word * TWO_WORDS) * WORD
            width[ready] *= WORD

    def add_digits(places, codes, context, low, width):
        for place in places:
            digit = ((codes >> np.uint32(16 - 4 * place)) & DIGIT).astype(np.int64)
            mixed = model.frequencies(context, _prefix(codes, place))
            below, own = _part(mixed, digit, row_at)
            model.learn(digit)
            width /= mixed[:, 15]
            np.floor(width, out=width)
            low += width * below
            width *= own

    for k in range(length):
        model.start_column(k, length)
        codes, context = columns[k], _contexts(last, before)
        last, before = codes, last
        add_digits((0, 1), codes, context, low, width)
        settle()
        for least, places in LATER_DIGITS:
            if len(some := (codes >= least).nonzero()[0]):
                own_low, own_width = low.take(some), width.take(some)
                add_digits(places, codes.take(some), context.take(some, axis=1), own_low, own_width)
                low[some], width[some] = own_low, own_width
                settle()
    flat[at] = np.ceil(low / TWO_WORDS)
    used = at // max(blocks, 1) + 1
    words = words[:used.max(initial=0)]
    for k in range(len(words) - 1, 0, -1):
        words[k - 1] += words[k] >> 16
    rows = np.ascontiguousarray(words.astype("<u2").T)
    return [frequent.astype("<u2").tobytes(), *[row[:n].tobytes() for row, n in zip(rows, used)]]


def decode_blocks(packed: list[bytes], length: int) -> np.ndarray:
    """The ids that encode_blocks made ``packed`` from, ``length`` per block."""
    frequent, packed = np.frombuffer(packed[0], "<u2"), packed[1:]
    blocks = len(packed)
    model, row_at = _Model(), np.arange(blocks) * 16
    words = np.zeros((blocks, max(map(len, packed), default=0) // 2 + 3), np.uint16)
    for row, own in zip(words, packed):
        row[:len(own) // 2] = np.frombuffer(own, "<u2")
    flat, at = words.reshape(-1), np.arange(blocks) * words.shape[1] + 3
    # The code is kept as its distance from the interval's lower end.
    point, width = np.zeros(blocks), np.full(blocks, WHOLE)
    for k in range(3):
        point = point * WORD + words[:, k]
    id_of = np.zeros(1 << 20, np.uint32)
    id_of[FIVE_DIGITS:] = np.arange(1 << 16)
    id_of[FREQUENT[:len(frequent)]] = frequent
    columns = np.zeros((length, blocks), np.uint32)
    last = before = np.zeros(blocks, np.uint32)

    def settle():
        while len(ready := (width < TWO_WORDS).nonzero()[0]):
            place = at.take(ready)
            point[ready] = point.take(ready) * WORD + flat.take(place, mode="clip")
            at[ready] = place + 1
            width[ready] *= WORD

    def next_digits(places, codes, context, point, width):
        for place in places:
            mixed = model.frequencies(context, _prefix(codes, place))
            width /= mixed[:, 15]
            np.floor(width, out=width)
            share = np.minimum(point / width, WORD - 1).astype(np.uint16)
            passed = np.bitwise_count((mixed <= share.repeat(16).reshape(-1, 16)).view(np.uint64))
            digit = np.minimum(passed[:, 0] + passed[:, 1], 15).astype(np.int64)
            below, own = _part(mixed, digit, row_at)
            model.learn(digit)
            point -= width * below
            width *= own
            codes += digit.astype(np.uint32) << np.uint32(16 - 4 * place)

    for k in range(length):
        model.start_column(k, length)
        codes, context = np.zeros(blocks, np.uint32), _contexts(last, before)
        last, before = codes, last
        next_digits((0, 1), codes, context, point, width)
        settle()
        for least, places in LATER_DIGITS:
            if len(some := (codes >= least).nonzero()[0]):
                own_codes, own_point, own_width = codes.take(some), point.take(some), width.take(some)
                next_digits(places, own_codes, context.take(some, axis=1), own_point, own_width)
                codes[some], point[some], width[some] = own_codes, own_point, own_width
                settle()
        columns[k] = id_of.take(codes, mode="clip")
    return np.ascontiguousarray(columns.T)
