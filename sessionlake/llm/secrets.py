"""Secrets in texts: known patterns, and strings whose format looks like a credential.

Formats are learned from labelled credentials.  Their prefix tree, over
character classes, is folded into a probabilistic automaton by merging states
whose outgoing frequencies are statistically compatible.  Every string of 12 or
more characters that no pattern covers is scored by the likelihood of its
characters as such a format, and by that in ordinary text, which pairs of
neighbouring characters in all texts give.  Long words are as likely a format as
random strings are, but far likelier as text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "format")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

SAMPLE_VALUES = 3000   # distinct labelled credentials to learn from, by lowest hash
SAMPLE_CHARACTERS = 64
SIGNIFICANCE = 0.05    # of the test that keeps two states apart
CLASSES = {**dict.fromkeys("0123456789", "d"), **dict.fromkeys("abcdef", "h"), **dict.fromkeys("ABCDEF", "H"),
           **dict.fromkeys("ghijklmnopqrstuvwxyz", "l"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "L")}
IN_CLASS = {symbol: -math.log(n) for symbol, n in Counter(CLASSES.values()).items()}
UNSEEN = math.log(1e-4)
LEAST_ODDS = math.log(1e6)  # how much likelier a secret's characters are as a credential than as text
CHUNK = 1 << 20


def known_secrets(text: str) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, value) of the three known patterns, by start and kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return [(start, KINDS[kind], end, value) for start, kind, end, value in sorted(found)]


class FormatAutomaton:
    """A probabilistic automaton over character classes, folded from examples."""

    def __init__(self, values: list[str]):
        self.visits, self.ends = Counter(), Counter()
        self.next: dict[int, dict[str, int]] = defaultdict(dict)
        self.taken: dict[int, Counter] = defaultdict(Counter)
        states = 1
        for value in values:
            state = 0
            self.visits[0] += 1
            for c in value[:SAMPLE_CHARACTERS]:
                symbol = CLASSES.get(c, c)
                if symbol not in self.next[state]:
                    self.next[state][symbol] = states
                    states += 1
                self.taken[state][symbol] += 1
                state = self.next[state][symbol]
                self.visits[state] += 1
            self.ends[state] += 1
        self._fold()
        scores = sorted(self.score(v) for v in values)
        self.least_score = scores[len(scores) // 100] if scores else math.inf

    def _differ(self, a: int, b: int) -> bool:
        """Hoeffding's bound on the two states' frequencies."""
        n, m = self.visits[a], self.visits[b]
        bound = math.sqrt(0.5 * math.log(2 / SIGNIFICANCE)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        symbols = self.taken[a].keys() | self.taken[b].keys()
        return abs(self.ends[a] / n - self.ends[b] / m) > bound or any(
            abs(self.taken[a][s] / n - self.taken[b][s] / m) > bound for s in symbols)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if self._differ(a, b):
                return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _merge(self, a: int, b: int) -> None:
        """Add the tree below b to a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            self.taken[a].update(self.taken[b])
            for symbol, state in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], state))
                else:
                    self.next[a][symbol] = state

    def _fold(self) -> None:
        settled, seen, queue = [0], {0}, deque((0, s) for s in sorted(self.next[0]))
        while queue:
            parent, symbol = queue.popleft()
            state = self.next[parent][symbol]
            if state in seen:
                continue
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
                seen.add(state)
                queue.extend((state, s) for s in sorted(self.next[state]))
            else:
                self.next[parent][symbol] = match
                self._merge(match, state)
                queue.extend((s, x) for s in settled for x in sorted(self.next[s]) if self.next[s][x] not in seen)

    def score(self, value: str) -> float:
        """Mean log-likelihood of the value's characters; -inf for an empty value."""
        state, total = 0, 0.0
        for c in value:
            symbol = CLASSES.get(c, c)
            if symbol in self.next[state]:
                total += math.log(self.taken[state][symbol] / self.visits[state]) + IN_CLASS.get(symbol, 0.0)
                state = self.next[state][symbol]
            else:
                total += UNSEEN
                state = 0
        return total / len(value) if value else -math.inf


class PlainText:
    """How likely characters follow one another in ordinary text, from counts of ASCII pairs."""

    def __init__(self, pairs: Iterable[tuple[int, int, int]]):
        counts = np.full((128, 128), 0.5)
        for first, second, n in pairs:
            counts[first, second] += n
        self.table = np.log(counts / counts.sum(axis=1, keepdims=True)).tolist()

    def log_likelihood(self, value: str) -> float:
        """Of an ASCII string after a space."""
        codes = b" " + value.encode("ascii")
        return sum(self.table[a][b] for a, b in zip(codes, codes[1:]))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for value in batch.column("text"):
            text, at, between = value.as_py() or "", 0, []
            for start, _, end, _ in known_secrets(text):
                between.append(text[at:start])
                at = max(at, end)
            data = np.frombuffer("\n".join([*between, text[at:]]).encode(), np.uint8)
            for i in range(0, len(data), CHUNK):
                part = data[i:i + CHUNK + 1].astype(np.uint16)
                counts += np.bincount(part[:-1] * np.uint16(256) + part[1:], minlength=1 << 16)
    first, second = np.nonzero(counts.reshape(256, 256)[:128, :128])
    yield pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                                      pa.array(counts[first * 256 + second], pa.int64())], ["first", "second", "n"])


def plain_text(documents: DataFrame) -> PlainText:
    """The model of all texts without their known secrets; at most 128 x 128 counts are collected."""
    pairs = documents.select(F.col("text").cast("string")).mapInArrow(_pairs, "first int, second int, n long")
    return PlainText(pairs.groupBy("first", "second").agg(F.sum("n")).collect())


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {(kind, value) for t in batch.column("text") for _, kind, _, value in known_secrets(t.as_py() or "")}
        kinds, values = zip(*sorted(found)) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())],
                                         ["kind", "value"])


def labelled_credentials(documents: DataFrame) -> DataFrame:
    """kind, value of the credentials that the known patterns label."""
    return documents.select(F.col("text").cast("string")).mapInArrow(_labelled, "kind string, value string")


def learned_formats(labelled: DataFrame) -> list[FormatAutomaton]:
    """One automaton per kind from a bounded sample of distinct labelled values."""
    automata = []
    for kind in KINDS[:3]:
        sample = (labelled.where(F.col("kind") == kind).select("value").distinct()
                  .orderBy(F.xxhash64("value"), "value").limit(SAMPLE_VALUES)
                  .select(F.substring("value", 1, SAMPLE_CHARACTERS).alias("value")).collect())
        if sample:
            automata.append(FormatAutomaton([r.value for r in sample]))
    return automata


def _scanned(automata: list[FormatAutomaton], plain: PlainText):
    def is_format(value: str) -> bool:
        as_text = (plain.log_likelihood(value) + LEAST_ODDS) / len(value)
        return any(a.score(value) >= max(a.least_score, as_text) for a in automata)

    def spans(text: str, is_format: Callable[[str], bool]) -> tuple[list, list]:
        known = known_secrets(text)
        more = []
        for m in CANDIDATE.finditer(text):
            if is_format(m[0]) and not any(start < m.end() and m.start() < end for start, _, end, _ in known):
                more.append((m.start(), "format", m.end(), m[0]))
        return known, sorted(known + more, key=lambda s: (s[0], KINDS.index(s[1])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = lru_cache(maxsize=1 << 16)(is_format)
        join = lambda found: ",".join(f"{kind}:{start}:{end}" for start, kind, end, _ in found)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                known, found = spans(text.as_py() or "", remembered)
                kinds = Counter(kind for _, kind, _, _ in known)
                rows.append((*(kinds[k] for k in KINDS[:3]), hashlib.sha256(join(known).encode()).hexdigest(),
                             join(found)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 *(pa.array(c, pa.string()) for c in columns[3:])],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return run


def secret_spans(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Counts and spans (kind:start:end in code points) of every row's secrets.

    ``labelled`` has the kind and value of known credentials.  A null text
    counts as empty.  Overlapping spans of different kinds are all reported; a
    string of credential format is reported only where no pattern covers it.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scanned(learned_formats(labelled), plain_text(documents)),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secret_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with formats learned from those that patterns label."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return secret_spans(documents, labelled_credentials(documents).distinct().persist())
