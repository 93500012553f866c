"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from sessionlake.llm import ranked_search
from sessionlake.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranks(docs, items, top=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


def made_documents(n):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["Été", "naïve", "ΑΒΓ"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 30, 400])))) for i in range(n)]
    return docs + [(n + i, docs[i % 7][1].upper()) for i in range(40)], words, rng


@pytest.mark.parametrize("bucket", [7, 4096])
def test_ranks_equal_scoring_everything(spark, monkeypatch, bucket):
    monkeypatch.setattr(ranked_search, "BUCKET_DOCUMENTS", bucket)
    docs, words, rng = made_documents(500)
    docs += [(None, "w1 w2"), (9001, None), (9002, ""), (9003, "..."), (3, "w5 w250"), (9004, "w7 " * 20_000)]
    items = [(i, ", ".join(rng.choices(words, k=rng.choice([1, 4, 40])))) for i in range(25)]
    items += [(90, "w1 w1 w1 w2"), (91, None), (92, "?"), (93, "unknown"), (None, "w3"), (1, "w9"), items[0]]
    got = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranks(docs, items)


def test_items_in_several_blocks(spark, monkeypatch):
    docs, words, rng = made_documents(60)
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(12)]
    monkeypatch.setattr(ranked_search, "BLOCK_CHARACTERS", 100)
    got = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranks(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
