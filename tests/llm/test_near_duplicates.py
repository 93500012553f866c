"""Near-duplicate groups against all pairs of a small made-up corpus."""

import random
import re

import pytest

from sessionlake.llm import near_duplicates
from sessionlake.llm.near_duplicates import near_duplicate_groups, without_near_duplicates

SCHEMA = "doc_id long, text string, node string, component long"


def made_up_corpus(seed: int) -> list[tuple]:
    """Texts with copies that differ in a few words (made up for the test)."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 8, 12, 30, 90, 400]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
    texts += [None, "", "  \n", "", "Same Words", "same words"]
    rng.shuffle(texts)
    return [(i, t, "n", 7) for i, t in enumerate(texts)]


def brute_force(rows, size, num, den):
    sets = {}
    for doc, text, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {(d, len(s), root(d)) for d, s in sets.items()}


@pytest.mark.parametrize(("size", "similarity"), [(3, (9, 10)), (5, (4, 5))])
def test_groups_equal_all_pairs(spark, size, similarity):
    rows = made_up_corpus(size)
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), size, similarity).collect()
    assert {tuple(r) for r in got} == brute_force(rows, size, *similarity)
    assert len(got) == len(rows)


def test_odd_rows_and_first_of_each_group(spark):
    long_text = " ".join(f"x{i}" for i in range(50_000))
    rows = [(5, "a b c d e f", "n", 1), (None, "a b c d e f", None, None), (9, "a b c d e f", None, 2),
            (9, "a b c d e f", None, 2), (None, None, None, None), (3, long_text, "n", 1), (4, long_text + " y", "n", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(near_duplicate_groups(df).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in got if r.doc_id] == [(3, 3), (4, 3), (5, 5), (9, 5), (9, 5)]
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "5", "None", "None"]
    assert without_near_duplicates(df.limit(0)).count() == 0


def test_shared_passages_do_not_chain_documents(spark, monkeypatch):
    """Texts that each share half with the next aren't similar, so none of them is compared in full."""
    passages = [" ".join(f"p{i}x{k}" for k in range(100)) for i in range(41)]
    rows = [(i, f"{passages[i]} {passages[i + 1]}", "n", 1) for i in range(40)]
    laid_out, tiles = [], near_duplicates._tiles
    monkeypatch.setattr(near_duplicates, "_tiles", lambda members, *rest: laid_out.append(members) or tiles(members, *rest))
    groups = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.doc_id == r.component_id for r in groups)
    assert laid_out[-1].count() == 0
