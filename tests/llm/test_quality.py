"""Text statistics against a plain count, and verdicts on made-up groups."""

import random
import re
from collections import Counter

import numpy as np

from sessionlake.llm.quality import CONSISTENCY, CORE, FLOORS, NAMES, group_centres, passing_quality, quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def made_up_rows():
    rng = random.Random(8)
    vocabulary = ["as", "tree", "river", "stone", "über", "élan", "window", "road", "light", "paper", "cloud", "😀a"]
    text = lambda n, end="": " ".join(rng.choice(vocabulary) + rng.choice(vocabulary) + end for _ in range(n))
    rows = [(i, text(rng.randrange(60, 300)), "en", "site", "x") for i in range(60)]
    rows += [(100 + i, text(80, "###"), "en", "site", "x") for i in range(5)]
    rows += [(200, None, None, None, None), (201, "", "en", None, "x"), (202, "a b a b a b a b\n" * 9, None, "site", "x"),
             (203, " \t\n\x0b a\x0c\r\n a\n\n a", "en", "site", "x"), (None, text(90), None, None, None),
             (204, "line one two\n" * 3 + text(70), "de", "site", "x"), (205, "w " * 100_000, "en", "site", "x")]
    return rows + rows[:2]


def test_statistics_and_outliers(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = quality_verdicts(df).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    key = lambda r: (str(r[0]), r[1:])
    assert sorted(((r.doc_id, *(r[n] for n in names)) for r in got), key=key) == sorted(
        ((r[0], *plain_counts(r[1])) for r in rows), key=key)
    assert {r.doc_id for r in got if not r.kept and not r.base_failed} == set(range(100, 105))


def test_stage_keeps_columns_and_clean_rows(spark):
    df = spark.createDataFrame(made_up_rows(), SCHEMA)
    kept = passing_quality(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 0, 1, 1, *range(2, 60), 204]
    assert passing_quality(df.limit(0)).count() == 0


def test_a_text_that_repeats_half_of_its_lines_is_an_outlier(spark):
    line = lambda doc, i: " ".join(f"w{doc}x{i}x{k}" for k in range(12))
    text = lambda doc, n, again: "\n".join([line(doc, i) for i in range(n)] + [line(doc, i) for i in range(again)])
    rows = [(i, text(i, 12, 0), "en", "site", "x") for i in range(40)]
    rows += [(50, text(50, 12, 1), "en", "site", "x"), (51, text(51, 25, 24), "en", "site", "x")]
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.pop(51) == (True, False)
    assert set(got.values()) == {(False, True)}
    measured = quality_verdicts(spark.createDataFrame(rows[:41] + [(52, "\n".join(
        [line(52, i) for i in range(8)] + ["a b"] * 9), "en", "site", "x")], SCHEMA))
    assert [r.doc_id for r in measured.where("not kept").collect()] == [52]


def test_the_core_is_about_as_tight_as_the_best_of_many_random_starts(spark):
    rng = np.random.default_rng(5)
    size, floors = len(NAMES), np.diag(np.square(FLOORS))
    points = np.concatenate([rng.normal(0, 1, (150, size)) @ rng.normal(0, 1, (size, size)), rng.normal(6, 0.5, (45, size))])
    df = spark.createDataFrame([("en", None, *map(float, p)) for p in points],
                               "lang string, source string, " + ", ".join(f"{n} double" for n in NAMES))
    centre = group_centres(df).first()
    got = np.prod([centre[f"chol_{i}{i}"] for i in range(size)]) ** 2

    def settled(chosen):
        for _ in range(30):
            mean, spread = chosen.mean(axis=0), np.cov(chosen.T, bias=True) * CONSISTENCY + floors
            away = np.einsum("ij,jk,ik->i", points - mean, np.linalg.inv(spread), points - mean)
            chosen = points[np.argsort(away)[:int(np.ceil(CORE * len(points)))]]
        return np.linalg.det(np.cov(chosen.T, bias=True) * CONSISTENCY + floors)
    best = min(settled(points[rng.choice(len(points), 6, replace=False)]) for _ in range(60))
    assert got <= 1.25 * best
