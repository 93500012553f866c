"""Benchmark search against a plain count over made-up texts."""

import random
import re

from sessionlake.llm.decontamination import contained_items, without_benchmark_items


def words_of(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(words, size=5):
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def made_up():
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    template = words(8)
    items = [template + words(rng.choice([3, 20, 60])) for _ in range(30)] + [words(5), words(3), words(200)]
    docs = []
    for i in range(120):
        inside = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            inside[rng.randrange(len(inside))] = "changed"
        docs.append((i, " ".join(words(rng.randrange(300)) + inside + words(50)), 1))
    docs += [(500, " ".join(items[31]).upper() + "!", 1), (501, None, None), (None, " ".join(items[0]), 1), (502, "", 1)]
    benchmark = [(i, ", ".join(x), "n") for i, x in enumerate(items)] + [(90, ", ".join(items[3]), "n"), (91, None, "n"),
                                                                         (92, "", None), (None, "a b c d e f", None)]
    return docs + docs[:3], benchmark


def test_pairs_equal_a_plain_search(spark):
    docs, items = made_up()
    expected = set()
    for item, text, _ in items:
        size = len(words_of(text)) if len(words_of(text)) in (3, 4) else 5
        own = shingles(words_of(text), size)
        for doc, body, _ in docs:
            shared = len(own & shingles(words_of(body), size))
            if own and None not in (item, doc) and 5 * shared >= 4 * len(own):
                expected.add((doc, item, shared, len(own)))
    df = spark.createDataFrame(docs, "doc_id long, text string, shingle int")
    benchmark = spark.createDataFrame(items, "item_id long, text string, part string")
    got = contained_items(df, benchmark).collect()
    assert len(got) == len(expected) > 50
    assert set(map(tuple, got)) == expected
    kept = without_benchmark_items(df, benchmark)
    assert kept.columns == df.columns
    leaks = {d for d, *_ in expected}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(d) for d, *_ in docs if d not in leaks)


def test_short_and_equal_items(spark):
    docs = spark.createDataFrame([(1, "so: What is the capital, they ask"), (2, "what is the"), (3, "capital what"),
                                  (4, "the capital")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is the capital?"), (8, "what is the capital"), (9, "the capital")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()}
    assert found == {(1, 7), (1, 8), (4, 9)}


def test_empty_tables(spark):
    docs, items = made_up()
    df = spark.createDataFrame(docs, "doc_id long, text string, shingle int")
    benchmark = spark.createDataFrame(items, "item_id long, text string, part string")
    assert contained_items(df, benchmark.limit(0)).count() == 0
    assert contained_items(df.limit(0), benchmark).count() == 0
