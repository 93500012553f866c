"""Licence phrases and notices in small texts."""

import re

import pytest

from sessionlake.llm.licenses import LEAST_SCORE, NOTICES, PHRASES, license_labels


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, phrase, _ in PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_and_labels(spark):
    texts = ["Released under the MIT License. Under the mit-license", "x Apache License, Version 2.0. CC BY-NC CC BY-NC 4.0",
             "This work is licensed under the GNU General Public License, version 3.", None, "", "mit license apache",
             "under the mİt license", "cc by by nc nc cc by nc", "under " * 50_000 + "the mit license",
             "Permission is hereby granted, free of charge, to any person obtaining a copy", "é\x00the mit"]
    rows = [(i, t, ["w"]) for i, t in enumerate(texts)] + [(None, "cc by nc", None)] * 2
    got = license_labels(spark.createDataFrame(rows, "doc_id long, text string, words array<string>")).collect()
    values = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=str)
    assert values == sorted(((i, *plain(t)) for i, t, _ in rows), key=str)
    labels = {r.doc_id: r.labels for r in got}
    assert (labels[1], labels[2], labels[5], labels[9]) == ("apache-2,cc-by-nc", "gpl-3", "", "mit")
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in got)
    assert license_labels(spark.createDataFrame(rows, "doc_id long, text string, words array<string>").limit(0)).count() == 0


def plainly_labelled(text):
    """Every notice tried at every place."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    padded, found = [None] * 60 + words + [None] * 60, set()
    for label, notice, phrase in PHRASES + NOTICES:
        notice, key, at = notice.split(), phrase.split(), notice[:notice.index(phrase)].count(" ")
        for i in range(len(padded) - 60):
            if padded[i + at:i + at + len(key)] == key and sum(
                    a == b for a, b in zip(notice, padded[i:])) >= LEAST_SCORE * len(notice):
                found.add(label)
    return ",".join(sorted(found))


def test_notices_equal_a_search_at_every_place(spark):
    header = """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version."""
    texts = [header, header.replace("version 3", "version 2"), header.replace("GNU General", "GNU Lesser General"),
             " ".join(header.split()[14:30]), header.replace("published", "printed")]
    texts += [notice for _, notice, _ in NOTICES] + [notice[len(notice) // 2:] for _, notice, _ in NOTICES]
    texts += [f"own words {phrase} and more" for _, _, phrase in NOTICES]
    got = license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = [r.labels for r in sorted(got)]
    assert labels == [plainly_labelled(t) for t in texts]
    assert labels[:3] == ["gpl-3", "gpl-2", "lgpl"]


def test_own_notices(spark):
    own = [("house", "Free for use inside the House of Examples, Ltd.", "House of Examples")]
    df = spark.createDataFrame([(1, "free for use inside the house of examples"), (2, "Eclipse Public License 2.0")],
                               "doc_id long, text string")
    assert [r.labels for r in sorted(license_labels(df, own).collect())] == ["house", ""]
    assert [r.labels for r in license_labels(df, []).collect()] == ["", ""]
    with pytest.raises(ValueError, match="key phrase"):
        license_labels(df, [("x", "some words", "other words")])
