"""Licence notices in texts, by a positional index of their rarest words.

Every notice is looked up by the two words of its key phrase that fewest notices
have.  Where both stand at the right distance, the key phrase is verified word
for word and the rest of the notice gives the score.  The notices are those that
files and texts usually carry; others can be given.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Label, notice as lower-case words, and the key phrase that must stand in it.
PHRASES = [
    ("mit", "under the mit license", "under the mit license"),
    ("apache-2", "apache license version 2", "apache license version 2"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
]
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "licensed under the mit license", "mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0 international"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("gpl-2", "you can redistribute it and or modify it under the terms of the gnu general public license as published "
              "by the free software foundation either version 2 of the license or at your option any later version",
     "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license as published "
              "by the free software foundation either version 3 of the license or at your option any later version",
     "gnu general public license as published by the free software foundation either version 3"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
             "published by the free software foundation", "gnu lesser general public license as published by"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as "
             "published by the free software foundation", "gnu affero general public license as published by"),
    ("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", "permission to use copy modify and or distribute this software"),
    ("bsl-1", "distributed under the boost software license version 1 0", "boost software license version 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike 4 0 international"),
    ("cc0", "creative commons cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
]
LEAST_SCORE = 0.6
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWERED = str.maketrans(UPPER, LOWER)


class _Notice(NamedTuple):
    label: str
    words: list[str]
    key: list[str]                   # its key phrase
    at: int                          # where the key phrase starts
    anchors: list[tuple[str, int]]   # the key phrase's two rarest words and their places, the rarest first


def _indexed(notices: list[tuple[str, str, str]]) -> list[_Notice]:
    """The notices with their anchors; a word is rare if few of the notices have it."""
    split = [(label, *([w for w in re.split(NOT_WORD, t.translate(LOWERED)) if w] for t in texts))
             for label, *texts in notices]
    frequency, found = Counter(w for _, words, _ in split for w in set(words)), []
    for label, words, key in split:
        at = next((i for i in range(len(words)) if key and words[i:i + len(key)] == key), None)
        if at is None:
            raise ValueError(f"the key phrase {' '.join(key)!r} doesn't stand in its notice ({label})")
        rarest = sorted(range(at, at + len(key)), key=lambda i: (frequency[words[i]], -len(words[i]), i))
        found.append(_Notice(label, words, key, at, [(words[i], i) for i in rarest[:2]]))
    return found


def _matches(notice: _Notice) -> Column:
    """Array of (label, start, score) of a notice, from the columns words and hits."""

    def starts(anchor: str, place: int) -> Column:
        return F.transform(F.filter("hits", lambda x: x["word"] == anchor), lambda x: x["at"] - place)

    def found(start: Column) -> Column:
        in_place = lambda words, first: F.size(F.filter(
            F.array(*map(F.lit, words)), lambda w, i: F.get("words", start + first + i) == w))
        exact = in_place(notice.key, notice.at) == len(notice.key)
        return F.struct(F.lit(notice.label).alias("label"), start.alias("start"), F.when(
            exact, in_place(notice.words, 0) / len(notice.words)).otherwise(0.0).alias("score"))

    both = [starts(*a) for a in notice.anchors]
    return F.filter(F.transform(F.array_intersect(both[0], both[-1]), found), lambda m: m["score"] >= LEAST_SCORE)


def license_labels(documents: DataFrame, notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """Words, base phrases and licence labels of every row of ``documents``.

    ``notices`` are labels, texts and the key phrase of each that must stand
    word for word.  A null text has no words.  ``score`` is the largest share of
    a found notice's words that stand in place, 0 without any.
    """
    indexed = _indexed(PHRASES + notices)
    base_notices, more_notices = indexed[:len(PHRASES)], indexed[len(PHRASES):]
    anchors, rarest = (sorted({w for n in indexed for w, _ in n.anchors[:k]}) for k in (2, 1))
    lowered = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), UPPER, LOWER)
    rows = documents.select("doc_id", F.array_remove(F.split(lowered, NOT_WORD), "").alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda x: x["word"].isin(anchors))
    # Most texts have no notice's rarest word and skip the search for places.
    rows = rows.select("doc_id", "words", F.when(
        F.arrays_overlap("words", F.array(*map(F.lit, rarest))), places).alias("hits"))
    none = F.array().cast("array<struct<label:string,start:int,score:double>>")
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"),
                       F.concat(*map(_matches, base_notices)).alias("base"),
                       F.concat(none, *map(_matches, more_notices)).alias("more"))
    base, more = F.coalesce("base", none), F.coalesce("more", none)
    rows = rows.select("doc_id", "n_words", base.alias("base"), F.concat(base, more).alias("all"))
    names = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda m: m["label"]))), ",")
    start = F.transform("base", lambda m: m["start"])
    return rows.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(start).cast("long").alias("first_word"), F.array_max(start).cast("long").alias("last_word"),
        names("base").alias("base_labels"), names("all").alias("labels"),
        F.coalesce(F.array_max(F.transform("all", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return license_labels(spark.read.parquet(f"{data_dir}/documents.parquet"))
