"""Secret spans in texts with credentials made up for the test."""

import hashlib
import random
import re

from sessionlake.llm.secrets import labelled_credentials, secret_spans

PATTERNS = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                                  re.I | re.A), lambda m: len(m[2]) >= 12),
            ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
            ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16)]


def plain(text):
    found = [(m.start(), k, m.end()) for k, (_, p, ok) in enumerate(PATTERNS) for m in p.finditer(text or "") if ok(m)]
    return [f"{PATTERNS[k][0]}:{start}:{end}" for start, k, end in sorted(found)]


def test_known_and_learned_spans(spark):
    rng = random.Random(4)
    value = lambda letters, n: "".join(rng.choices(letters, k=n))
    texts = [f"é and token = \"{value('0123456789abcdef', 40)}\" AKIA{value('ABCDEFGHIJ0123456789', 16)} end" for _ in range(200)]
    texts += [None, "", "token: secret = abcdefghijklmnop", "PASSWORD='abc.def+ghi=jk' api_key:x", "AKIAxAKIA123",
              "paſſword=abcdefghijklmnop", "plain words only " * 5000, "x" * 30 + "1"]
    hidden = value("0123456789ABCDEF", 20) + value("0123456789abcdef", 12)
    texts.append(f"see {value('ABCDEFGHIJ0123456789', 20)} now")
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, hidden, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = secret_spans(df, labelled_credentials(df)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc, text, _ in rows:
        base, row = plain(text), by_id[doc]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(k) for s in base) for k, *_ in PATTERNS)
        assert set(base) <= set(row.spans.split(",")) or not base
    assert by_id[206].spans == "" and by_id[207].spans == ""


def test_no_labels(spark):
    df = spark.createDataFrame([(1, "nothing here")], "doc_id long, text string")
    assert secret_spans(df, labelled_credentials(df)).first().spans == ""
    assert secret_spans(df.limit(0), labelled_credentials(df.limit(0))).count() == 0


def test_held_out_credentials_of_learned_formats_are_found(spark):
    """All credentials are made up for the test."""
    rng = random.Random(12)
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    value = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    formats = [lambda: "zk_live_" + value(letters + letters.upper() + digits, 24), lambda: value(letters + digits, 20),
               lambda: "qhp-" + value(letters.upper() + digits, 16), lambda: value(letters + letters.upper(), 14)]
    syllables = ["con", "ter", "in", "ment", "al", "pro", "de", "sta", "tion", "re", "ver", "ly", "un", "per", "ing"]
    word = lambda n: rng.choice((str, str, str, str.title, str.upper))("".join(rng.choices(syllables, k=n)))
    words = lambda: " ".join(word(rng.choice((1, 2, 3, 3, 6))) for _ in range(60))
    texts = [f"{words()} token={rng.choice(formats)()} {words()}" for _ in range(400)]
    hidden = [rng.choice(formats)() for _ in range(60)]
    texts += [f"{words()} {h} {words()}" for h in hidden] + [words() for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_spans(df, labelled_credentials(df)).collect()}
    hits = [f"format:{texts[400 + i].index(h)}:{texts[400 + i].index(h) + len(h)}" in found[400 + i].split(",")
            for i, h in enumerate(hidden)]
    assert sum(hits) >= 54
    assert sum(s.count("format:") for s in found.values()) == sum(hits)
