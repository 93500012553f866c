"""Line dedup on small made-up texts."""

import random

from sessionlake.llm.line_dedup import without_repeated_lines

SCHEMA = "doc_id long, text string, version string, gone long"
PASSAGE = " ".join(f"word{i}" for i in range(60))


def cleaned(spark, rows):
    out = without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "version", "gone", "n_lines_removed"]
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_later_passages_go_and_the_rest_stays(spark):
    rows = [(1, "a\nb\nc\nd\n", "", 1), (2, "x\n\na\nb\n \nc\nd\ny", "", 1), (3, "b\nc\nz", "", 1), (4, "a\nb", "", 1),
            (5, f"one\n{PASSAGE}\ntwo", "", 1), (6, f"{PASSAGE}\nthree  four", "", 1)]
    # Of the long line, the last piece of 12 words shares its window with the two before it.
    assert cleaned(spark, rows) == [(1, "a\nb\nc\nd\n"), (2, "x\n\n \ny"), (3, "b\nc\nz"), (4, "a\nb"),
                                    (5, f"one\n{PASSAGE}\ntwo"), (6, "three  four")]


def plainly_cleaned(rows):
    """Every window of three lines in order of doc_id; what was seen before goes, but for its own first lines."""
    first, out = {}, []
    for doc, text in sorted(rows):
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for at in zip(full, full[1:], full[2:]):
            seen_in, seen_at = first.setdefault(tuple(lines[i] for i in at), (doc, at))
            if (seen_in, seen_at) != (doc, at):
                gone |= set(at) - (set(seen_at) if seen_in == doc else set())
        ends = ["\n"] * (len(lines) - 1) + [""]
        out.append((doc, "".join(line + end for i, (line, end) in enumerate(zip(lines, ends)) if i not in gone)))
    return sorted(out, key=str)


def test_equals_a_plain_search(spark):
    rng = random.Random(6)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c", "d e", "f", "g", "h", ""], k=rng.randrange(1, 14))))
            for i in range(150)] + [(150, "a\nb\na\nb\na\nb\na"), (151, "z\ny\nz\ny\nz\ny\nz")]
    got = cleaned(spark, [(i, t, "", 1) for i, t in rows])
    assert got == plainly_cleaned(rows)
    assert dict(got)[151] == "z\ny\nz\n"


def test_its_own_result_can_be_cleaned_again(spark):
    once = without_repeated_lines(spark.createDataFrame([(1, "a\nb\nc", "", 1), (2, "a\nb\nc\nd", "", 1)], SCHEMA))
    twice = without_repeated_lines(once)
    assert twice.columns == once.columns
    assert sorted((r.doc_id, r.text, r.n_lines_removed) for r in twice.collect()) == [(1, "a\nb\nc", 0), (2, "d", 0)]


def test_odd_rows(spark):
    long = "\n".join(f"line {i}" for i in range(20_000))
    rows = [(None, None, None, None), (7, "", None, 1), (8, long, "", 1), (9, long, "", 1), (None, long, "", 2),
            (10, "q\n" * 6, "", 1), (3, "m\nn\no", "", 1), (3, "m\nn\no", "", 1)]
    got = cleaned(spark, rows)
    # Nulls order first, so the row without an id is the first occurrence.
    assert got == sorted([(None, None), (7, ""), (8, ""), (9, ""), (None, long), (10, "q\n" * 3), (3, "m\nn\no"),
                          (3, "m\nn\no")], key=str)
    assert cleaned(spark, []) == []


def test_most_of_a_passage_inside_a_line_goes_whatever_follows_it(spark):
    filler = lambda doc, n: " ".join(f"own{doc}x{i}" for i in range(n))
    rows = [(0, f"{filler(0, 5)} {PASSAGE} {filler('end', 9)}", "", 1)]
    rows += [(1 + n, f"{filler(1 + n, n)} {PASSAGE} {filler(f'{n}end', 20)}", "", 1) for n in range(1, 40)]
    texts = dict(cleaned(spark, rows))
    assert texts[0] == rows[0][1]
    for doc, text, *_ in rows[1:]:
        own = [w for w in text.split() if w.startswith("own")]
        assert [w for w in texts[doc].split() if w.startswith("own")] == own
        assert len(texts[doc].split()) <= len(own) + 60 - 33


def test_a_passage_inside_a_line_is_found_at_any_offset(spark):
    def line(doc, before):
        own = [f"own{doc}x{i}" for i in range(before + 20)]
        return " ".join([*own[:before], PASSAGE, *own[before:]])
    rows = [(n, line(n, n), "", 1) for n in range(40)]
    texts = dict(cleaned(spark, rows))
    assert texts[0] == rows[0][1]
    for n in range(1, 40):
        words = texts[n].split()
        assert [w for w in words if w.startswith("own")] == [f"own{n}x{i}" for i in range(n + 20)]
        # Up to one piece at each end of the passage has words of its own line and stays.
        assert len(words) - (n + 20) <= 20
