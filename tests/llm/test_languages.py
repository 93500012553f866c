"""Language identification: all segmentations by hand, and accuracy on held-out texts."""

import os
import random

import numpy as np
import pytest

from sessionlake.llm.languages import (
    Segmentations, learned_languages, predicted_languages, vocabulary_pieces,
)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = {
    "de": "der die und nicht ist das ein zu haben werden können straße wir über schnell morgen wieder heute große",
    "en": "the and not is that a to have will could street we over quickly tomorrow again today large people",
    "fr": "le la et ne pas est que un avoir être pouvoir rue nous sur vite demain encore aujourd'hui grande où",
}


def every_way(word: bytes, chance: dict[bytes, float]) -> float:
    return 1.0 if not word else sum(chance[word[:i]] * every_way(word[i:], chance)
                                    for i in range(1, len(word) + 1) if word[:i] in chance)


def test_scores_and_counts_equal_all_segmentations():
    pieces = vocabulary_pieces(PATH)
    chances = np.random.default_rng(2).random((len(pieces.pieces), 2)) / 1000
    words = ["the", "straße", "a", "information", "жук", "ét"]
    found = Segmentations(pieces, words)
    scores = found.log_scores(chances)
    for lang in (0, 1):
        chance = dict(zip(pieces.pieces, chances[:, lang]))
        assert np.allclose(scores[:, lang], [np.log(every_way(f" {w}".encode(), chance)) for w in words])
    # Moving one piece's chance moves the words' scores by its expected count.
    times = np.array([1, 2, 3, 4, 5, 6])
    counts = found.piece_counts(chances[:, :1], times)
    piece = pieces.pieces.index(b"at")
    more = chances[:, :1].copy()
    more[piece] *= 1 + 1e-6
    slope = ((found.log_scores(more) - found.log_scores(chances[:, :1]))[:, 0] * times).sum() / 1e-6
    assert counts[piece] == pytest.approx(slope, rel=1e-3) and counts[piece] > 0


def test_long_words_are_scored_whole():
    pieces = vocabulary_pieces(PATH)
    chances = np.full((len(pieces.pieces), 1), 1e-9)
    one, long = Segmentations(pieces, ["ab" * 15, "ab" * 5000]).log_scores(chances)[:, 0]
    assert np.isfinite([one, long]).all() and long < 200 * one


def made_texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(sorted(WORDS))
        yield i, " ".join(rng.choices(WORDS[lang].split(), k=rng.choice([3, 8, 60]))).capitalize() + ".", lang


def test_held_out_texts_get_their_language(spark):
    schema = "doc_id long, text string, lang string"
    labelled = [*made_texts(300, 1), (1, None, "de"), (2, "the", None), (3, "", "xx")]
    learned = learned_languages(spark.createDataFrame(labelled, schema), PATH)
    assert set(learned) == set(WORDS)
    held = list(made_texts(400, 2))
    odd = [(900, None, None), (901, "", "en"), (902, "12 + 3 = ?!", "en"), (None, "the people", None),
           (903, "people " * 200_000, "en")]
    got = predicted_languages(spark.createDataFrame(held + odd, schema), learned, PATH).collect()
    found = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert len(got) == 405 and all(0 <= s <= 1 for _, s in found.values())
    assert [found[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[None][0] == found[903][0] == "en"
    right = sum(found[i][0] == lang for i, _, lang in held)
    assert right >= 0.97 * len(held)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "the", "en")], "doc_id long, text string, lang string")
    assert learned_languages(docs.limit(0), PATH) == {}
    assert [r.lang_pred for r in predicted_languages(docs, {}, PATH).collect()] == ["und"]
    assert predicted_languages(docs.limit(0), {}, PATH).count() == 0
