"""The toxicity classifier, on texts made up for the test."""

import random
from itertools import combinations

import numpy as np
import pytest

from factorlane.llm import toxicity

CALM = "the river runs past old houses and a quiet garden where people read books in the evening sun".split()


def made_up(n, seed, insults):
    """Texts of calm words; every third one is toxic and has some of ``insults`` among them."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        sentences = [[rng.choice(CALM) for _ in range(rng.randint(4, 9))] for _ in range(rng.randint(2, 6))]
        if i % 3 == 0:
            for _ in range(2):
                rng.choice(sentences).insert(1, rng.choice(insults))
        rows.append((i, " ".join(" ".join(s) + "." for s in sentences), int(i % 3 == 0)))
    return rows


def test_kernel_is_the_sum_over_shared_subsequences():
    def weights(text):
        found = {}
        for start in range(len(text)):
            for inner in combinations(range(1, toxicity.LENGTH + toxicity.MAX_GAP), toxicity.LENGTH - 1):
                if start + inner[-1] < len(text):
                    key = text[start] + "".join(text[start + i] for i in inner)
                    found[key] = found.get(key, 0) + toxicity.DECAY ** (inner[-1] - toxicity.LENGTH + 1)
        return found

    words, texts = ["idiot", "garden"], ["what an idxiot", "gardens", "calm"]
    kernel = toxicity.Kernel.of_words(words)
    codes, sentence, text = toxicity.letters(texts)
    got = kernel.similarity(codes, sentence, len(text))
    for i, t in enumerate(texts):
        for j, w in enumerate(words):
            a, b = weights(f" {t}"), weights(f" {w} ")
            # Repeats of a subsequence in one word don't occur here, so the norm is a plain sum of squares.
            want = sum(v * b.get(k, 0) for k, v in a.items()) / np.sqrt(sum(v * v for v in b.values())) / np.sqrt(len(t) + 2)
            assert got[i, j] == pytest.approx(want)


def test_folded_weights_give_the_same_values_as_the_landmarks():
    kernel = toxicity.Kernel.of_words(["idiot", "garden", "river"])
    codes, sentence, text = toxicity.letters(["An idiot in the garden. The river!", "", None])
    by_landmark = np.array([2.0, -1.0, 0.5])
    direct = kernel.similarity(codes, sentence, len(text)) @ by_landmark
    folded = toxicity.sentence_values(kernel.fold(by_landmark), codes, sentence, len(text))
    assert folded == pytest.approx(direct, abs=1e-5)


def test_held_out_texts_and_disguised_insults(spark):
    rows = made_up(240, 1, ["idiot", "worthless", "scum"])
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    for insults in (["idiot", "worthless", "scum"], ["idxiot", "wor.thl.ess", "IDIOT!"]):
        fresh = made_up(200, 2, insults)
        right = (model.scores([r[1] for r in fresh]) >= toxicity.MIN_SCORE) == np.array([r[2] for r in fresh])
        assert right.mean() >= 0.95


def test_odd_rows(spark):
    rows = made_up(60, 3, ["idiot"]) + [(100, None, 0), (101, "", 1), (102, "x" * 100_000, 0), (102, "x", 0)]
    docs = spark.createDataFrame([(*r[:2], 9.5) for r in rows], "doc_id long, text string, toxic double")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None), (6, 7)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels)
    assert scored.columns == ["doc_id", "text", "toxic", "toxicity"]
    out = scored.collect()
    assert len(out) == len(rows) and all(0 <= r["toxicity"] <= 1 and r["toxic"] == 9.5 for r in out)
    assert toxicity.score_toxicity(docs.limit(0), labels).collect() == []
    one_class = toxicity.score_toxicity(docs, labels.where("toxic = 0"))
    assert {r["toxicity"] for r in one_class.collect()} == {0.0}
