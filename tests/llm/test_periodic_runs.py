"""Periodic runs, against a search that tries every period at every place."""

import random

import numpy as np

from factorlane.llm import periodic_runs


def all_runs(words):
    """(start, end, smallest period) of all runs of two periods and more."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        equal = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((s, e, p) for (s, e), p in found.items())


def test_runs_of_random_words():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 40))]
        if words and rng.random() < 0.5:
            words = (words[: rng.randint(1, 6)] * 12)[: len(words)]
        assert sorted(map(tuple, periodic_runs.find_runs(np.array(words, np.int64)).tolist())) == all_runs(words)


def test_one_word_many_times_is_one_run():
    assert periodic_runs.find_runs(np.zeros(50_000, np.int64)).tolist() == [[0, 50_000, 1]]


def test_texts_of_a_block_do_not_mix():
    texts = ["a b a b", "a b a b a b a b", None, "", " \n ", "x x x x x x", "a b a b"]
    found = periodic_runs.describe_repetition(texts)
    assert [r[0] for r in found] == [4, 8, 0, 0, 0, 6, 4]
    assert found[1][1:] == ([{"start": 0, "length": 8, "period": 2}], "a b")
    assert found[5][1:] == ([{"start": 0, "length": 6, "period": 1}], "x")
    assert all(r[1] == [] for i, r in enumerate(found) if i not in (1, 5))


def test_columns_rows_and_odd_texts(spark):
    rows = [(1, "menu home menu home menu home menu home end", 7.0), (1, None, 7.0), (2, "", 8.0), (2, "", 8.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repetition double")
    out = periodic_runs.find_repetition(docs).orderBy("doc_id", "text").collect()
    assert out[0]["text"] is None and out[0]["repetition"]["runs"] == []
    assert out[1]["repetition"]["collapsed"] == "menu home end"
    assert [r["repetition"]["n_words"] for r in out] == [0, 9, 0, 0]
    assert periodic_runs.find_repetition(docs.limit(0)).collect() == []


def test_long_text_and_small_blocks_give_the_same(monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 300))) for _ in range(40)]
    whole = periodic_runs.describe_repetition(texts)
    monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", 20)
    parts = [r for block in periodic_runs._blocks(texts) for r in periodic_runs.describe_repetition(block)]
    assert parts == whole
