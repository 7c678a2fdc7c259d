"""Stages of the corpus pipeline, each on its own and all in a row, on texts made up for the test."""

import os
import random

import pytest

import corpus_pipeline

WORDS = "river stone garden window morning letter people market summer answer village paper".split()
EXAM = " ".join(f"question{i}" for i in range(15))


def prose(seed, n=90):
    """Plain words, each with a number of its own so that no two texts are alike."""
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)} {rng.choice(WORDS)}{rng.randrange(400)}" for _ in range(n // 2))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = f"file://{tmp_path_factory.mktemp('corpus')}"
    texts = {i: prose(i) for i in range(60)}
    texts |= {i: " ".join(["$$$ BUY!! CLICK!!"] * 30) + f" {i}" for i in range(60, 80)}  # junk
    texts |= {80: texts[3], 81: prose(81) + " " + EXAM, 82: "too short", 83: None, 84: ""}
    rows = [(i, t, "clash", "clash", 9.5) for i, t in texts.items()]
    rows.append(rows[7])
    tables = {
        "documents": (rows, "doc_id long, text string, rules string, overlap string, quality_score double"),
        "labels": ([(i, int(i < 60), 0) for i in range(80)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, EXAM)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def kept_by(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all((r["rules"], r["overlap"], r["quality_score"]) == ("clash", "clash", 9.5) for r in rows)
    return sorted(r["doc_id"] for r in rows)


def test_stages_drop_what_they_should(spark, folder):
    good = set(range(60))
    kept = kept_by(spark, folder, "quality classifier")
    assert good <= set(kept) and not set(range(60, 80)) & set(kept)
    kept = kept_by(spark, folder, "quality rules")
    assert good <= set(kept) and not {*range(60, 80), 82, 83, 84} & set(kept)
    kept = kept_by(spark, folder, "near duplicates")
    assert kept.count(7) == 1 and 3 in kept and 80 not in kept and good <= set(kept)
    assert set(kept_by(spark, folder, "benchmark decontamination")) == set(range(85)) - {81}


def test_all_stages_in_a_row(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(60))
    assert all(r["ids"] for r in rows)
