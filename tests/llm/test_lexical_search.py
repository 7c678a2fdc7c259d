"""Ranked lexical search, against scores worked out document by document."""

import math
import re
from collections import Counter

import pytest

from factorlane.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def ranked(docs, items):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in held:
            slack = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * slack))
                for t in set(terms(text))
                if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    return sorted(out)


DOCS = [
    (1, "The cat sat on the mat."), (2, "the CAT, the cat; a dog"), (3, None), (4, ""), (5, "... --- ..."),
    (6, "Größe zählt hier nicht"), (7, "größe catalogue"), (8, "cat_sat x1"), (9, "dog " * 5000),
] + [(i, "same words in every copy") for i in range(20, 35)]
ITEMS = [(1, "cat sat"), (2, "copy of the same"), (3, None), (4, "?!"), (5, "größe GRÖßE dog"), (6, "absent")]


@pytest.mark.parametrize("block_terms, cells", [(200_000, 1 << 22), (2, 16)])
def test_same_as_scoring_each_document(spark, monkeypatch, block_terms, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", cells)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = lexical_search.search_documents(docs, items)
    assert sorted(map(tuple, found.collect())) == ranked(DOCS, ITEMS)


def test_repeated_rows_missing_ids_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, "a b", 5), (2, "c", 5)], "doc_id long, text string, rank int")
    items = spark.createDataFrame([("x", "a", 1), ("x", "b", 1), (None, "c", 1)], "item_id string, text string, score int")
    found = lexical_search.search_documents(docs, items).orderBy("rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [("x", 1, 1), ("x", 2, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0))):
        assert lexical_search.search_documents(d, i).collect() == []
