"""Ranked lexical search: the best documents for every item, without an index of the documents.

Scores are BM25 in whole numbers: a term counts more the fewer documents hold it, and each
further occurrence adds less, the sooner so the shorter the document.

The terms of all items form one Aho-Corasick automaton, each guarded by a space on both
sides so that it matches whole terms only.  One scan of the texts writes how often each
document holds each term, in the shared folder; term and document totals are counted from
that.  A second pass scores every document against every item and keeps the best of each
task, of which Spark then takes the best of all.

The automaton is broadcast, so its size is bounded: items are dealt to blocks of about
``BLOCK_TERMS`` terms, and each block scans all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlane.session import run_dir

#: Documents returned for each item.
BEST = 10
#: Item terms, repeats in different items included, that one automaton is built from.
BLOCK_TERMS = 200_000
#: Scores worked out in one step.
BLOCK_CELLS = 1 << 22
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def split_terms(text: str | None) -> list[str]:
    """The terms of a text, A-Z lower-cased, with one character per byte of UTF-8."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()
    return [term.decode("latin-1") for term in found]


def guarded(text: str | None) -> tuple[str, int]:
    """A text as the automaton reads it, each term between spaces, and its number of terms."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES)
    return f" {raw.decode('latin-1')} ", len(raw.split())


class ItemTerms:
    """The distinct terms of a block of items, and which of them each item has."""

    def __init__(self, items: dict[str, set[str]]):
        self.items = sorted(items)
        self.terms = sorted(set().union(*items.values()))
        number = {term: i for i, term in enumerate(self.terms)}
        self.of_items = [sorted(number[t] for t in items[item]) for item in self.items]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found


def _item_blocks(items: DataFrame) -> Iterator[ItemTerms]:
    """All items that have terms; rows of the same item are one item."""

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list(dict.fromkeys(split_terms(t))) for t in texts])

    named = items.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item_id"), terms("text").alias("terms")
    )
    total = named.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_TERMS))
    for block in range(blocks):
        found: dict[str, set[str]] = {}
        for row in named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            found.setdefault(row["item_id"], set()).update(row["terms"])
        found = {item: terms for item, terms in found.items() if terms}
        if found:
            yield ItemTerms(found)


def count_terms(docs: DataFrame, block: ItemTerms) -> DataFrame:
    """(doc_id, n, terms, tf): number of terms of each document, and how often it holds each item term."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf("n long, terms array<int>, tf array<int>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = shared.value.automaton()
        for texts in batches:
            rows = []
            for text, n in map(guarded, texts):
                tf = Counter(number for _, number in automaton.iter(text))
                rows.append((n, list(tf), list(tf.values())))
            yield pd.DataFrame(rows, columns=["n", "terms", "tf"])

    return docs.select("doc_id", counted("text").alias("c")).select("doc_id", "c.*")


class Scorer:
    """Scores blocks of documents against all items and remembers each item's best."""

    def __init__(self, block: ItemTerms, weights: np.ndarray, n_docs: int, n_terms: int):
        self.weights, self.n_docs, self.n_terms = weights, n_docs, n_terms
        self.term_of_cell = np.concatenate([np.array(t, np.int64) for t in block.of_items])
        self.first_cell = np.cumsum([0] + [len(t) for t in block.of_items[:-1]])
        self.step = max(1, BLOCK_CELLS // max(len(self.term_of_cell), len(weights)))
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(len(block.items), np.int64)

    def add(self, doc: np.ndarray, n: np.ndarray, terms: list[np.ndarray], tf: list[np.ndarray]) -> None:
        """Take in the documents ``doc`` with ``n`` terms each."""
        for at in range(0, len(doc), self.step):
            part = slice(at, at + self.step)
            of_doc = np.repeat(np.arange(len(doc[part])), [len(t) for t in terms[part]])
            term, times = (np.concatenate(x[part]).astype(np.int64) for x in (terms, tf))
            slack = 8 * (10 + 90 * n[part] * self.n_docs // self.n_terms)
            gain = np.zeros((len(self.weights), len(doc[part])), np.int64)
            gain[term, of_doc] = self.weights[term] * (10**9 * times // (1000 * times + slack[of_doc]))
            score = np.add.reduceat(gain[self.term_of_cell], self.first_cell, axis=0)
            item, column = np.nonzero(score >= self.least[:, None])
            self._keep(item, doc[part][column], score[item, column])

    def _keep(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = (np.r_[a, b] for a, b in ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        best = rank < BEST
        self.item, self.doc, self.score = item[best], doc[best], score[best]
        last = rank == BEST - 1
        self.least[item[last]] = score[last]


def _best_of_block(docs: DataFrame, block: ItemTerms) -> DataFrame | None:
    spark = docs.sparkSession
    folder = run_dir(spark, "term-counts")
    count_terms(docs, block).write.parquet(folder)
    counts = spark.read.parquet(folder).where("n > 0")
    n_docs, n_terms = counts.agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return None
    held = np.zeros(len(block.terms))
    for term, number in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = number
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held], np.int64)
    shared = spark.sparkContext.broadcast((block, weights))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, by_term = shared.value
        scorer = Scorer(items, by_term, n_docs, n_terms)
        for rows in batches:
            if len(rows):
                scorer.add(rows["doc_id"].to_numpy(), rows["n"].to_numpy(), list(rows["terms"]), list(rows["tf"]))
        names = np.array(items.items, object)[scorer.item]
        yield pd.DataFrame({"item_id": names, "doc_id": scorer.doc, "score": scorer.score})

    matched = counts.where("doc_id is not null and size(terms) > 0")
    return matched.mapInPandas(best, "item_id string, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``BEST`` highest-scoring rows of ``docs`` for each item: item_id, rank, doc_id, score.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are not read.  ``item_id`` comes back in its own type.  Terms are
    runs of letters and digits, A-Z lower-cased; all characters beyond ASCII count as letters.
    Only documents with a score above 0 are returned, equal scores by ascending ``doc_id``.

    NULL and empty texts have no terms: such documents don't count, such items find nothing.
    Rows with the same ``item_id`` are one item, and a row without one is passed over.  Repeated
    documents are ranked one by one; those without ``doc_id`` count for the weight of terms only.
    """
    spark = docs.sparkSession
    parts = [best for block in _item_blocks(items) if (best := _best_of_block(docs, block)) is not None]
    found = reduce(DataFrame.union, parts, spark.createDataFrame([], "item_id string, doc_id long, score long"))
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(place))
        .where(F.col("rank") <= BEST)
        .select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "doc_id", "score")
    )
