"""Benchmark decontamination: which words of a document repeat benchmark passages.

A benchmark item is cut into windows of 13 consecutive words; an item with fewer
words is one window.  Documents are searched for all windows at once with the
Wu-Manber method, taking words as the alphabet: a shift table says how far the
search may jump when it sees a given block of words, a bucket per closing block
names the few windows that can end there, and a direct comparison confirms each
occurrence.  Text that shares no block with a benchmark is crossed in jumps of
eleven words.

Search tables are broadcast, so their size is bounded: items are taken in blocks of
at most ``BLOCK_WORDS`` words, and every block searches every document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Benchmark words one broadcast search table is built from, at most one item more.
BLOCK_WORDS = 200_000
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
_LOWER_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
FOUND = "n_words long, spans array<struct<start: int, end: int>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased; NULL has none."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER_WORDS).split() if text else []


class WindowSearch:
    """Finds occurrences of windows that all have the same number of words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(3, length)
        self.shift: dict[tuple, int] = {}
        self.closing: dict[tuple, dict[tuple, set]] = defaultdict(dict)

    def add(self, window: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block, to_end = window[end - self.block : end], self.length - end
            self.shift[block] = min(to_end, self.shift.get(block, to_end))
        self.closing[window[-self.block :]].setdefault(window, set()).add(item)

    def occurrences(self, text: list[bytes]) -> Iterator[tuple[int, set]]:
        """(start, items) of every place where a window occurs."""
        shift, block, length = self.shift.get, self.block, self.length
        jump, end = length - block + 1, length
        while end <= len(text):
            seen = tuple(text[end - block : end])
            step = shift(seen, jump)
            if not step:
                candidate = tuple(text[end - length : end])
                if items := self.closing[seen].get(candidate):
                    yield end - length, items
                step = 1
            end += step


def build_searches(items: list[tuple[str | None, list[bytes]]]) -> list[WindowSearch]:
    """One search per window length that the items have."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        length = min(WINDOW, len(text))
        search = searches.setdefault(length, WindowSearch(length))
        for start in range(len(text) - length + 1):
            search.add(tuple(text[start : start + length]), item)
    return list(searches.values())


def _item_blocks(benchmark: DataFrame) -> Iterator[list]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if text := words(row["text"]):
            block.append((row["item_id"], text))
            size += len(text)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _find(searches, text: str | None, before) -> tuple[int, list, list]:
    """Hit spans and items of one text, joined with those that earlier blocks found."""
    doc = words(text)
    spans = [(s["start"], s["end"]) for s in before["spans"]] if before else []
    items = set(before["items"]) if before else set()
    for search in searches:
        for start, found in search.occurrences(doc):
            spans.append((start, start + search.length))
            items |= found
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return len(doc), [{"start": s, "end": e} for s, e in merged], sorted(i for i in items if i is not None)


def find_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with one more column, ``overlap``, telling where benchmark windows occur.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``; rows and
    other columns of ``docs`` come back as they are (a column named ``overlap`` is
    replaced).  Fields of ``overlap``: ``n_words``; ``spans``, the disjoint word ranges
    ``[start, end)`` that lie in occurrences; ``n_hit``, the words in them; ``items``, the
    ids of the items that occur, sorted as strings; ``contaminated``, whether at least
    one word in twenty is hit.

    NULL and empty texts have no words and no hits.  An item without words matches
    nothing; one without an id counts for hits but is not named.  Repeated items and
    items of the same id count once.  With an empty benchmark nothing is hit.
    """
    found: Column | None = None
    text = F.col("text")
    for block in _item_blocks(benchmark):
        tables = docs.sparkSession.sparkContext.broadcast(build_searches(block))
        if found is None:
            found = _first_block(tables)(text)
        else:
            found = _next_block(tables)(text, found)
    hit = F.col("overlap")
    n_hit = F.aggregate(hit["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.withColumn("overlap", found).withColumn(
        "overlap",
        F.struct(
            hit["n_words"].alias("n_words"),
            hit["spans"].alias("spans"),
            n_hit.alias("n_hit"),
            hit["items"].alias("items"),
            ((n_hit > 0) & (20 * n_hit >= hit["n_words"])).alias("contaminated"),
        ),
    )


def _first_block(tables):
    @F.pandas_udf(FOUND)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([_find(tables.value, t, None) for t in batch], columns=["n_words", "spans", "items"])

    return search


def _next_block(tables):
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            rows = [_find(tables.value, t, b) for t, b in zip(texts, before.to_dict("records"))]
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search
