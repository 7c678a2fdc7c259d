"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q, so that words q apart are equal,
that no neighbouring word extends.  Boilerplate such as a menu pasted forty times is one
long run, which can be collapsed to its first q words.

Runs are found with a suffix array over the words, enhanced by the longest common
prefixes (LCP) of neighbouring suffixes.  An LCP interval holds all suffixes that share
their first d words.  Two of its suffixes d words apart mark a square: d words that occur
twice in a row.  If the words after either half differ, the two suffixes lie in different
children of the interval.  So it is enough to try the suffixes of all children but the
largest, with a lookup in the inverse suffix array on either side.  Every square found is
then moved to the left as far as the period holds, and squares that reach the same stretch
are merged into one run with the smallest period.

The texts of a block share one suffix array.  Words of different texts get different
numbers, so nothing that texts have in common takes part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period so often at least, and has so many words.
MIN_REPEATS = 4
MIN_WORDS = 6
#: Words that share one suffix array; a longer text has its own.
BLOCK_WORDS = 1 << 17
REPETITION = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def prefix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    Equal prefixes have equal ranks; a rank is the number of suffixes with smaller prefixes.
    """
    n = len(words)
    size = np.bincount(words)
    levels = [(np.cumsum(size) - size)[words]]
    open_ = np.flatnonzero(size[words] > 1)
    while len(open_):
        rank, step = levels[-1], 1 << (len(levels) - 1)
        after = np.where(open_ + step < n, rank[np.minimum(open_ + step, n - 1)] + 1, 0)
        order = np.argsort(rank[open_] * (n + 1) + after, kind="stable")
        open_, after, old = open_[order], after[order], rank[open_[order]]
        place = np.arange(len(open_))
        new_old = np.r_[True, old[1:] != old[:-1]]
        new = new_old | np.r_[True, after[1:] != after[:-1]]
        head = np.maximum.accumulate(np.where(new, place, 0))
        rank = rank.copy()
        rank[open_] = old + head - np.maximum.accumulate(np.where(new_old, place, 0))
        levels.append(rank)
        open_ = open_[~(new & np.r_[new[1:], True])]
    return levels


def common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, direction: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal (direction 1), or how many before them (-1)."""
    n, length = len(levels[0]), np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        shift = length if direction == 1 else -length - (1 << level)
        x, y = a + shift, b + shift
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        equal = levels[level][np.where(inside, x, 0)] == levels[level][np.where(inside, y, 0)]
        length += (inside & equal).astype(np.int64) << level
    return length


def _first_below(lcp: np.ndarray, at: np.ndarray, direction: int, or_equal: bool) -> np.ndarray:
    """Nearest place on one side of each ``at`` whose value is smaller (or equal, if asked)."""
    link = np.arange(len(lcp)) + direction
    while len(at):
        beyond = lcp[link[at]]
        at = at[beyond > lcp[at] if or_equal else beyond >= lcp[at]]
        link[at] = link[link[at]]
    return link


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(start, half length) of all squares whose halves are followed by different words."""
    place_of = levels[-1]
    n = len(place_of)
    suffix = np.empty(n, np.int64)
    suffix[place_of] = np.arange(n)
    # lcp[k] is shared by the suffixes at k - 1 and k; an end mark closes either side.
    lcp = np.zeros(n + 1, np.int64)
    lcp[0] = lcp[n] = -1
    near = np.flatnonzero(levels[0][suffix[1:]] == levels[0][suffix[:-1]]) + 1
    lcp[near] = common_length(levels, suffix[near - 1], suffix[near], 1)

    previous = _first_below(lcp, near, -1, or_equal=True)[near]
    low = _first_below(lcp, near, -1, or_equal=False)[near]
    high = _first_below(lcp, near, 1, or_equal=False)[near]
    depth = lcp[near]
    closes = np.ones(n + 1, bool)
    closes[previous[lcp[previous] == depth]] = False
    closes = closes[near]
    # Children of an interval end before each place that has its depth; one more follows the last.
    begin = np.r_[previous, near[closes]]
    size = np.r_[near, high[closes]] - begin
    low, high, depth = (np.r_[x, x[closes]] for x in (low, high, depth))
    order = np.lexsort((size, high, low))
    interval = np.stack([low[order], high[order]])
    smaller = order[np.r_[(interval[:, 1:] == interval[:, :-1]).all(axis=0), False][: len(order)]]

    size = size[smaller]
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    low, high, depth, begin = (np.repeat(x[smaller], size) for x in (low, high, depth, begin))
    start = suffix[begin + within]
    found = []
    for first, other in ((start, start + depth), (start - depth, start - depth)):
        inside = np.flatnonzero((other >= 0) & (other < n))
        place = place_of[other[inside]]
        hit = inside[(place >= low[inside]) & (place < high[inside])]
        found.append((first[hit], depth[hit]))
    start, half = (np.concatenate(x) for x in zip(*found))
    end = start + 2 * half
    branching = (end >= n) | (levels[0][start + half] != levels[0][np.minimum(end, n - 1)])
    return start[branching], half[branching]


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs of at least two periods, by start and period.

    ``words`` holds one number per word, from 0 on; equal words have equal numbers.
    """
    if not len(words):
        return np.zeros((0, 3), np.int64)
    levels = prefix_ranks(words)
    start, period = branching_squares(levels)
    end = start + 2 * period
    start = start - common_length(levels, start, start + period, -1)
    order = np.lexsort((period, end, start))
    runs = np.stack([start, end, period], axis=1)[order]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def describe_repetition(texts: list[str | None]) -> list[tuple[int, list[dict], str]]:
    """Number of words, long runs and collapsed form of each text, found in one suffix array."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    numbers: list[int] = []
    next_number = count()
    for words in split:
        number = dict(zip(dict.fromkeys(words), next_number))
        numbers.extend(map(number.__getitem__, words))
    runs = find_runs(np.array(numbers, np.int64))
    length = runs[:, 1] - runs[:, 0]
    runs = runs[(length >= MIN_WORDS) & (length >= MIN_REPEATS * runs[:, 2])]

    offset = np.cumsum([0] + [len(words) for words in split])
    first = np.searchsorted(runs[:, 0], offset)
    out = []
    for i, words in enumerate(split):
        own, kept = [], words
        if first[i] < first[i + 1]:
            inside = runs[first[i] : first[i + 1]] - np.array([offset[i], offset[i], 0])
            own = [{"start": s, "length": e - s, "period": p} for s, e, p in inside.tolist()]
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, inside[:, 0] + inside[:, 2], 1)
            np.add.at(covered, inside[:, 1], -1)
            kept = [w for w, c in zip(words, np.cumsum(covered)) if not c]
        out.append((len(words), own, b" ".join(kept).decode("utf-8", "surrogatepass")))
    return out


def _blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in runs of about ``BLOCK_WORDS`` words, taken as six characters each."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text or "") > 6 * BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text or "")
    if block:
        yield block


def find_repetition(docs: DataFrame) -> DataFrame:
    """``docs`` with one more column, ``repetition``, telling which words repeat periodically.

    Words are what white space parts.  Fields of ``repetition``: ``n_words``; ``runs``, all
    runs of at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods, each with the number of
    its first word, its length and its period, by start and period; ``collapsed``, the text
    without the words that lie in a run after its first period, joined by single spaces.

    Rows and other columns of ``docs`` come back as they are (a column named ``repetition`` is
    replaced).  NULL and empty texts have no words, no runs and an empty collapsed text.
    """

    @F.pandas_udf(REPETITION)
    def repetition(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [row for block in _blocks(texts) for row in describe_repetition(block)]
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return docs.withColumn("repetition", repetition("text"))
