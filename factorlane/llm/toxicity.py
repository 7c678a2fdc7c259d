"""Toxicity: a string-kernel classifier that still knows an insult with letters put in or left out.

Two strings are compared by the subsequences of five letters that they share.  Each
occurrence may skip up to ``MAX_GAP`` letters and counts less for every one it skips, so
"idxiot" still resembles "idiot".  Marks inside a word ("i.d.i.o.t") are passed over.

A support vector machine separates sentences of toxic documents from sentences of clean
ones.  It works in a Nyström approximation of the kernel: a sentence is described by its
similarity to a few hundred landmark words.  As the kernel is a sum over subsequences,
the trained decision function folds into one table with a weight per subsequence.
Executors receive that table only, and a text costs a few lookups a letter.

Labels belong to documents and not to sentences.  Training therefore starts with all
sentences of a toxic document as toxic ones and then keeps those that the machine finds
most so.  A small logistic model turns a document's sentence values into its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of one subsequence, how many may be skipped inside it, and what each skipped one costs.
LENGTH = 5
MAX_GAP = 1
DECAY = 0.5
#: Subsequences are told apart by so many bits of a hash.
HASH_BITS = 21
LANDMARKS = 400
#: Most labelled documents of either class that are learned from, and sentences of each.
SAMPLE = 1000
SENTENCES = 40
#: A longer stretch without a full stop or line end is cut into several sentences.
SENTENCE_CHARS = 400
#: Weight of misplaced sentences against a small norm.
COST = 100.0
#: Share of a toxic document's sentences that is taken for toxic after the first fit.
TOXIC_SHARE = 0.2
#: Characters handled in one step; a longer text has a step of its own.
BLOCK_CHARS = 1 << 19
MIN_SCORE = 0.5

_SPACE = 32
_SENTENCE_ENDS = np.array([ord(c) for c in ".!?"], dtype=np.uint32)


def _letter_table() -> np.ndarray:
    """For each character of the basic plane: itself if a letter, a space if white space, else 0."""
    chars = map(chr, range(1 << 16))
    return np.array([ord(c) if c.isalpha() else _SPACE if c.isspace() else 0 for c in chars], np.uint32)


_LETTERS = _letter_table()


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(letter codes, sentence of each letter, text of each sentence) of all texts in one row.

    Letters are lower-cased; white space counts as one more letter, all else is left out.
    A sentence starts at a line, after a full stop, question or exclamation mark that white
    space follows, and after ``SENTENCE_CHARS`` characters at the latest.  NULL counts as empty.
    """
    lines = ["\n" + (t or "").lower() for t in texts]
    sizes = np.array([len(line) for line in lines])
    raw = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(raw)) - (np.cumsum(sizes) - sizes)[text]
    codes = np.where(raw < 1 << 16, _LETTERS[np.minimum(raw, 0xFFFF)], raw)
    start = (raw == 10) | (place % SENTENCE_CHARS == 0)
    start[1:] |= np.isin(raw[:-1], _SENTENCE_ENDS) & (codes[1:] == _SPACE)
    kept = codes != 0
    return codes[kept], (np.cumsum(start) - 1)[kept], text[start]


def subsequences(codes: np.ndarray, sentence: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(places, hashes, weight) of all subsequences that lie in one sentence, by gap pattern."""
    mixed = codes * np.uint32(0x9E3779B1)
    for inner in combinations(range(1, LENGTH + MAX_GAP), LENGTH - 1):
        n = max(len(codes) - inner[-1], 0)
        key = mixed[:n].copy()
        for step in inner:
            key ^= key >> np.uint32(15)
            key *= np.uint32(0x85EBCA6B)
            key += mixed[step : step + n]
        key ^= key >> np.uint32(13)
        key *= np.uint32(0xC2B2AE35)
        inside = np.flatnonzero(sentence[:n] == sentence[inner[-1] :])
        yield inside, key[inside] >> np.uint32(32 - HASH_BITS), DECAY ** (inner[-1] - LENGTH + 1)


def sentence_values(weights: np.ndarray, codes: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    """Value of each of ``n`` sentences: its summed subsequence weights over the root of its length."""
    total = np.zeros(n)
    for places, keys, weight in subsequences(codes, sentence):
        total += weight * np.bincount(sentence[places], weights[keys], n)
    return total / np.sqrt(1 + np.bincount(sentence, minlength=n))


@dataclass
class Kernel:
    """Similarity of sentences to landmark words, as far as a few subsequences tell."""

    keys: np.ndarray
    landmark: np.ndarray
    weight: np.ndarray
    n: int

    @classmethod
    def of_words(cls, words: list[str]) -> Kernel:
        codes, sentence, text = letters([f"{w} " for w in words])
        parts = [(k, text[sentence[p]], np.full(len(k), w)) for p, k, w in subsequences(codes, sentence)]
        keys, landmark, weight = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        size = np.sqrt(np.bincount(landmark, weight**2, len(words)))
        return cls(keys[order], landmark[order], (weight / np.maximum(size[landmark], 1e-9))[order], len(words))

    def similarity(self, codes: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        """One row per sentence, one column per landmark."""
        out = np.zeros(n * self.n)
        known = np.zeros(1 << HASH_BITS, bool)
        known[self.keys] = True
        for places, keys, weight in subsequences(codes, sentence):
            hit = known[keys]
            places, keys = places[hit], keys[hit]
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
            count = high - low
            entry = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
            cell = np.repeat(sentence[places] * self.n, count) + self.landmark[entry]
            out += weight * np.bincount(cell, self.weight[entry], len(out))
        return out.reshape(n, self.n) / np.sqrt(1 + np.bincount(sentence, minlength=n))[:, None]

    def fold(self, by_landmark: np.ndarray) -> np.ndarray:
        """Weight of every subsequence in a weighted sum of similarities."""
        return np.bincount(self.keys, self.weight * by_landmark[self.landmark], 1 << HASH_BITS).astype(np.float32)


def choose_landmarks(texts: list[str | None], toxic: np.ndarray) -> list[str]:
    """Half of the landmarks are words most typical of toxic texts, half are the commonest ones."""
    seen = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        words = {"".join(filter(str.isalpha, w)) for w in (text or "").lower().split()}
        seen[int(label)].update(w for w in words if LENGTH <= len(w) + 2 <= SENTENCE_CHARS)
    n_toxic, n_clean = max(toxic.sum(), 1), max((toxic == 0).sum(), 1)
    lead = {w: np.sqrt(c / n_toxic) - np.sqrt(seen[0][w] / n_clean) for w, c in seen[1].items()}
    typical = sorted(lead, key=lambda w: (-lead[w], w))[: LANDMARKS // 2]
    common = sorted(seen[0], key=lambda w: (-seen[0][w], w))
    return typical + [w for w in common if w not in set(typical)][: LANDMARKS - len(typical)]


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias.

    Products are added up over blocks of rows, so no second copy of ``x`` is made.
    """
    width = x.shape[1] + 1
    w, ridge = np.zeros(width), np.eye(width)
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        bend, pull = ridge.copy(), np.zeros(width)
        for at in range(0, len(x), 4096):
            part = np.column_stack([x[at : at + 4096], np.ones(len(x[at : at + 4096]))])
            yi, ci = y[at : at + 4096], cost[at : at + 4096]
            ci = ci * (yi * (part @ w) < 1)
            bend += (part * ci[:, None]).T @ part
            pull += part.T @ (ci * yi)
        new = np.linalg.solve(bend, pull)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight penalty, by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-1 * np.eye(len(w))
        w = w + np.linalg.solve(bend, x.T @ (y - p) - 1e-1 * w)
    return w


def summaries(weights: np.ndarray, texts: list[str | None]) -> np.ndarray:
    """Greatest, third greatest and mean sentence value of each text, and the log of their number."""
    codes, sentence, text = letters(texts)
    values = sentence_values(weights, codes, sentence, len(text))
    count = np.bincount(text, minlength=len(texts))
    first = np.cumsum(count) - count
    ranked = values[np.lexsort((-values, text))]
    third = ranked[first + np.minimum(2, count - 1)]
    return np.column_stack([ranked[first], third, np.bincount(text, values, len(texts)) / count, np.log(count)])


def spread_sentences(text: str | None) -> str:
    """Up to ``SENTENCES`` sentences of a text, evenly spread over it, one a line."""
    codes, sentence, found = letters([text])
    chosen = np.unique(np.linspace(0, len(found) - 1, SENTENCES).astype(int))
    parts = np.split(codes, np.searchsorted(sentence, np.arange(1, len(found))))
    return "\n".join(parts[i].tobytes().decode("utf-32-le", "surrogatepass").strip() for i in chosen)


def fit_sentence_weights(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Weight of every subsequence in the decision function learned from labelled texts."""
    words = choose_landmarks(texts, toxic)
    kernel = Kernel.of_words(words)
    codes, sentence, _ = letters([f"{w} " for w in words])
    between = kernel.similarity(codes, sentence, kernel.n)
    spread, axes = np.linalg.eigh((between + between.T) / 2)
    kept = spread > 1e-3 * spread.max()
    axes = axes[:, kept] / np.sqrt(spread[kept])

    x, owner = [], []
    for start in range(0, len(texts), 50):
        codes, sentence, text = letters(texts[start : start + 50])
        x.append((kernel.similarity(codes, sentence, len(text)) @ axes).astype(np.float32))
        owner.append(text + start)
    x, text = np.concatenate(x), np.concatenate(owner)

    clean, count = toxic[text] == 0, np.bincount(text, minlength=len(texts))
    first, rank = np.cumsum(count) - count, np.zeros(len(text), int)
    taken = ~clean
    for _ in range(3):
        cost = (taken / max(taken.sum(), 1) + clean / max(clean.sum(), 1)) * COST * len(text) / 2
        machine = _fit_machine(x, np.where(taken, 1.0, -1.0), cost)
        order = np.lexsort((-(x @ machine[:-1]), text))
        rank[order] = np.arange(len(text)) - first[text[order]]
        taken = ~clean & (rank < np.maximum(1, TOXIC_SHARE * count[text]))
    return kernel.fold(axes @ machine[:-1])


@dataclass
class ToxicityModel:
    """Weight of every subsequence, and of a text's sentence summaries."""

    by_subsequence: np.ndarray
    by_summary: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        x = summaries(self.by_subsequence, texts) @ self.by_summary[:-1] + self.by_summary[-1]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from at most ``SAMPLE`` toxic and as many clean documents, those with the smallest hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; other rows are passed over; of several
    labels of one document the greatest counts).  The driver receives ``SENTENCES`` sentences a
    document and, for the last step, four numbers that describe its whole text.  Returns None
    unless there are labelled documents of both classes.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    @F.pandas_udf("string")
    def sentences(texts: pd.Series) -> pd.Series:
        return texts.map(spread_sentences, na_action=None)

    rows = sorted(sample.select("doc_id", "toxic", sentences("text").alias("text")).collect())
    toxic = np.array([r["toxic"] for r in rows], int)
    if len(set(toxic)) < 2:
        return None
    weights = fit_sentence_weights([r["text"] for r in rows], toxic)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([summaries(shared.value, [t])[0] for t in texts])

    rows = sorted(sample.select("doc_id", "toxic", described("text").alias("x")).collect())
    toxic = np.array([r["toxic"] for r in rows], int)
    by_summary = _fit_logistic(np.array([r["x"] for r in rows]), toxic)
    # The sample holds more toxic documents than the labels do; the bias makes up for that.
    by_summary[-1] += np.log(total[1] / toxic.sum()) - np.log(total[0] / (toxic == 0).sum())
    return ToxicityModel(weights, by_summary)


def _blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in runs of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "") + 1
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with one more column, ``toxicity``: 0 to 1, higher for texts likelier to be toxic.

    Rows and other columns of ``docs`` come back as they are (a column named ``toxicity`` is
    replaced).  Only ``text`` enters a score, so equal texts score alike; NULL counts as empty,
    and empty texts are scored like any other.  Unless there are labelled documents of both
    classes, every score is 0.
    """
    model = fit_toxicity_model(docs, labels)
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([s for block in _blocks(texts) for s in shared.value.scores(block)], dtype=float)

    return docs.withColumn("toxicity", score("text"))
