"""Language identification: known words first, character n-grams for the rest.

Per language, a model holds the log frequency of its common words and of the
character n-grams inside them.  A known word scores by its word frequencies.  An
unseen word falls back to its longest n-grams; if none of them is known, to those one
character shorter, and so on.  The language with the highest sum over the text wins.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlane.llm.recent_words import RecentWords

LETTERS = regex.compile(r"\p{L}+")
LONGEST_GRAM = 4
#: Documents per language the model is fitted on, about.
DOCS_PER_LANGUAGE = 1500
#: Most frequent words kept per language.
WORDS_PER_LANGUAGE = 15_000
#: Scored words a worker process remembers.
REMEMBERED_WORDS = 1_200_000
UNKNOWN = "und"


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]

    @classmethod
    def fit(cls, counts: list[tuple[str, str, int]]) -> LanguageModel:
        """From (language, word, count) rows."""
        languages = sorted({lang for lang, _, _ in counts})
        at = {lang: i for i, lang in enumerate(languages)}
        words: dict[str, np.ndarray] = {}
        grams: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM + 1)]
        none = np.zeros(len(languages))
        for lang, word, n in counts:
            words.setdefault(word, none.copy())[at[lang]] += n
            for length in range(1, LONGEST_GRAM + 1):
                for gram in _grams(word, length):
                    grams[length].setdefault(gram, none.copy())[at[lang]] += n
        tables = [_log_frequencies(t) for t in [words, *grams[1:]]]
        return cls(languages, tables[0], {g: v for t in tables[1:] for g, v in t.items()})

    @functools.cached_property
    def known(self) -> RecentWords:
        return RecentWords(lambda word: array("d", self.word_score(word)).tobytes(), REMEMBERED_WORDS)

    def word_score(self, word: str) -> tuple[float, ...]:
        """Log frequency of a word in every language, relative to the best."""
        if (known := self.words.get(word)) is not None:
            return known
        for n in range(LONGEST_GRAM, 0, -1):
            if found := [v for g in _grams(word, n) if (v := self.grams.get(g)) is not None]:
                return tuple(sum(scores) / len(found) for scores in zip(*found))
        return (0.0,) * len(self.languages)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability among those learned; ``und`` without a letter."""
        words = LETTERS.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNKNOWN, 0.0
        scores = np.frombuffer(b"".join(map(self.known.__getitem__, words)))
        total = scores.reshape(len(words), -1).sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def _log_frequencies(counts: dict[str, np.ndarray]) -> dict[str, tuple[float, ...]]:
    """Smoothed log frequencies; each entry's best language stands at zero."""
    if not counts:
        return {}
    table = np.stack(list(counts.values())) + 0.1
    table = np.log(table / table.sum(axis=0))
    return dict(zip(counts, map(tuple, (table - table.max(axis=1, keepdims=True)).tolist())))


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit on ``examples`` (doc_id, text, lang); rows without a language are passed over.

    Of a language with more than ``DOCS_PER_LANGUAGE`` documents, about that many are
    used, chosen by a hash of their id.  Words are counted by Spark; the driver
    gets the most frequent ones of each language.
    """
    known = examples.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("docs"))
    sample = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("docs") < DOCS_PER_LANGUAGE * 1_000_000
    )
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    ranked = counts.withColumn(
        "rank", F.expr("row_number() over (partition by lang order by n desc, word)")
    )
    rows = ranked.where(F.col("rank") <= WORDS_PER_LANGUAGE).orderBy("lang", "rank").collect()
    return LanguageModel.fit([(r["lang"], r["word"], r["n"]) for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with one more column, ``language``: fields ``lang`` and ``score`` (0 to 1).

    Rows and other columns come back as they are (a column named ``language`` is
    replaced).  Only ``text`` is looked at.  A NULL text or one without a letter is
    ``und`` with score 0, as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn("language", predict("text"))
