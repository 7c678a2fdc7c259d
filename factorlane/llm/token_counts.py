"""Token counts without tokens: a Viterbi pass that carries only score and count.

An Aho-Corasick automaton over the unigram vocabulary names, in one pass over a word,
every piece that ends at each position.  Dynamic programming keeps the best score of
each prefix and the number of pieces on its path.  Of equally good paths the one
whose last piece is longest stays, as in the SentencePiece unigram encoder.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlane.llm.pieces import PieceVocabulary
from factorlane.llm.recent_words import RecentWords

#: Counted words a worker process remembers.
REMEMBERED_WORDS = 1_600_000


class PieceCounter:
    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.known = RecentWords(lambda segment: array("d", self.best(segment)).tobytes(), REMEMBERED_WORDS)

    def best(self, segment: str) -> tuple[float, int]:
        """Score and number of pieces of a segment's best path."""
        if not self.vocabulary.characters.issuperset(segment):
            return self._best_with_unknown(segment)
        scores, counts = [0.0] + [float("-inf")] * len(segment), [0] * (len(segment) + 1)
        for last, (length, score, _) in self.vocabulary.ending_pieces(segment):
            start = last + 1 - length
            if (total := scores[start] + score) > scores[last + 1]:
                scores[last + 1], counts[last + 1] = total, counts[start] + 1
        return scores[-1], counts[-1]

    def _best_with_unknown(self, segment: str) -> tuple[float, int]:
        merge_unknown, unknown = self.vocabulary.byte_ids is None, self.vocabulary.unknown_score
        scores, counts, last_unknown = [0.0], [0], [False]
        for end, pieces in enumerate(self.vocabulary.lattice(segment)[1:], 1):
            best, at, best_piece = float("-inf"), 0, pieces[0]
            for piece in pieces:
                if (score := scores[end - piece[0]] + piece[1]) > best:
                    best, at, best_piece = score, end - piece[0], piece
            is_unknown = best_piece[1] == unknown
            joined = merge_unknown and is_unknown and last_unknown[at]
            scores.append(best)
            counts.append(counts[at] + (0 if joined else len(best_piece[2])))
            last_unknown.append(is_unknown)
        return scores[-1], counts[-1]

    def count(self, text: str | None) -> tuple[int, float]:
        """Number of pieces of a text and the score of its best segmentation."""
        segments = self.vocabulary.segments(text)
        score, count = np.frombuffer(b"".join(map(self.known.__getitem__, segments))).reshape(-1, 2).sum(axis=0)
        return int(count), float(score)


@functools.lru_cache(maxsize=1)
def piece_counter(model_path: str) -> PieceCounter:
    """One counter for all tasks of a worker process, with the words it remembers."""
    return PieceCounter(PieceVocabulary.load(model_path))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with one more column, ``tokens``: fields ``n_tokens`` and ``score``.

    ``model_path`` is a SentencePiece model file that every executor can open.  Rows and other
    columns of ``docs`` come back as they are (a column named ``tokens`` is replaced).  NULL
    and empty texts have no tokens and score 0.  An empty table gives an empty result.
    """

    @F.pandas_udf("n_tokens long, score double")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = piece_counter(model_path)
        for texts in batches:
            yield pd.DataFrame([counter.count(t) for t in texts], columns=["n_tokens", "score"])

    return docs.withColumn("tokens", counted("text"))
