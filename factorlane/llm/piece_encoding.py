"""SentencePiece encoding with the N best segmentations, and decoding.

A word's pieces form a lattice.  A forward Viterbi pass gives the best score from the
start to every position.  That is the exact cost still to come for a search that runs
backward from the end, so A-star pops complete segmentations in order of score
without exploring any path that is not among them.

A text's N best segmentations are combined from those of its words.  Each word is searched
once for its two best paths; its best ids are remembered with what the second path costs.
Only the N - 1 words whose second choice costs least can depart from their best path in a
text's N best, so only these are searched for all N.
"""

from __future__ import annotations

import functools
import heapq
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlane.llm.pieces import SPACE, PieceVocabulary, piece_spelling
from factorlane.llm.recent_words import RecentWords

N_BEST = 2
#: Ids' room that the two numbers before a remembered word's ids take.
HEAD = 4
#: Segmented words a worker process remembers.
REMEMBERED_WORDS = 800_000
#: Documents encoded and returned together; their ids take far more room than their texts.
ROWS_AT_ONCE = 200
ENCODED = (
    T.StructType()
    .add("ids", T.ArrayType(T.IntegerType()))
    .add("scores", T.ArrayType(T.DoubleType()))
    .add("alternatives", T.ArrayType(T.ArrayType(T.IntegerType())))
)


class PieceEncoder:
    def __init__(self, vocabulary: PieceVocabulary, n_best: int = N_BEST):
        self.vocabulary, self.n_best = vocabulary, n_best
        self.known = RecentWords(self.best_path, REMEMBERED_WORDS)

    def n_best_paths(self, segment: str, n_best: int) -> list[tuple[float, tuple[int, ...]]]:
        """Up to N (score, ids) of a segment, best first; of equal ones, longer last pieces first."""
        ending: list[list] = [[] for _ in range(len(segment) + 1)]
        forward = [0.0] + [float("-inf")] * len(segment)
        for last, piece in self.vocabulary.ending_pieces(segment):
            ending[last + 1].append(piece)
            if (score := forward[last + 1 - piece[0]] + piece[1]) > forward[last + 1]:
                forward[last + 1] = score
        found, order = [], 0
        # An entry holds the negative score of the best segmentation it can lead to, its turn, the
        # place it has reached on its way back, and the score and pieces of what lies behind it.
        agenda = [(-forward[-1], 0, len(segment), 0.0, None)]
        while agenda:
            _, _, at, behind, path = heappop(agenda)
            if at == 0:
                ids: list[int] = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((behind, tuple(ids)))
                if len(found) == n_best:
                    break
                continue
            for length, score, ids in ending[at]:
                order += 1
                start, so_far = at - length, behind + score
                heappush(agenda, (-so_far - forward[start], order, start, so_far, (ids, path)))
        return found

    def best_path(self, segment: str) -> bytes:
        """A segment's best path: its score, what the second best loses against it, and its ids.

        The two numbers take ``HEAD`` ids' room.  One object for each word keeps the memory
        of many words small and quick to read.
        """
        (best, ids), *others = self.n_best_paths(segment, 2)
        head = array("d", (best, best - others[0][0] if others else float("inf")))
        return head.tobytes() + array("i", ids).tobytes()

    def encode(self, text: str | None) -> list[tuple[float, np.ndarray]]:
        """Up to N (score, ids) of a text, best first."""
        segments = self.vocabulary.segments(text)
        if not segments:
            return [(0.0, np.zeros(0, np.int32))]
        known = list(map(self.known.__getitem__, segments))
        flat = np.frombuffer(b"".join(known), np.int32)
        ends = np.cumsum(np.fromiter(map(len, known), np.int64, len(known))) // flat.itemsize
        heads = np.append(0, ends[:-1])[:, None] + np.arange(HEAD)
        scores, gaps = flat[heads].view(np.float64).T
        is_id = np.ones(len(flat), bool)
        is_id[heads] = False
        best_ids, ends = flat[is_id], ends - HEAD * np.arange(1, len(ends) + 1)
        total = float(scores.sum())
        choices: list[tuple[float, tuple]] = [(0.0, ())]  # loss, ((segment, ids), ...)
        for at in np.argsort(gaps, kind="stable")[: self.n_best - 1].tolist():
            if gaps[at] == float("inf"):
                break
            (best, _), *others = self.n_best_paths(segments[at], self.n_best)
            changed = [(loss + best - s, (*made, (at, ids))) for loss, made in choices for s, ids in others]
            choices = heapq.nsmallest(self.n_best, choices + changed)
        out = []
        for loss, changes in choices:
            parts, done = [], 0
            for at, ids in sorted(changes):
                parts += [best_ids[done : ends[at - 1] if at else 0], np.array(ids, np.int32)]
                done = ends[at]
            out.append((total - loss, np.concatenate([*parts, best_ids[done:]])))
        return out


class PieceDecoder:
    """Text of a sequence of ids: pieces and runs of byte pieces, less the leading space."""

    def __init__(self, model_path: str):
        self.spelling = piece_spelling(model_path)

    def decode(self, ids: np.ndarray) -> str:
        known = np.where((ids >= 0) & (ids < len(self.spelling)), ids, -1)
        spelt = b"".join(self.spelling[known].tolist()).decode("utf-8", "replace")
        return spelt.replace(SPACE, " ")[1:]


@functools.lru_cache(maxsize=1)
def piece_encoder(model_path: str, n_best: int) -> PieceEncoder:
    """One encoder for all tasks of a worker process, with the words it remembers."""
    return PieceEncoder(PieceVocabulary.load(model_path), n_best)


@functools.lru_cache(maxsize=1)
def piece_decoder(model_path: str) -> PieceDecoder:
    """One decoder for all tasks of a worker process."""
    return PieceDecoder(model_path)


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = N_BEST, spelt: bool = False) -> DataFrame:
    """``docs`` with one more column, ``encoded``: the ``n_best`` best segmentations.

    ``model_path`` is a SentencePiece model file that every executor can open.  Rows and other
    columns of ``docs`` come back as they are (a column named ``encoded`` is replaced).  Fields: ``ids`` of the best segmentation; ``scores`` of all, best first;
    ``alternatives``, the ids of the others.  There are fewer than ``n_best`` if the text
    has fewer segmentations.  With ``spelt``, one more field, ``decoded``, is the text that
    ``ids`` spell, as ``decode_pieces`` gives it without a pass of its own.  NULL and empty texts have no ids and one score, 0.  An empty
    table gives an empty result.
    """

    docs = docs.drop("encoded")
    kind = T.StructType([*ENCODED.fields, T.StructField("decoded", T.StringType())]) if spelt else ENCODED
    names = kind.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path, n_best)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                found = [encoder.encode(text) for text in rows["text"].to_pylist()]
                fields = [
                    pa.array([r[0][1] for r in found], pa.list_(pa.int32())),
                    pa.array([[score for score, _ in r] for r in found], pa.list_(pa.float64())),
                    pa.array([[ids for _, ids in r[1:]] for r in found], pa.list_(pa.list_(pa.int32()))),
                ]
                if spelt:
                    decode = piece_decoder(model_path).decode
                    fields.append(pa.array([decode(r[0][1]) for r in found], pa.string()))
                encoded = pa.StructArray.from_arrays(fields, names)
                yield pa.RecordBatch.from_arrays([*rows.columns, encoded], [*rows.schema.names, "encoded"])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField("encoded", kind)]))


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "encoded.ids") -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the text that column ``ids`` spells.

    Encoding and decoding gives the text back, but that a space mark in the text reads
    as a space.  NULL ids give NULL.
    """

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = piece_decoder(model_path)
        for rows in batches:
            yield rows.map(lambda r: None if r is None else decoder.decode(r))

    return encoded.withColumn("decoded", decoded(ids))
