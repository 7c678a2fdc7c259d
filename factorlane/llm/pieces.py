"""Unigram reading of a SentencePiece vocabulary, shared by encoding and counting.

A model file's pieces are taken as a unigram vocabulary: a segmentation's score is the
sum of its pieces' log probabilities.  A unigram model brings them.  A model of merge
rules has only the ranks of its merges, which say nothing when added up.  Word pieces are
roughly as frequent as one over their rank, so its pieces get the log of that.  Scores thus
come from the model file alone, and a text has the same pieces in any table.  A character
that no single-character piece covers becomes its UTF-8 byte pieces (or the unknown piece,
runs of which count once) at the smallest score less ten.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Scores made of merge ranks are multiples of 1 / GRAIN, so that sums are exact and equal paths tie.
GRAIN = 1 << 20
#: Rank given to the first merge: the most frequent pieces differ less than their ranks do.
FIRST_RANK = 100


def piece_score(model: sentencepiece.SentencePieceProcessor, merge_rules: bool) -> Callable[[int], float]:
    """What gives the score of a piece id: the model's log probability, or one made of its merge rank."""
    if not merge_rules:
        return model.get_score
    return lambda i: round(-math.log(FIRST_RANK - model.get_score(i)) * GRAIN) / GRAIN


def is_merge_model(path: str) -> bool:
    """Whether a model file holds merge rules and not log probabilities."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    return proto.trainer_spec.model_type == proto.trainer_spec.BPE


def piece_spelling(path: str) -> np.ndarray:
    """The bytes that each piece id spells; one more entry, the last, stands for ids that spell nothing."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelling = np.full(model.vocab_size() + 1, " ⁇ ".encode(), object)
    for i in range(model.vocab_size()):
        if model.is_byte(i):
            spelling[i] = bytes([int(model.id_to_piece(i)[3:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            spelling[i] = model.id_to_piece(i).encode()
    return spelling


@dataclass
class PieceVocabulary:
    """Pieces with their ids and scores, and where a text may be cut without loss."""

    pieces: dict[str, tuple[int, float]]
    characters: frozenset[str]
    byte_ids: list[int] | None
    unknown_id: int
    unknown_score: float
    matches: ahocorasick.Automaton
    segment: re.Pattern | None

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Read a model file.  Its normalisation must be the identity."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize("A Ａ") != f"{SPACE}A{SPACE}Ａ":
            raise ValueError(f"{path}: only models that leave text as it is, but for a leading space, are supported")
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        score_of = piece_score(model, is_merge_model(path))
        pieces = {
            model.id_to_piece(i): (i, score_of(i))
            for i in range(model.vocab_size())
            if not any(is_kind(i) for is_kind in special)
        }
        matches = ahocorasick.Automaton()
        for piece, (i, score) in pieces.items():
            matches.add_word(piece, (len(piece), score, (i,)))
        matches.make_automaton()
        has_bytes = any(model.is_byte(i) for i in range(model.vocab_size()))
        # Where no piece holds a space mark after another character, nor a line break,
        # the best path of a text is made of the best paths of its words.
        by_word = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        return cls(
            pieces,
            frozenset(piece for piece in pieces if len(piece) == 1),
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if has_bytes else None,
            model.unk_id(),
            min(score for _, score in pieces.values()) - UNKNOWN_PENALTY,
            matches,
            re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+") if by_word else None,
        )

    def segments(self, text: str | None) -> list[str]:
        """Parts of a text that no piece crosses; none for a NULL or empty text."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        return self.segment.findall(marked) if self.segment else [marked]

    def unknown_ids(self, char: str) -> tuple[int, ...]:
        if self.byte_ids is None:
            return (self.unknown_id,)
        return tuple(self.byte_ids[b] for b in char.encode("utf-8", "surrogatepass"))

    def ending_pieces(self, segment: str) -> Iterator[tuple[int, tuple[int, float, tuple[int, ...]]]]:
        """Pieces in a segment by the place of their last character, longest first, as (place, piece)."""
        if self.characters.issuperset(segment):
            return self.matches.iter(segment)
        return ((end - 1, piece) for end, pieces in enumerate(self.lattice(segment)) for piece in pieces)

    def lattice(self, segment: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """Per end position, the pieces that end there, longest first: (length, score, ids)."""
        ending: list[list] = [[] for _ in range(len(segment) + 1)]
        for last, piece in self.matches.iter(segment):
            ending[last + 1].append(piece)
        for end in range(1, len(ending)):
            pieces = ending[end]
            pieces.sort(reverse=True)
            if not pieces or pieces[-1][0] > 1:
                pieces.append((1, self.unknown_score, self.unknown_ids(segment[end - 1])))
        return ending
