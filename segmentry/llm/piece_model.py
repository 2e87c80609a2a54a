"""The pieces of a SentencePiece model as arrays, for use inside tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "▁"
# As in SentencePiece, whatever is not a piece scores this much below the rarest piece.
_FALLBACK_PENALTY = 10.0
# Scores are multiples of this, so their sums are exact and ties do not depend on the order of adding.
_SCORE_STEP = 2.0**-20


@dataclass(frozen=True)
class PieceModel:
    """What each piece id spells, in UTF-8, and its log-probability, with a byte trie over the ordinary pieces."""

    spellings: pa.BinaryArray
    scores: np.ndarray
    byte_pieces: np.ndarray
    adds_space: bool
    is_seam: np.ndarray
    """At ``256 * first + second``, whether no piece holds these two bytes side by side."""
    branches: pd.Index
    """``256 * node + byte`` for every node of the trie but the root, node 0, in the order of their numbers."""
    node_pieces: np.ndarray

    def occurrences(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start, end and id of every piece within any word of ``data``, shortest first.

        A byte that is no ordinary piece appears as its fallback piece, so every position can be reached.
        """
        is_word_end = np.zeros(len(data) + 1, bool)
        is_word_end[word_offsets] = True
        starts = np.arange(len(data))
        found = [(starts, starts + 1, self.byte_pieces[data])]
        nodes = self.branches.get_indexer(np.arange(256))[data] + 1
        length = 1
        while len(starts):
            goes_on = (nodes > 0) & ~is_word_end[starts + length]
            starts, nodes = starts[goes_on], nodes[goes_on]
            nodes = self.branches.get_indexer(256 * nodes + data[starts + length]) + 1
            length += 1
            pieces = self.node_pieces[nodes]
            found.append(
                (starts[pieces >= 0], starts[pieces >= 0] + length, pieces[pieces >= 0])
            )
        return tuple(map(np.concatenate, zip(*found)))


@lru_cache(maxsize=2)
def load_piece_model(model_file: bytes) -> PieceModel:
    """Read a unigram or BPE model that has byte fallback."""
    source = SentencePieceProcessor(model_proto=model_file)
    spellings = []
    ordinary = []
    byte_pieces = np.full(256, -1, np.int32)
    for piece in range(source.get_piece_size()):
        name = source.id_to_piece(piece)
        if source.is_byte(piece):
            spellings.append(bytes.fromhex(name[3:5]))
            byte_pieces[spellings[-1][0]] = piece
        elif (
            source.is_control(piece)
            or source.is_unknown(piece)
            or source.is_unused(piece)
        ):
            spellings.append(b"")
        else:
            spellings.append(name.replace(SPACE_MARKER, " ").encode())
            ordinary.append(piece)
    if byte_pieces.min() < 0:
        raise ValueError(
            "the model has no byte fallback, so not every text could be decoded again"
        )

    branches = {}
    node_pieces = {}
    is_seam = np.ones(256 * 256, bool)
    is_seam[
        [
            256 * first + second
            for piece in ordinary
            for first, second in pairwise(spellings[piece])
        ]
    ] = False
    for piece in ordinary:
        node = 0
        for byte in spellings[piece]:
            node = branches.setdefault(256 * node + byte, len(branches) + 1)
        node_pieces[node] = piece
        if len(spellings[piece]) == 1:
            byte_pieces[spellings[piece][0]] = piece

    known = _to_log_probabilities(
        np.array([source.get_score(piece) for piece in ordinary])
    )
    scores = np.full(len(spellings), known.min() - _FALLBACK_PENALTY)
    scores[ordinary] = known
    return PieceModel(
        spellings=pa.array(spellings, pa.binary()),
        scores=np.round(scores / _SCORE_STEP) * _SCORE_STEP,
        byte_pieces=byte_pieces,
        adds_space=source.normalize("a").startswith(SPACE_MARKER),
        is_seam=is_seam,
        branches=pd.Index(list(branches)),
        node_pieces=np.array(
            [node_pieces.get(node, -1) for node in range(len(branches) + 1)], np.int32
        ),
    )


def _to_log_probabilities(stored: np.ndarray) -> np.ndarray:
    """A unigram model stores them. A BPE model stores whole numbers, and its pieces in the order of their merges.

    That order follows frequency, so it is turned into probabilities by Zipf's law.
    """
    if not np.array_equal(stored, np.round(stored)):
        return stored
    weights = 1 / np.arange(1, len(stored) + 1)
    return np.log(weights / weights.sum())
