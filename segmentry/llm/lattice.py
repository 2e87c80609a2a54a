"""The piece lattices of many words at once, inside a task.

A forward Viterbi pass gives every position the best score of any path that reaches it. For a search that runs
backward from the end, that score is an exact heuristic: a hypothesis is ranked by its own score plus the forward
score where it stands. Taking an edge lowers that rank by the edge's *loss*,

    forward[end] - (forward[start] + score of the piece),

which is 0 on a best path. Losses are therefore all that the backward A* search needs.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segmentry.llm.batches import lengths_to_offsets, concat_ranges
from segmentry.llm.piece_model import PieceModel

_EXTRA_HYPOTHESES = 256


@dataclass(frozen=True)
class Lattice:
    """The edges over the bytes of all words, laid end to end, and the best path through each word."""

    word_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    losses: np.ndarray
    path: np.ndarray
    """The pieces of the best paths, word after word."""
    path_offsets: np.ndarray
    least_detour: np.ndarray
    """By how much the second best path through each word falls short; infinite if there is none."""

    @classmethod
    def of(cls, words: pa.Array, model: PieceModel) -> Lattice:
        """The lattice of some distinct, non-empty words. Among equally good paths, later pieces are the longer."""
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[: word_offsets[-1]]
        starts, ends, pieces = model.occurrences(data, word_offsets)

        # No piece crosses a cut, so the stretches between cuts are independent and advance side by side.
        reach = np.zeros(len(data) + 1, np.int64)
        reach[starts + 1] = ends
        is_cut = np.maximum.accumulate(reach) == np.arange(len(reach))
        losses = _compute_edge_losses(starts, ends, model.scores[pieces], is_cut)

        best_edge = np.zeros(len(data) + 1, np.int64)
        best_edge[ends[losses == 0]] = np.flatnonzero(losses == 0)
        is_on_path = np.zeros(len(data) + 1, bool)
        heads = np.flatnonzero(is_cut)[1:]
        while len(heads):
            is_on_path[heads] = True
            heads = starts[best_edge[heads]]
            heads = heads[~is_cut[heads]]

        is_detour = is_on_path[ends] & (best_edge[ends] != np.arange(len(ends)))
        detours = np.full(len(data) + 2, np.inf)
        np.minimum.at(detours, ends[is_detour], losses[is_detour])
        least_detour = np.minimum.reduceat(detours, word_offsets + 1)[:-1]
        path = pieces[best_edge[is_on_path]]
        path_offsets = np.cumsum(is_on_path)[word_offsets]
        return cls(
            word_offsets, starts, ends, pieces, losses, path, path_offsets, least_detour
        )

    def best_pieces(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best pieces of a sequence of words, given by their numbers, and where those of each word start."""
        lengths = np.diff(self.path_offsets)[words]
        return self.path[
            concat_ranges(self.path_offsets[words], lengths)
        ], lengths_to_offsets(lengths)

    def backward_search(self, words: np.ndarray) -> BackwardSearch:
        """Index the edges of some distinct words by their ends."""
        is_wanted = np.zeros(self.word_offsets[-1], bool)
        is_wanted[
            concat_ranges(self.word_offsets[words], np.diff(self.word_offsets)[words])
        ] = True
        chosen = np.flatnonzero(is_wanted[self.starts])
        chosen = chosen[np.argsort(self.ends[chosen], kind="stable")]
        edges = np.asarray(
            np.rec.fromarrays(
                [self.starts[chosen], self.pieces[chosen], self.losses[chosen]]
            )
        )
        return BackwardSearch(
            self.word_offsets, edges, np.cumsum(np.bincount(self.ends[chosen]))
        )


def _compute_edge_losses(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, is_cut: np.ndarray
) -> np.ndarray:
    """The forward pass. Scores restart from 0 at each cut, which changes no loss."""
    last_cut = np.maximum.accumulate(np.where(is_cut, np.arange(len(is_cut)), 0))
    origins = np.where(is_cut[starts], 0, starts)
    depths = ends - last_cut[starts]
    order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )

    forward = np.full(len(is_cut), -np.inf)
    forward[0] = 0
    for first, stop in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
        edges = order[first:stop]
        np.maximum.at(forward, ends[edges], forward[origins[edges]] + scores[edges])
    return forward[ends] - (forward[origins] + scores)


@dataclass(frozen=True)
class BackwardSearch:
    """``edges`` hold a start, a piece and a loss, ordered by end and length. ``n_ended`` counts them by position."""

    word_offsets: np.ndarray
    edges: np.ndarray
    n_ended: np.ndarray

    def best_paths(
        self, words: np.ndarray, n_best: int
    ) -> list[tuple[float, list[list[int]]]]:
        """A*: the best paths through a sequence of words, best first, as their loss and the pieces of each word.

        Of equally ranked hypotheses the latest is taken, so that ties do not widen the search. Since ranks are
        exact, a hypothesis outside the best ``n_best`` can be dropped without losing a result.
        """
        firsts = self.word_offsets[words].tolist()
        stops = self.word_offsets[words + 1].tolist()
        turns, found = count(0, -1), []
        agenda = [(0.0, next(turns), len(words), None, None)]
        while agenda and len(found) < n_best:
            loss, _, word, position, taken = heapq.heappop(agenda)
            if position is None or position == firsts[word]:
                if word == 0:
                    found.append((loss, _unroll_hypothesis(taken, len(words))))
                    continue
                word, position = word - 1, stops[word - 1]
            for start, piece, edge_loss in self.edges[
                self.n_ended[position - 1] : self.n_ended[position]
            ].tolist():
                heapq.heappush(
                    agenda,
                    (loss + edge_loss, next(turns), word, start, (word, piece, taken)),
                )
            if len(agenda) > n_best + _EXTRA_HYPOTHESES:
                agenda = heapq.nsmallest(n_best, agenda)
        return found


def _unroll_hypothesis(taken: tuple | None, n_words: int) -> list[list[int]]:
    """Unroll a hypothesis, which is a chain of a word's place, a piece and the rest of the chain."""
    path = [[] for _ in range(n_words)]
    while taken:
        word, piece, taken = taken
        path[word].append(piece)
    return path
