"""Cosine similarity range search over one shard for a batch of queries, run within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from segmentry.llm.small_world import HnswGraph

# Allows for rounding error between the float32 graph search and the final float64 verification.
_ROUNDING_TOLERANCE = 1e-4
# A query is saturated if more than this fraction of its beam is within this multiple of the threshold angle.
_CROWDED_SHARE, _CROWDED_ANGLE = 0.25, 1.25
_CELLS_PER_BATCH = 2**20


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class ShardSearch:
    """Range search over a shard, given its HNSW ``graph``, ``exact`` unit vectors and minimum cosine similarity."""

    graph: HnswGraph
    exact: np.ndarray
    threshold: float

    def by_graph(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query and node indices of verified matches, and the indices of saturated queries.

        A query is saturated if matches and near misses fill so much of its beam that more matches may lie outside it.
        Its matches are omitted. Every query is saturated when the beam covers the whole shard.
        """
        if beam_width >= len(self.exact):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.arange(len(queries))
        results = []
        near_miss_threshold = (
            np.cos(min(_CROWDED_ANGLE * np.arccos(self.threshold), np.pi))
            - _ROUNDING_TOLERANCE
        )
        for start, nodes, similarities in self.graph.search(
            queries.astype(np.float32), beam_width
        ):
            is_candidate = similarities >= self.threshold - _ROUNDING_TOLERANCE
            is_saturated = (
                np.sum(similarities >= near_miss_threshold, axis=1)
                > _CROWDED_SHARE * beam_width
            )
            query_ids, beam_positions = np.nonzero(
                is_candidate & ~is_saturated[:, None]
            )
            query_ids, node_ids = start + query_ids, nodes[query_ids, beam_positions]
            is_match = (
                np.einsum("ld,ld->l", queries[query_ids], self.exact[node_ids])
                >= self.threshold
            )
            results.append(
                (
                    query_ids[is_match],
                    node_ids[is_match],
                    start + np.flatnonzero(is_saturated),
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def by_scan(
        self, queries: np.ndarray, query_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a brute-force search for ``query_ids``, yielding each batch's query indices and exact match mask."""
        batch_size = max(1, _CELLS_PER_BATCH // len(self.exact))
        for start in range(0, len(query_ids), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            yield batch_ids, queries[batch_ids] @ self.exact.T >= self.threshold

    def audited_beam(
        self,
        queries: np.ndarray,
        beam_width: int,
        target_recall: float,
        sample_size: int,
        seed: int,
    ) -> int:
        """Double ``beam_width`` until graph search reaches ``target_recall`` against brute force on two samples.

        One sample has up to ``sample_size`` real queries. Since these may have few matches, the other has that many
        synthetic probes just within the threshold of the shard's own vectors, which are the hardest matches to find.
        """
        rng = np.random.default_rng(seed)
        sampled_queries = queries[rng.permutation(len(queries))[:sample_size]]
        for sample in (self._probes(rng, sample_size), sampled_queries):
            while self.recall(sample, beam_width) < target_recall:
                beam_width *= 2
        return beam_width

    def recall(self, queries: np.ndarray, beam_width: int) -> float:
        """Return the fraction of true matches found by graph search, excluding saturated queries."""
        matched_query_ids, _, saturated_ids = self.by_graph(queries, beam_width)
        ground_truth = self.by_scan(
            queries, np.setdiff1d(np.arange(len(queries)), saturated_ids)
        )
        n_true = sum(np.count_nonzero(matches) for _, matches in ground_truth)
        return len(matched_query_ids) / n_true if n_true else 1.0

    def _probes(self, rng: np.random.Generator, n_probes: int) -> np.ndarray:
        targets = self.exact[rng.integers(len(self.exact), size=n_probes)]
        if targets.shape[1] == 1:
            return targets
        noise = rng.normal(size=targets.shape)
        orthogonal = l2_normalize(
            noise - targets * np.sum(noise * targets, axis=1, keepdims=True)
        )
        angle = 0.99 * np.arccos(self.threshold)
        return np.cos(angle) * targets + np.sin(angle) * orthogonal
