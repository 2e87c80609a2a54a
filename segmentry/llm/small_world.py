"""Task-local hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2020).

Searches are vectorised across queries, so each hop takes only a few array operations. Vectors must be unit length
and in random order, so that any prefix is a random sample and can serve as the next higher layer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NO_NODE = -1
_VALUES_PER_BATCH = 2**20


def _allocate_layers(n_nodes: int, degree: int) -> list[np.ndarray]:
    layers = [np.full((n_nodes, 2 * degree), NO_NODE, np.int32)]
    while len(layers[-1]) >= 2 * degree:
        layers.append(np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32))
    return layers


def _get_entry_node_ids(layers: list[np.ndarray]) -> np.ndarray:
    """Return the source node id of each adjacency entry in the flattened layers."""
    return np.concatenate(
        [np.repeat(np.arange(len(layer)), layer.shape[1]) for layer in layers]
    )


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph whose ``layers`` are adjacency lists padded with ``NO_NODE``.

    A node has up to ``2 * degree`` neighbours in the base layer and up to ``degree`` in each higher layer.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build the graph by inserting nodes in batches.

        Batches are small relative to the current graph because nodes in the same batch cannot link to each other.
        """
        graph, n_inserted = cls(vectors, _allocate_layers(len(vectors), degree)), 1
        while n_inserted < len(vectors):
            top_level = sum(len(layer) > n_inserted for layer in graph.layers) - 1
            stop = min(
                n_inserted + min(1 + n_inserted // 8, graph._queries_at_once()),
                len(graph.layers[top_level]),
            )
            graph._insert(
                np.arange(n_inserted, stop, dtype=np.int32),
                top_level,
                degree,
                beam_width,
            )
            n_inserted = stop
        return graph

    def links_by_node(self) -> tuple[np.ndarray, np.ndarray]:
        """Serialise the graph as each node's adjacency entry count across layers, and the entries ordered by node."""
        src_ids = _get_entry_node_ids(self.layers)
        entries = np.concatenate([layer.ravel() for layer in self.layers])
        return np.bincount(src_ids), entries[np.argsort(src_ids, kind="stable")]

    @classmethod
    def from_links(
        cls, vectors: np.ndarray, links: np.ndarray, degree: int
    ) -> HnswGraph:
        """Rebuild a graph from the adjacency entries returned by ``links_by_node``."""
        layers = _allocate_layers(len(vectors), degree)
        entries = np.empty_like(links)
        entries[np.argsort(_get_entry_node_ids(layers), kind="stable")] = links
        parts = np.split(entries, np.cumsum([layer.size for layer in layers])[:-1])
        return cls(
            vectors, [part.reshape(layer.shape) for part, layer in zip(parts, layers)]
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the start offset, nearest nodes and their similarities for each batch of ``queries``."""
        batch_size = max(
            1, min(self._queries_at_once(), _VALUES_PER_BATCH // (8 * beam_width))
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            yield start, *self._explore(0, batch, self._descend(batch, 0), beam_width)

    def _queries_at_once(self) -> int:
        return max(
            1, _VALUES_PER_BATCH // (self.layers[0].shape[1] * self.vectors.shape[1])
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[..., 0]
        return np.where(nodes == NO_NODE, -np.inf, similarities)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Greedily search the layers above ``level`` and return each query's entry point into that level."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points, _ = self._explore(upper_level, queries, entry_points, 1)
        return entry_points

    def _explore(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, ...]:
        """Run a best-first search on one layer until each query's top ``beam_width`` nodes have all been expanded.

        No visited set is needed: a node evicted from the beam is too far from the query to re-enter it.
        """
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam_width - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        similarities[:, : entry_points.shape[1]] = self._similarities(
            queries, entry_points
        )
        unexpanded = nodes != NO_NODE
        active = np.arange(len(queries))
        while len(active):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = self.layers[level][nodes[active, best]]
            neighbours[
                (neighbours[:, None, :] == nodes[active][:, :, None]).any(axis=1)
            ] = NO_NODE

            merged_similarities = np.hstack(
                [similarities[active], self._similarities(queries[active], neighbours)]
            )
            row_starts = merged_similarities.shape[1] * np.arange(len(active))[:, None]
            top_indices = (
                row_starts
                + np.argsort(-merged_similarities, axis=1, kind="stable")[
                    :, :beam_width
                ]
            )
            similarities[active] = merged_similarities.take(top_indices)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_indices)
            unexpanded[active] = np.hstack(
                [unexpanded[active], neighbours != NO_NODE]
            ).take(top_indices)
            active = active[unexpanded[active].any(axis=1)]
        return nodes, similarities

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, degree: int, beam_width: int
    ) -> None:
        queries = self.vectors[new_nodes]
        candidates = self._descend(queries, top_level)
        for level in range(top_level, -1, -1):
            candidates, similarities = self._explore(
                level, queries, candidates, max(beam_width, degree)
            )
            neighbours = self._spread_out(candidates, similarities, degree)
            self.layers[level][new_nodes, :degree] = neighbours
            self._link_back(
                self.layers[level], neighbours.ravel(), np.repeat(new_nodes, degree)
            )

    def _spread_out(
        self, candidates: np.ndarray, similarities: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select up to ``degree`` neighbours using the HNSW diversity heuristic.

        Candidates closer to the new node than to any already selected neighbour come first, and the rest fill any
        remaining slots. This preserves edges leading out of dense clusters of near-duplicates.
        """
        candidate_vectors = self.vectors.take(candidates, axis=0)
        is_nearer_to = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > similarities[:, :, None]
        )
        preferred = candidates != NO_NODE
        for rank in range(1, candidates.shape[1]):
            preferred[:, rank] &= ~(
                is_nearer_to[:, rank, :rank] & preferred[:, :rank]
            ).any(axis=1)
        return np.take_along_axis(
            candidates,
            np.argsort(~preferred, axis=1, kind="stable")[:, :degree],
            axis=1,
        )

    def _link_back(
        self, layer: np.ndarray, src_ids: np.ndarray, new_nodes: np.ndarray
    ) -> None:
        """Add reverse edges from ``src_ids`` to ``new_nodes``, keeping the nearest neighbours when a list overflows."""
        max_degree = layer.shape[1]
        affected_ids = np.unique(src_ids[src_ids != NO_NODE])
        src_ids = np.concatenate([np.repeat(affected_ids, max_degree), src_ids])
        dst_ids = np.concatenate([layer[affected_ids].ravel(), new_nodes])
        is_edge = (src_ids != NO_NODE) & (dst_ids != NO_NODE)
        src_ids = src_ids[is_edge]
        dst_ids = dst_ids[is_edge]

        similarities = np.einsum(
            "ld,ld->l", self.vectors[src_ids], self.vectors[dst_ids]
        )
        order = np.lexsort([-similarities, src_ids])
        src_ids, dst_ids = src_ids[order], dst_ids[order]
        ranks = np.arange(len(src_ids)) - np.searchsorted(src_ids, src_ids)
        layer[src_ids[ranks < max_degree], ranks[ranks < max_degree]] = dst_ids[
            ranks < max_degree
        ]
